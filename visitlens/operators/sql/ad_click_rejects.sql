SELECT log_partition, log_offset, value, reason FROM ad_lines WHERE reason IS NOT NULL
