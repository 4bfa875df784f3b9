SELECT log_partition, log_offset, event_ms, event_time, area, city, userid, adid FROM clicks
