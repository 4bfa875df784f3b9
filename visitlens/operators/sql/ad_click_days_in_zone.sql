SELECT log_partition, log_offset, event_ms, CAST(timezone('Asia/Shanghai', to_timestamp(event_ms / 1000.0)) AS DATE) AS day
FROM clicks
