-- Ad-click log records split into fields, with their reject reason (DuckDB).
ad_lines AS (
SELECT log_partition, log_offset, arrival_ts, value, parts,
       CASE WHEN len(parts) < 5 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(parts[1], '-?[0-9]+') OR TRY_CAST(parts[1] AS BIGINT) IS NULL THEN 'bad_timestamp'
       END AS reason
FROM (SELECT *, string_split(value, ' ') AS parts FROM ads_log)
),
clicks AS (
SELECT log_partition, log_offset, arrival_ts, CAST(parts[1] AS BIGINT) AS event_ms,
       make_timestamp(CAST(parts[1] AS BIGINT) * 1000) AS event_time,
       parts[2] AS area, parts[3] AS city, parts[4] AS userid, parts[5] AS adid
FROM ad_lines WHERE reason IS NULL
)
