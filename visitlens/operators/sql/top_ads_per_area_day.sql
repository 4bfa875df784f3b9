SELECT day, area, CAST(rank AS INT) AS rank, adid, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, adid) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, area, adid, count(*) AS click_count FROM clicks GROUP BY 1, 2, 3))
WHERE rank <= 3
