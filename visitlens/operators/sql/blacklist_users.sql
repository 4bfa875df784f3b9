SELECT DISTINCT userid FROM (SELECT CAST(event_time AS DATE) AS day, userid, adid, count(*) AS n FROM clicks GROUP BY 1, 2, 3)
WHERE n >= 50
