SELECT CAST(event_time AS DATE) AS day, userid, adid, count(*) AS click_count FROM clicks GROUP BY 1, 2, 3
