WITH new AS (SELECT DISTINCT userid FROM (SELECT CAST(event_time AS DATE) AS day, userid, adid, count(*) AS n
                                          FROM clicks GROUP BY 1, 2, 3) WHERE n >= 50)
SELECT DISTINCT userid, false AS is_new FROM ad_blacklist
UNION ALL
SELECT userid, true FROM new WHERE userid NOT IN (SELECT userid FROM ad_blacklist)
