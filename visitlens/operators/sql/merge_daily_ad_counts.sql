WITH prior AS (SELECT CAST(split_part(hash_field, ':', 1) AS DATE) AS day, split_part(hash_field, ':', 2) AS userid,
                      split_part(hash_field, ':', 3) AS adid, click_count FROM ad_click_totals),
     new AS (SELECT CAST(event_time AS DATE) AS day, userid, adid, count(*) AS click_count FROM clicks GROUP BY 1, 2, 3)
SELECT coalesce(p.day, n.day) AS day, coalesce(p.userid, n.userid) AS userid, coalesce(p.adid, n.adid) AS adid,
       coalesce(p.click_count, 0) + coalesce(n.click_count, 0) AS click_count
FROM prior p FULL OUTER JOIN new n ON p.day = n.day AND p.userid = n.userid AND p.adid = n.adid
