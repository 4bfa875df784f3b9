-- Payments per ad that their user clicked last before paying.
WITH credited AS (
  SELECT p.user_id, c.adid
  FROM (SELECT user_id, CAST(user_id AS VARCHAR) AS userid, epoch_ms(action_time) AS ms FROM acts WHERE kind = 'pay') p
  ASOF JOIN (SELECT userid, event_ms, min(adid) AS adid FROM clicks GROUP BY ALL) c ON p.userid = c.userid AND p.ms >= c.event_ms)
SELECT adid, count(*) AS payments, count(DISTINCT user_id) AS payers FROM credited GROUP BY adid
