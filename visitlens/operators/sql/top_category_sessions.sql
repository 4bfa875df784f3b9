WITH top AS (
  SELECT category_id FROM (
    SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'order') AS o,
           count(*) FILTER (WHERE kind = 'pay') AS p
    FROM tokens GROUP BY 1) ORDER BY c DESC, o DESC, p DESC, category_id LIMIT 10),
counted AS (
  SELECT click_category_id, session_id, count(*) AS click_count FROM acts
  WHERE kind = 'click' AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top) GROUP BY 1, 2)
SELECT click_category_id AS category_id, CAST(rank AS INT) AS rank, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY click_category_id ORDER BY click_count DESC, session_id) AS rank FROM counted)
WHERE rank <= 10
