-- The 10 most clicked products of each area, with their clicks per city.
WITH counted AS (
  SELECT area, city_id, city_name, product_id, product_name, count(*) AS city_clicks
  FROM acts JOIN city_info USING (city_id) JOIN product_info ON product_id = click_product_id WHERE kind = 'click' GROUP BY ALL),
totals AS (SELECT area, product_id, sum(city_clicks) AS area_clicks FROM counted GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY area_clicks DESC, product_id) AS rank FROM totals)
SELECT area, rank, product_id, product_name, area_clicks, city_id, city_name, city_clicks, CAST(city_clicks AS DOUBLE) / area_clicks AS city_share
FROM counted JOIN ranked USING (area, product_id) WHERE rank <= 10
