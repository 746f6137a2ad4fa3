-- uses: merge_sales_feed
SELECT item_id, store_id, d, sales,
       max(sales) OVER (days RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS lag_7,
       max(sales) OVER (days RANGE BETWEEN 28 PRECEDING AND 28 PRECEDING) AS lag_28,
       IF(count(sales) OVER week = 7, avg(sales) OVER week, NULL) AS rmean_7,
       IF(count(sales) OVER four_weeks = 28, avg(sales) OVER four_weeks, NULL) AS rmean_28
FROM merge_sales_feed
WINDOW days AS (PARTITION BY item_id, store_id ORDER BY d),
       week AS (days RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       four_weeks AS (days RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY origin <> 'export'
