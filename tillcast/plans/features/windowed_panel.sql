-- Every day of every series with its features, before incomplete rows are dropped.
-- uses: sales_panel
SELECT *,
       lag(sales, 7) OVER days AS lag_7,
       lag(sales, 28) OVER days AS lag_28,
       IF(count(sales) OVER week = 7, avg(sales) OVER week, NULL) AS rmean_7,
       IF(count(sales) OVER four_weeks = 28, avg(sales) OVER four_weeks, NULL) AS rmean_28,
       sell_price / nullif(avg(sell_price) OVER (PARTITION BY item_id, store_id), 0) AS price_rel_mean,
       isodow(date)::TINYINT AS wday, month(date)::TINYINT AS month, year(date)::SMALLINT AS year
FROM sales_panel
WINDOW days AS (PARTITION BY item_id, store_id ORDER BY d),
       week AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       four_weeks AS (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
