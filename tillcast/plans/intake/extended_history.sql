-- Each exported series from its first to its last merged day, with lags and rolling means.
-- uses: merge_sales_feed
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales, date, wm_yr_wk,
       lag(sales, 7) OVER days AS lag_7,
       lag(sales, 28) OVER days AS lag_28,
       IF(count(sales) OVER week = 7, avg(sales) OVER week, NULL) AS rmean_7,
       IF(count(sales) OVER four_weeks = 28, avg(sales) OVER four_weeks, NULL) AS rmean_28,
       isodow(date)::TINYINT AS wday, month(date)::TINYINT AS month, year(date)::SMALLINT AS year
FROM (
    SELECT item_id, store_id, unnest(generate_series(min(d), max(d)))::INT AS d
    FROM merge_sales_feed
    GROUP BY item_id, store_id
)
JOIN sales_wide USING (item_id, store_id)
LEFT JOIN merge_sales_feed USING (item_id, store_id, d)
LEFT JOIN calendar_days USING (d)
WINDOW days AS (PARTITION BY item_id, store_id ORDER BY d),
       week AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       four_weeks AS (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
