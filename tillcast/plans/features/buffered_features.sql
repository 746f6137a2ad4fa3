-- uses: sales_panel
SELECT *
FROM (
    SELECT item_id, store_id, date, sales, sell_price,
           lag(sales, 28) OVER days AS lag_28,
           lag(sales, 35) OVER days AS lag_35,
           IF(count(sales) OVER week = 7, avg(sales) OVER week, NULL) AS safe_rmean_7,
           IF(count(sales) OVER four_weeks = 28, avg(sales) OVER four_weeks, NULL) AS safe_rmean_28
    FROM sales_panel
    WINDOW days AS (PARTITION BY item_id, store_id ORDER BY d),
           week AS (days ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING),
           four_weeks AS (days ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING)
)
WHERE COLUMNS(*) IS NOT NULL
