-- uses: time_split
WITH known AS (
    SELECT d, wm_yr_wk, last_date AS as_of
    FROM calendar_days JOIN time_split ON split = 'train' AND date <= last_date
)
SELECT item_id, as_of, coalesce(avg(sales), 0) AS avg_daily_sales,
       coalesce(stddev_samp(sales), 0) AS sales_volatility,
       coalesce(avg((sales = 0)::INT), 0) AS zero_sales_pct, avg_price
FROM daily_sales
JOIN known USING (d)
JOIN (
    SELECT item_id, coalesce(avg(sell_price), 0) AS avg_price
    FROM weekly_prices SEMI JOIN known USING (wm_yr_wk)
    GROUP BY item_id
) USING (item_id)
GROUP BY item_id, as_of, avg_price
