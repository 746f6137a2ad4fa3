-- uses: daily_sales, weekly_prices
SELECT item_id, coalesce(avg(sales), 0) AS avg_daily_sales, coalesce(stddev_samp(sales), 0) AS sales_volatility,
       coalesce(avg((sales = 0)::INT), 0) AS zero_sales_pct, avg_price
FROM daily_sales
JOIN (SELECT item_id, coalesce(avg(sell_price), 0) AS avg_price FROM weekly_prices GROUP BY ALL) USING (item_id)
GROUP BY item_id, avg_price
