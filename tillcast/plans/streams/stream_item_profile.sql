-- uses: current_reports
SELECT item_id, count(*) AS observed_days, avg(sales) AS avg_daily_sales,
       coalesce(stddev_samp(sales), 0) AS sales_volatility, avg((sales = 0)::INT) AS zero_sales_pct
FROM current_reports
GROUP BY item_id
