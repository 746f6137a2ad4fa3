-- uses: daily_sales, calendar_days, weekly_prices
SELECT daily_sales.*, date, wm_yr_wk, sell_price
FROM daily_sales
LEFT JOIN calendar_days USING (d)
LEFT JOIN weekly_prices USING (store_id, item_id, wm_yr_wk)
