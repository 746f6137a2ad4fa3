-- uses: current_reports, weekly_prices
SELECT store_id, wm_yr_wk, count(*) AS series_days, sum(sales)::BIGINT AS units,
       coalesce(sum(sales * sell_price), 0) AS revenue,
       coalesce(sum(sales) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM current_reports LEFT JOIN weekly_prices USING (store_id, item_id, wm_yr_wk)
GROUP BY store_id, wm_yr_wk
