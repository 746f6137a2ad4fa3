-- uses: upsert_prices
SELECT store_id, item_id, wm_yr_wk, upsert_prices.sell_price, line_id
FROM upsert_prices LEFT JOIN winning_lines USING (store_id, item_id, wm_yr_wk)
