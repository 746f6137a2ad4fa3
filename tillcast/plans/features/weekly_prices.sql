-- The price list without its repeated rows.
SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices
