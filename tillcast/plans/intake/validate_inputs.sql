-- uses: sales_panel
SELECT 'null_sales' AS check_name, count(*) AS violations FROM sales_panel WHERE sales IS NULL
UNION ALL SELECT 'negative_sales', count(*) FROM sales_panel WHERE sales < 0
UNION ALL SELECT 'oversized_sales', count(*) FROM sales_panel WHERE sales > 32767
UNION ALL SELECT 'unpriced_sales', count(*) FROM sales_panel WHERE sales > 0 AND sell_price IS NULL
UNION ALL SELECT 'repeated_price_rows', count(*) - (SELECT count(*) FROM weekly_prices) FROM sell_prices
UNION ALL SELECT 'null_prices', count(*) FROM weekly_prices WHERE sell_price IS NULL
UNION ALL SELECT 'nonpositive_prices', count(*) FROM weekly_prices WHERE sell_price <= 0
UNION ALL SELECT 'series_without_prices', count(*)
          FROM sales_wide ANTI JOIN sell_prices USING (item_id, store_id)
UNION ALL SELECT 'prices_without_series', count(DISTINCT (item_id, store_id))
          FROM sell_prices ANTI JOIN sales_wide USING (item_id, store_id)
