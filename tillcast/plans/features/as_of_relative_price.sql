-- uses: feature_table
SELECT item_id, store_id, date, price_rel_mean, sell_price / nullif(mean_so_far, 0) AS price_rel_past
FROM feature_table
JOIN (
    SELECT item_id, store_id, date,
           avg(sell_price) OVER (PARTITION BY item_id, store_id ORDER BY d) AS mean_so_far
    FROM sales_panel
) USING (item_id, store_id, date)
