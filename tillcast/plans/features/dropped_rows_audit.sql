-- uses: sales_panel
SELECT item_id, store_id, count(*)::INT AS total_days,
       count_if(fate = 'warm_up')::INT AS warm_up,
       count_if(fate = 'unpriced')::INT AS unpriced,
       count_if(fate = 'null_sales')::INT AS null_sales,
       count_if(fate = 'zero_mean_price')::INT AS zero_mean_price,
       count_if(fate = 'kept')::INT AS kept
FROM (
    SELECT item_id, store_id,
           CASE WHEN row_number() OVER days <= 28 THEN 'warm_up'
                WHEN sell_price IS NULL THEN 'unpriced'
                WHEN count(sales) OVER (days ROWS 28 PRECEDING) < 29 THEN 'null_sales'
                WHEN avg(sell_price) OVER (PARTITION BY item_id, store_id) = 0 THEN 'zero_mean_price'
                ELSE 'kept' END AS fate
    FROM sales_panel
    WINDOW days AS (PARTITION BY item_id, store_id ORDER BY d)
)
GROUP BY item_id, store_id
