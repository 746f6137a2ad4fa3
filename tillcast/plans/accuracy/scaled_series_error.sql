-- uses: scored_rows
SELECT item_id, store_id, (count(*) FILTER (from_end > 28))::INT AS history_rows,
       avg(abs(sales - predicted_sales)) FILTER (from_end <= 28) AS holdout_mae,
       avg(abs(sales - lag_7)) FILTER (from_end > 28) AS naive_mae,
       holdout_mae / nullif(naive_mae, 0) AS scaled_error
FROM scored_rows
GROUP BY item_id, store_id
