-- uses: scored_rows
SELECT item_id, store_id, date, sales, from_end <= 28 AS is_holdout,
       IF(is_holdout, predicted_sales, NULL) AS predicted_sales,
       min(date) FILTER (from_end <= 28) OVER series AS split_date,
       max(sales) FILTER (from_end <= 90) OVER series AS max_sales,
       round_even(avg(sales * 100::BIGINT) FILTER (from_end > 28) OVER series, 0) / 100 AS history_avg,
       llm_archetype,
       (SELECT round_even(mae, 4) FROM latest_model) AS validation_mae
FROM scored_rows
WINDOW series AS (PARTITION BY item_id, store_id)
QUALIFY from_end <= 90
