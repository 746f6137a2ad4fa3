-- uses: adjusted_rows
SELECT item_id, store_id, date, (count(*) FILTER (from_end <= 28) OVER days)::INT AS step_no, sales,
       coalesce(string_agg(sales, ',') OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), '') AS history_units,
       predicted_sales AS base_forecast, final_prediction AS hybrid_forecast, used_fallback
FROM adjusted_rows
WINDOW days AS (PARTITION BY item_id, store_id ORDER BY date)
QUALIFY from_end <= 28
