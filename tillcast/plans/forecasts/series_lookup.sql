-- uses: forecast_report, backtest
WITH chosen AS (
    SELECT item_id, store_id
    FROM sales_wide LEFT JOIN forecast_requests USING (item_id, store_id)
    GROUP BY item_id, store_id
    ORDER BY count(DISTINCT request_id) DESC, item_id, store_id
    LIMIT 1
)
SELECT item_id, store_id, date, forecast_report.sales, is_holdout, predicted_sales, hybrid_forecast,
       history_avg, llm_archetype, validation_mae, base_mae, hybrid_mae
FROM chosen
JOIN forecast_report USING (item_id, store_id)
JOIN backtest USING (item_id, store_id)
LEFT JOIN holdout_forecasts USING (item_id, store_id, date)
