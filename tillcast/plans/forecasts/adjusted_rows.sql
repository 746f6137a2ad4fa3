-- Scored rows with the recorded reply's number or, without one, the rounded prediction.
-- uses: scored_rows, parse_forecast_replies
SELECT scored_rows.*, reply_units IS NULL AS used_fallback,
       coalesce(reply_units, round_even(predicted_sales, 0)::BIGINT) AS final_prediction
FROM scored_rows
LEFT JOIN (SELECT *, target_date AS date FROM parse_forecast_replies) USING (item_id, store_id, date)
