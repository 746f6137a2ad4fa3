-- uses: validate_requests, adjusted_rows
SELECT request_id, request.item_id, request.store_id, target_date, status, sales AS actual_sales,
       round_even(predicted_sales, 2) AS baseline, final_prediction,
       round_even(abs(final_prediction - predicted_sales), 2) AS adjustment_made,
       abs(final_prediction - sales) AS error
FROM dated_requests AS request
JOIN validate_requests USING (request_id)
LEFT JOIN adjusted_rows AS day
       ON day.item_id = request.item_id AND day.store_id = request.store_id
      AND day.date = IF(status = 'ok', request.date, NULL)
