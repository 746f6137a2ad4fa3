-- uses: current_reports, parse_forecast_replies
SELECT store_id, date, count(*) AS pairs, count(reply_units) AS scored,
       avg(abs(reply_units - sales)) AS mae, avg(reply_units - sales) AS bias
FROM current_reports
JOIN (SELECT *, target_date AS date FROM parse_forecast_replies) USING (item_id, store_id, date)
GROUP BY store_id, date
