-- uses: scored_rows
SELECT llm_archetype, method, count(*) AS row_count,
       avg(abs(sales - forecast)) AS mae, sqrt(avg(pow(sales - forecast, 2))) AS rmse
FROM (
    SELECT llm_archetype, sales,
           unnest(['model', 'zero', 'lag_7', 'lag_28', 'rmean_7', 'rmean_28', 'item_target_enc']) AS method,
           unnest([predicted_sales, 0, lag_7, lag_28, rmean_7, rmean_28, item_target_enc]) AS forecast
    FROM scored_rows
    WHERE split = 'test'
)
GROUP BY ALL
