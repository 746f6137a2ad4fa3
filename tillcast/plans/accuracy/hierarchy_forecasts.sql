-- uses: scored_rows
SELECT dimension, member, date, count(*) AS series_count, sum(sales)::BIGINT AS units,
       sum(predicted_sales) AS forecast_units, sum(predicted_sales * sell_price) AS forecast_revenue
FROM (
    SELECT *, unnest(['all', 'state', 'store', 'cat', 'dept']) AS dimension,
           unnest(['all', state_id, store_id, cat_id, dept_id]) AS member
    FROM scored_rows
    WHERE split = 'test'
)
GROUP BY ALL
