-- uses: scored_rows
SELECT dimension, count(*) AS daily_totals,
       sum(abs(model - units)) / nullif(sum(units), 0) AS model_error,
       sum(abs(naive - units)) / nullif(sum(units), 0) AS naive_error
FROM (
    SELECT dimension, member, date, sum(sales) AS units, sum(predicted_sales) AS model, sum(lag_7) AS naive
    FROM (
        SELECT *, unnest(['all', 'state', 'store', 'cat', 'dept', 'item']) AS dimension,
               unnest(['all', state_id, store_id, cat_id, dept_id, item_id]) AS member
        FROM scored_rows
        WHERE split = 'test'
    )
    GROUP BY ALL
)
GROUP BY dimension
