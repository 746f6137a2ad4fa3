-- uses: scored_rows
SELECT split, dimension, member, count(*) AS row_count,
       avg(abs(sales - predicted_sales)) AS mae, avg(predicted_sales - sales) AS bias
FROM (
    SELECT *, unnest(['all', 'store', 'dept', 'archetype']) AS dimension,
           unnest(['all', store_id, dept_id, llm_archetype]) AS member
    FROM scored_rows
    WHERE split <> 'train'
)
GROUP BY ALL
