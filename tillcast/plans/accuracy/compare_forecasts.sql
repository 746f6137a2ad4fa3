-- uses: adjusted_rows
SELECT dimension, member, count(*) AS row_count, count(*) FILTER (used_fallback) AS fallback_rows,
       avg(abs(sales - predicted_sales)) AS base_mae, avg(abs(sales - final_prediction)) AS hybrid_mae,
       (base_mae - hybrid_mae) / nullif(base_mae, 0) * 100 AS improvement_pct,
       hybrid_mae < base_mae AS hybrid_wins
FROM (
    SELECT adjusted_rows.*, unnest(['all', 'store', 'archetype', 'day_type']) AS dimension,
           unnest(['all', store_id, llm_archetype, IF(event_name IS NULL, 'plain', 'event')]) AS member
    FROM adjusted_rows JOIN calendar_days USING (d)
    WHERE from_end <= 28
)
GROUP BY dimension, member
