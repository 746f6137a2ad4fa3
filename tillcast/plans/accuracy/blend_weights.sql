-- uses: adjusted_rows
SELECT llm_archetype, weight_pct, count(*) AS row_count,
       avg(abs(weight_pct / 100 * final_prediction + (1 - weight_pct / 100) * predicted_sales - sales)) AS mae,
       row_number() OVER (PARTITION BY llm_archetype ORDER BY round(mae, 9), weight_pct) = 1 AS is_best
FROM (SELECT *, unnest(range(0, 101, 10))::INT AS weight_pct FROM adjusted_rows WHERE from_end <= 28)
GROUP BY llm_archetype, weight_pct
