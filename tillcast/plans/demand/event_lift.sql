-- uses: feature_table
SELECT event_name, dept_id, count(*) AS row_count, sum(sales)::BIGINT AS units,
       sum(rmean_28) AS expected_units, units / nullif(expected_units, 0) AS lift
FROM feature_table JOIN calendar_days USING (d)
WHERE event_name IS NOT NULL
GROUP BY event_name, dept_id
