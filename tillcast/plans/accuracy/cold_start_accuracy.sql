-- uses: cold_start_baseline, current_reports
SELECT llm_archetype, count(DISTINCT (item_id, store_id)) AS series_count, count(*) AS row_count,
       avg(abs(sales - baseline)) AS archetype_mae,
       avg(abs(sales - (SELECT max(global_mean) FROM fit_target_encoding))) AS global_mae
FROM current_reports
JOIN (SELECT DISTINCT item_id, store_id, llm_archetype, baseline FROM cold_start_baseline)
USING (item_id, store_id)
JOIN (SELECT item_id, store_id, min(launch_date) AS launch FROM new_listings GROUP BY ALL)
USING (item_id, store_id)
WHERE date - launch BETWEEN 0 AND 27
GROUP BY llm_archetype
