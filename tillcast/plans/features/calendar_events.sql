-- uses: feature_table
SELECT item_id, store_id, date, sales, event_name, event_name IS NOT NULL AS has_event
FROM feature_table JOIN calendar_days USING (date)
