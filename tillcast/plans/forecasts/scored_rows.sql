-- Feature rows with their item's attributes, their prediction and their place from the series' end.
-- uses: score_panel
SELECT split_rows.*, item_target_enc, llm_archetype, predicted_sales,
       row_number() OVER (PARTITION BY item_id, store_id ORDER BY date DESC) AS from_end
FROM split_rows
JOIN model_input USING (item_id, store_id, date)
JOIN score_panel USING (item_id, store_id, date)
