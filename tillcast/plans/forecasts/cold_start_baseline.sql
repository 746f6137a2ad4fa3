-- uses: model_input
SELECT listing_id, item_id, store_id, listing.llm_archetype, coalesce(row_count, 0) AS train_rows,
       (coalesce(units, 0) + 10 * (SELECT max(global_mean) FROM fit_target_encoding)) / (train_rows + 10)
           AS baseline
FROM (
    SELECT listing_id, item_id, store_id, coalesce(llm_archetype, 'Unknown') AS llm_archetype
    FROM new_listings LEFT JOIN item_archetypes USING (item_id)
) AS listing
LEFT JOIN (
    SELECT llm_archetype, count(*) AS row_count, sum(sales) AS units
    FROM model_input
    WHERE split = 'train'
    GROUP BY llm_archetype
) USING (llm_archetype)
