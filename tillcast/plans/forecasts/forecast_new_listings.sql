-- uses: model_input
WITH listed AS (
    SELECT item_id, store_id, min(launch_date) AS launch_date,
           max(max(sell_price) FILTER (isfinite(sell_price))) OVER (PARTITION BY item_id) AS price
    FROM new_listings
    GROUP BY item_id, store_id
), labelled AS (
    SELECT listed.*, saved.llm_archetype IS NULL AS is_new,
           coalesce(saved.llm_archetype, CASE WHEN price IS NULL THEN 'Unknown'
                                              WHEN price < 3 THEN 'High-Volume Staple'
                                              WHEN price >= 10 THEN 'Sporadic High-Ticket'
                                              ELSE 'Slow-Moving Inventory' END) AS llm_archetype
    FROM listed LEFT JOIN item_archetypes AS saved USING (item_id)
), trained AS (
    SELECT llm_archetype, count(*) AS row_count, sum(sales) AS units
    FROM model_input
    WHERE split = 'train'
    GROUP BY llm_archetype
)
SELECT item_id, store_id, launch_date, llm_archetype, is_new,
       (coalesce(units, 0) + 10 * (SELECT max(global_mean) FROM fit_target_encoding)) / (coalesce(row_count, 0) + 10)
           AS daily_forecast
FROM labelled LEFT JOIN trained USING (llm_archetype)
