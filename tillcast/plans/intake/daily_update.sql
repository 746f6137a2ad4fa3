-- uses: extended_history, upsert_prices, fit_target_encoding, calendar_cycles, leaf_conditions, latest_model
WITH features AS (
    SELECT *, sell_price / nullif(avg(sell_price) OVER (PARTITION BY item_id, store_id), 0) AS price_rel_mean
    FROM extended_history JOIN upsert_prices USING (store_id, item_id, wm_yr_wk)
), inputs AS (
    SELECT * EXCLUDE (item_target_enc, llm_archetype),
           coalesce(item_target_enc, (SELECT max(global_mean) FROM fit_target_encoding)) AS item_target_enc,
           coalesce(llm_archetype, 'Unknown') AS llm_archetype
    FROM (SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL)
    JOIN calendar_cycles USING (date)
    LEFT JOIN fit_target_encoding USING (item_id)
    LEFT JOIN item_archetypes USING (item_id)
    WHERE d > (SELECT max(d) FROM daily_sales)
), reached AS (
    SELECT id, d::INT AS d, base_score, leaf_value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM inputs) ON * EXCLUDE (id, d) INTO NAME feature VALUE cell)
    JOIN (leaf_conditions SEMI JOIN latest_model USING (run_id)) USING (feature)
    GROUP BY id, d, base_score, tree, leaf, leaf_value
    HAVING bool_and(goes_left = coalesce(TRY_CAST(cell AS DOUBLE) <= threshold, cell IN categories))
)
SELECT item_id, store_id, date, sales, sell_price, price_rel_mean,
       exp(any_value(base_score) + sum(leaf_value)) AS predicted_sales
FROM inputs JOIN reached USING (id, d)
GROUP BY ALL
