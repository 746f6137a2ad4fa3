-- The leaf that each row reaches in each tree: all rows for the newest run, the held-out ones for the others.
-- uses: model_input, tree_nodes, latest_model
WITH RECURSIVE walk AS (
    SELECT model_input AS x, run_id, tree, node
    FROM model_input
    JOIN tree_nodes ON node = 0 AND (split <> 'train' OR run_id = (SELECT run_id FROM latest_model))
    UNION ALL
    SELECT x, run_id, tree,
           IF(CASE feature
                  WHEN 'item_id' THEN x.item_id IN categories
                  WHEN 'store_id' THEN x.store_id IN categories
                  WHEN 'llm_archetype' THEN x.llm_archetype IN categories
                  WHEN 'item_target_enc' THEN x.item_target_enc <= threshold
                  WHEN 'sell_price' THEN x.sell_price <= threshold
                  WHEN 'wday_sin' THEN x.wday_sin <= threshold
                  WHEN 'wday_cos' THEN x.wday_cos <= threshold
                  WHEN 'month_sin' THEN x.month_sin <= threshold
                  WHEN 'month_cos' THEN x.month_cos <= threshold
                  WHEN 'year' THEN x.year <= threshold
                  WHEN 'lag_7' THEN x.lag_7 <= threshold
                  WHEN 'lag_28' THEN x.lag_28 <= threshold
                  WHEN 'rmean_7' THEN x.rmean_7 <= threshold
                  WHEN 'rmean_28' THEN x.rmean_28 <= threshold
                  WHEN 'price_rel_mean' THEN x.price_rel_mean <= threshold
              END, left_node, right_node)
    FROM walk JOIN tree_nodes USING (run_id, tree, node)
    WHERE feature IS NOT NULL
)
SELECT x.item_id, x.store_id, x.date, x.split, x.sales, run_id, base_score, tree, leaf_value
FROM walk JOIN tree_nodes USING (run_id, tree, node)
WHERE feature IS NULL
