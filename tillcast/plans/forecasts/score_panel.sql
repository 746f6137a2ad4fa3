-- uses: reached_leaves
SELECT item_id, store_id, date, split, sales, exp(any_value(base_score) + sum(leaf_value)) AS predicted_sales
FROM reached_leaves SEMI JOIN latest_model USING (run_id)
GROUP BY ALL
