-- uses: tree_nodes
SELECT run_id, feature, count(node) AS splits,
       (row_number() OVER (PARTITION BY run_id ORDER BY splits DESC, place))::INT AS rank_no,
       rank_no <= 5 AS is_top
FROM (SELECT run_id, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM model_runs)
LEFT JOIN tree_nodes USING (run_id, feature)
GROUP BY run_id, feature, place
