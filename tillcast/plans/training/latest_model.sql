SELECT run_id, trained_at, mae, len(features)::INT AS feature_count,
       list_unique([node.tree FOR node IN nodes])::INT AS tree_count
FROM model_runs
ORDER BY trained_at DESC, run_id DESC
LIMIT 1
