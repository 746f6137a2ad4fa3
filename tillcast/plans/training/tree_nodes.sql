-- One row per node of every saved model.
SELECT run_id, base_score, unnest(nodes, max_depth := 2) FROM model_runs
