-- uses: reached_leaves
SELECT run_id, count(*) AS row_count, avg(abs(y - p)) AS test_mae,
       avg(2 * (y * pow(p, -0.1) / 0.1 + pow(p, 0.9) / 0.9 - pow(y, 0.9) / 0.09)) AS tweedie_deviance,
       (row_number() OVER (ORDER BY test_mae, run_id))::INT AS rank_no,
       run_id = (SELECT run_id FROM latest_model) AS is_latest
FROM (
    SELECT run_id, sales AS y, exp(base_score + sum(leaf_value)) AS p
    FROM reached_leaves
    WHERE split = 'test'
    GROUP BY run_id, base_score, item_id, store_id, date, sales
)
GROUP BY run_id
