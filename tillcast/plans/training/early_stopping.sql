-- uses: reached_leaves
WITH staged AS (
    SELECT run_id, tree, sales,
           base_score + sum(leaf_value) OVER (PARTITION BY run_id, item_id, store_id, date ORDER BY tree) AS score
    FROM reached_leaves
    WHERE split = 'validation'
), curve AS (
    SELECT run_id, tree AS round_no, avg(abs(sales - exp(score))) AS validation_mae,
           (min([round(validation_mae, 11), round_no]) OVER (PARTITION BY run_id ORDER BY round_no))[2] AS best
    FROM staged
    GROUP BY run_id, round_no
)
SELECT run_id, round_no, validation_mae, round_no = max(best) OVER (PARTITION BY run_id) AS is_best
FROM curve
WHERE NOT EXISTS (
    SELECT 1 FROM curve AS earlier
    WHERE earlier.run_id = curve.run_id AND earlier.round_no < curve.round_no
      AND earlier.round_no - earlier.best >= 50
)
