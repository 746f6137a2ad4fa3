-- uses: split_rows
SELECT item_id, train_rows, (units + 10 * global_mean) / (train_rows + 10) AS item_target_enc, global_mean
FROM (
    SELECT item_id, count(*) FILTER (split = 'train') AS train_rows,
           sum(IF(split = 'train', sales, 0)) AS units,
           (SELECT avg(sales) FROM split_rows WHERE split = 'train') AS global_mean
    FROM split_rows
    GROUP BY item_id
)
