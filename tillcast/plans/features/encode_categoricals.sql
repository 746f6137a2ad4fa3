-- uses: model_input
SELECT feature, category,
       IF(train_rows > 0,
          row_number() OVER (PARTITION BY feature, train_rows > 0 ORDER BY category) - 1,
          count(*) FILTER (train_rows > 0) OVER (PARTITION BY feature)) AS code,
       train_rows
FROM (
    SELECT feature, category, count(*) FILTER (split = 'train') AS train_rows
    FROM model_input UNPIVOT (category FOR feature IN (item_id, store_id, llm_archetype))
    GROUP BY ALL
)
