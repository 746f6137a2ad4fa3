-- uses: feature_table
SELECT kind, entity, row_number() OVER (PARTITION BY kind ORDER BY entity) AS sort_no
FROM (
    SELECT 'item' AS kind, item_id AS entity FROM feature_table
    UNION
    SELECT 'store', store_id FROM feature_table
)
