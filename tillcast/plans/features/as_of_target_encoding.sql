-- uses: feature_table
SELECT item_id, date, coalesce(sum(row_count) OVER item_past, 0)::BIGINT AS past_rows,
       (coalesce(sum(units) OVER item_past, 0) + 10 * sum(units) OVER past / sum(row_count) OVER past)
           / (past_rows + 10) AS item_target_enc
FROM (SELECT item_id, date, d, count(*) AS row_count, sum(sales) AS units FROM feature_table GROUP BY ALL)
WINDOW past AS (ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       item_past AS (PARTITION BY item_id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
