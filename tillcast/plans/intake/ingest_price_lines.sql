WITH split AS (
    SELECT DISTINCT line_id,
           IF(regexp_full_match(line || ',', '(("[^"]*"|[^",]*),){4}'),
              [replace(field, '"', '') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^",]*),', 1)],
              NULL) AS fields
    FROM price_lines
), judged AS (
    SELECT *,
           CASE WHEN fields = ['store_id', 'item_id', 'wm_yr_wk', 'sell_price'] THEN 'header'
                WHEN fields[1] <> '' AND fields[2] <> '' AND regexp_full_match(fields[3], '[0-9]{1,9}')
                     AND regexp_full_match(fields[4], '[0-9]{1,9}(\.[0-9]+)?') THEN 'ok'
                ELSE 'malformed' END AS status
    FROM split
)
SELECT line_id, status,
       IF(status = 'ok', fields[1], NULL) AS store_id,
       IF(status = 'ok', fields[2], NULL) AS item_id,
       IF(status = 'ok', fields[3], NULL)::INT AS wm_yr_wk,
       IF(status = 'ok', fields[4], NULL)::DOUBLE AS sell_price
FROM judged
