SELECT item_id, store_id, target_date, reply_id,
       CASE WHEN reply IS NULL THEN 'failed'
            WHEN digits = '' THEN 'no_number'
            WHEN TRY_CAST(digits AS BIGINT) IS NULL THEN 'overflow'
            ELSE 'ok' END AS outcome,
       TRY_CAST(digits AS BIGINT) AS reply_units
FROM (SELECT *, regexp_extract(reply, '[0-9]+') AS digits FROM forecast_replies)
QUALIFY row_number() OVER (PARTITION BY item_id, store_id, target_date ORDER BY replied_at DESC, reply_id DESC) = 1
