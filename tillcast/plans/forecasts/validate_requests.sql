-- uses: dated_requests, feature_table
SELECT request_id, context_days,
       CASE WHEN item_id IS NULL OR store_id IS NULL OR target_date IS NULL OR context_days < 0
                THEN 'invalid_request'
            WHEN date IS NULL THEN 'invalid_date'
            WHEN sales IS NULL THEN 'not_found'
            ELSE 'ok' END AS status
FROM dated_requests LEFT JOIN feature_table USING (item_id, store_id, date)
