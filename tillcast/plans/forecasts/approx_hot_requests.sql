SELECT item_id, store_id, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM forecast_requests
WHERE item_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY item_id, store_id
QUALIFY requests * 200 >= total_requests
