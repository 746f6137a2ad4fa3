-- uses: feature_table, dated_requests
SELECT item_id, store_id, date,
       (row_number() OVER (PARTITION BY item_id, store_id ORDER BY date))::INT AS row_no, sales, sell_price
FROM feature_table
JOIN (SELECT item_id, store_id, max(date) AS cutoff FROM dated_requests GROUP BY ALL) USING (item_id, store_id)
WHERE date <= cutoff
