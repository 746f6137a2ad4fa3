-- uses: split_rows
SELECT split, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
       count(DISTINCT (item_id, store_id)) AS series_count, sum(sales)::BIGINT AS units
FROM split_rows
GROUP BY split
