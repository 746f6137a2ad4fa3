-- uses: series_intermittency
WITH marked AS (
    SELECT *, count(*) FILTER (sales > 0) OVER so_far > 0 AS launched,
           count(*) FILTER (sales IS DISTINCT FROM 0) OVER so_far AS spell,
           sum(sales) OVER (PARTITION BY id) AS total
    FROM daily_sales
    WINDOW so_far AS (PARTITION BY id ORDER BY d)
), suspects AS (
    SELECT item_id, store_id, total, observed_days, min(d) AS from_d, count(*)::INT AS days,
           max(d) = (SELECT max(d) FROM daily_sales) AS is_open
    FROM marked JOIN series_intermittency USING (item_id, store_id)
    WHERE launched AND sales = 0
    GROUP BY item_id, store_id, spell, total, selling_days, observed_days
    HAVING pow(1 - selling_days / (observed_days - days + 1), days) < 1e-6
)
SELECT item_id, store_id, from_d, days,
       IF(is_open AND days >= 28, 0, total / (observed_days - sum(days) OVER series) * days) AS lost_units,
       is_open, is_open AND days >= 28 AS is_delisting
FROM suspects
WINDOW series AS (PARTITION BY item_id, store_id)
