-- uses: daily_sales
WITH marked AS (
    SELECT *, count(*) FILTER (sales > 0) OVER days > 0 AS launched,
           count(*) FILTER (sales IS DISTINCT FROM 0) OVER days AS spell
    FROM daily_sales
    WINDOW days AS (PARTITION BY id ORDER BY d)
)
SELECT item_id, store_id,
       (count(*) FILTER (sales > 0))::INT AS selling_days,
       (count(sales) FILTER (launched))::INT AS observed_days,
       observed_days / nullif(selling_days, 0) AS mean_interval,
       var_samp(sales) FILTER (sales > 0) / pow(avg(sales) FILTER (sales > 0), 2) AS size_cv2,
       max(zeros)::INT AS longest_zero_run
FROM (SELECT *, count(*) FILTER (launched AND sales = 0) OVER (PARTITION BY id, spell) AS zeros FROM marked)
GROUP BY item_id, store_id
