-- The smoothing in closed form: a sale's weight falls by 0.9 with every later sale.
-- uses: daily_sales
WITH known AS (
    SELECT id, sales, row_number() OVER (PARTITION BY id ORDER BY d) AS cell
    FROM daily_sales
    WHERE sales IS NOT NULL
), sold AS (
    SELECT id, sales, cell - lag(cell) OVER (PARTITION BY id ORDER BY cell) AS gap,
           pow(0.9, row_number() OVER (PARTITION BY id ORDER BY cell DESC) - 1) AS decay
    FROM known
    WHERE sales > 0
)
SELECT item_id, store_id,
       sum(decay * IF(gap IS NULL, sales, 0.1 * sales)) AS demand_size,
       sum(decay * coalesce(0.1 * gap, 1)) AS demand_gap,
       coalesce(demand_size / demand_gap, 0) AS daily_forecast
FROM sales_wide LEFT JOIN sold USING (id)
GROUP BY item_id, store_id
