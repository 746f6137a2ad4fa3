-- uses: split_rows
WITH counts AS (
    SELECT feature, round(200 * asinh(100 * x)) AS step,
           count(*) FILTER (split = 'train') AS earlier, count(*) FILTER (split = 'test') AS later
    FROM split_rows UNPIVOT (x FOR feature IN (sell_price, lag_7, lag_28, rmean_7, rmean_28, price_rel_mean))
    WHERE split <> 'validation'
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(earlier) OVER (PARTITION BY feature ORDER BY step) AS so_far,
           sum(earlier) OVER (PARTITION BY feature) AS total
    FROM counts
), bins AS (
    SELECT feature, sum(earlier) + 0.5::DOUBLE AS earlier, sum(later) + 0.5::DOUBLE AS later
    FROM ranked
    GROUP BY feature, least(10 * (so_far - ranked.earlier) // total, 9), least(10 * so_far // total, 9)
), shares AS (
    SELECT feature, earlier / sum(earlier) OVER same AS p, later / sum(later) OVER same AS q
    FROM bins
    WINDOW same AS (PARTITION BY feature)
)
SELECT feature, count(*) AS bins, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY feature
