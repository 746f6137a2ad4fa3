-- uses: holdout_forecasts
SELECT item_id, store_id, count(*)::INT AS days,
       avg(abs(sales - base_forecast)) AS base_mae, avg(abs(sales - hybrid_forecast)) AS hybrid_mae,
       (base_mae - hybrid_mae) / nullif(base_mae, 0) * 100 AS improvement_pct,
       hybrid_mae < base_mae AS hybrid_wins
FROM holdout_forecasts
GROUP BY item_id, store_id
