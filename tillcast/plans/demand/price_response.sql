-- uses: feature_table
SELECT dept_id,
       CASE WHEN round(price_rel_mean, 9) < 0.8 THEN 'deep_cut'
            WHEN round(price_rel_mean, 9) < 0.95 THEN 'cut'
            WHEN round(price_rel_mean, 9) < 1.05 THEN 'usual'
            ELSE 'raised' END AS price_band,
       count(*) AS row_count, sum(sales)::BIGINT AS units, sum(sales * sell_price) AS revenue,
       units / nullif(sum(rmean_28), 0) AS lift
FROM feature_table
GROUP BY dept_id, price_band
