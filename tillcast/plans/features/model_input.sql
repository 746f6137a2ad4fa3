-- uses: split_rows, fit_target_encoding, calendar_cycles
SELECT item_id, store_id, item_target_enc, sell_price, wday_sin, wday_cos, month_sin, month_cos, year,
       lag_7, lag_28, rmean_7, rmean_28, price_rel_mean, coalesce(llm_archetype, 'Unknown') AS llm_archetype,
       sales, date, split
FROM split_rows
JOIN fit_target_encoding USING (item_id)
JOIN calendar_cycles USING (date)
LEFT JOIN item_archetypes USING (item_id)
