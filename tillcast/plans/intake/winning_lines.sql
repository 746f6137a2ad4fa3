-- Per store, item and week, the well-formed price line that was received last.
-- uses: ingest_price_lines
SELECT DISTINCT ON (store_id, item_id, wm_yr_wk) store_id, item_id, wm_yr_wk, sell_price, line_id
FROM ingest_price_lines JOIN price_lines USING (line_id)
WHERE status = 'ok'
ORDER BY received_at DESC, line_id DESC
