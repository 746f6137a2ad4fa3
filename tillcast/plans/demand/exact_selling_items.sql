-- The exact counts that approx_selling_items estimates.
-- uses: sales_panel
SELECT dimension, member, wm_yr_wk, sum(sales)::BIGINT AS units, count(DISTINCT item_id) AS selling_items
FROM (
    SELECT *, unnest(['all', 'state', 'store']) AS dimension, unnest(['all', state_id, store_id]) AS member
    FROM sales_panel
    WHERE sales > 0
)
GROUP BY ALL
