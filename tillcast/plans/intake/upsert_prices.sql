-- uses: weekly_prices, winning_lines
SELECT store_id, item_id, wm_yr_wk, coalesce(line.sell_price, listed.sell_price) AS sell_price,
       CASE WHEN listed.item_id IS NULL THEN 'inserted'
            WHEN line_id IS NULL OR line.sell_price = listed.sell_price THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM weekly_prices AS listed FULL JOIN winning_lines AS line USING (store_id, item_id, wm_yr_wk)
