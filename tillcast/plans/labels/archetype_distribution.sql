-- uses: item_profile
SELECT llm_archetype, count(*) AS item_count, count(*) / sum(count(*)) OVER () AS item_share,
       count(item_profile.item_id) AS profiled_items,
       avg(avg_daily_sales) AS avg_daily_sales, avg(sales_volatility) AS sales_volatility,
       avg(zero_sales_pct) AS zero_sales_pct, avg(avg_price) AS avg_price
FROM item_archetypes LEFT JOIN item_profile USING (item_id)
GROUP BY llm_archetype
