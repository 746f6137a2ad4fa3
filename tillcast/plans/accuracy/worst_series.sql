-- uses: scored_rows
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY round(error_value, 6) DESC, item_id))::INT AS rank_no,
       item_id, error_value, units, forecast_units
FROM (
    SELECT store_id, item_id, sum(abs(sales - predicted_sales) * sell_price) AS error_value,
           sum(sales)::BIGINT AS units, sum(predicted_sales) AS forecast_units
    FROM scored_rows
    WHERE split = 'test'
    GROUP BY ALL
)
QUALIFY rank_no <= 10
