-- Per series and day, the accepted report that was sent last, and how many there were.
-- uses: calendar_days
SELECT item_id, store_id, calendar_days.d, date, wm_yr_wk, sales, report_id, count(*) OVER same_day AS reports
FROM (SELECT DISTINCT * FROM sales_feed) AS feed JOIN calendar_days ON feed.d = day_name
WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND sales >= 0
WINDOW same_day AS (PARTITION BY item_id, store_id, date)
QUALIFY row_number() OVER (same_day ORDER BY reported_at DESC, report_id DESC) = 1
