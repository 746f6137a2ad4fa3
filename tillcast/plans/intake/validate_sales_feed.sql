-- uses: current_reports
SELECT DISTINCT report_id,
       CASE WHEN item_id IS NULL OR store_id IS NULL THEN 'missing_key'
            WHEN date IS NULL THEN 'unknown_day'
            WHEN sales IS NULL OR sales < 0 THEN 'bad_sales'
            WHEN is_current THEN 'current'
            ELSE 'superseded' END AS status,
       IF(status IN ('current', 'superseded'), reported_at::DATE - date, NULL)::INT AS delay_days
FROM sales_feed
LEFT JOIN calendar_days ON sales_feed.d = day_name
LEFT JOIN (SELECT report_id, true AS is_current FROM current_reports) USING (report_id)
