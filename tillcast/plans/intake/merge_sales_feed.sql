-- uses: daily_sales, current_reports
SELECT item_id, store_id, d, coalesce(report.sales, daily_sales.sales) AS sales,
       CASE WHEN report_id IS NULL THEN 'export' WHEN id IS NULL THEN 'added' ELSE 'replaced' END AS origin
FROM daily_sales FULL JOIN current_reports AS report USING (item_id, store_id, d)
