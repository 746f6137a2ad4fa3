-- uses: current_reports
SELECT item_id, store_id, date, sales, report_id, reports FROM current_reports
