-- uses: validate_requests, calendar_events
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY date))::INT AS line_no,
       date, sales, event_name
FROM (
    SELECT request_id, earlier.date, sales, event_name
    FROM dated_requests AS request JOIN calendar_events AS earlier USING (item_id, store_id)
    WHERE earlier.date < request.date
      AND request_id IN (SELECT request_id FROM validate_requests WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY earlier.date DESC) <= context_days
)
