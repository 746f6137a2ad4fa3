-- The calendar with typed days, and null for every spelling of "no event".
SELECT d AS day_name, substr(d, 3)::INT AS d, date::DATE AS date, wm_yr_wk,
       nullif(nullif(event_name_1, ''), 'None') AS event_name
FROM retail_calendar
