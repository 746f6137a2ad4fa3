-- One row per request, with its date if that is real and spelled exactly.
SELECT DISTINCT request_id, item_id, store_id, target_date, coalesce(context_days, 7) AS context_days,
       IF(strftime(TRY_CAST(target_date AS DATE), '%Y-%m-%d') = target_date AND length(target_date) = 10
          AND target_date >= '0001', TRY_CAST(target_date AS DATE), NULL) AS date
FROM forecast_requests
