SELECT date_trunc('hour', replied_at) - to_hours(hours_back) AS window_start, count(*) AS calls,
       count(*) FILTER (reply IS NULL) AS failed,
       count(reply) FILTER (TRY_CAST(regexp_extract(reply, '[0-9]+') AS BIGINT) IS NULL) AS unusable,
       (failed + unusable) / calls AS fallback_share
FROM (SELECT DISTINCT *, unnest(range(6)) AS hours_back FROM forecast_replies)
GROUP BY window_start
