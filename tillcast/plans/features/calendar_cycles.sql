-- Per date, the model inputs that depend on nothing else.
-- uses: calendar_days
SELECT date,
       round(sin(isodow(date) * 2 * pi() / 7), 12) + 0 AS wday_sin,
       round(cos(isodow(date) * 2 * pi() / 7), 12) + 0 AS wday_cos,
       round(sin(month(date) * 2 * pi() / 12), 12) + 0 AS month_sin,
       round(cos(month(date) * 2 * pi() / 12), 12) + 0 AS month_cos
FROM calendar_days
