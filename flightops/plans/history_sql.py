"""Reference SQL (DuckDB dialect) for the flight history jobs."""

_TRIM = "'^[ \\t\\r\\n]+|[ \\t\\r\\n]+$'"


def _clean(col: str) -> str:
    return f"nullif(upper(regexp_replace({col}, {_TRIM}, '', 'g')), '')"


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


_DATE_TEXT = f"nullif(regexp_replace(DATE, {_TRIM}, '', 'g'), '')"

# Canonical history rows (h), series rows with y (s) and the series window (w).
HISTORY_CTE = f"""
h0 AS (
  SELECT ROW_ID AS row_id,
    CAST(coalesce(try_strptime({_DATE_TEXT}, '%Y-%m-%d'), try_strptime({_DATE_TEXT}, '%m/%d/%Y')) AS DATE) AS fl_date,
    DAY_OF_WEEK AS day_of_week, {_clean('AIRLINE')} AS airline, FLIGHT_NUMBER AS flight_number,
    TAIL_NUMBER AS tail_number, {_clean('ORIGIN_AIRPORT')} AS origin, {_clean('DESTINATION_AIRPORT')} AS dest,
    SCHEDULED_DEPARTURE AS crs_dep_time, DEPARTURE_TIME AS departure_time, {_nan('DEPARTURE_DELAY')} AS dep_delay,
    {_nan('DISTANCE')} AS distance, SCHEDULED_ARRIVAL AS crs_arr_time, ARRIVAL_TIME AS arrival_time,
    {_nan('ARRIVAL_DELAY')} AS arr_delay, {_nan('CANCELLED')} AS cancelled, CANCELLATION_REASON AS cancellation_reason,
    {_nan('AIR_SYSTEM_DELAY')} AS nas_delay, {_nan('SECURITY_DELAY')} AS security_delay,
    {_nan('AIRLINE_DELAY')} AS carrier_delay, {_nan('LATE_AIRCRAFT_DELAY')} AS late_aircraft_delay,
    {_nan('WEATHER_DELAY')} AS weather_delay
  FROM route_history
),
h AS (
  SELECT row_id, fl_date, day_of_week, airline, flight_number, tail_number, origin, dest,
    origin || '-' || dest AS route, crs_dep_time, departure_time, dep_delay, distance, crs_arr_time,
    arrival_time, arr_delay, cancelled, cancellation_reason, nas_delay, security_delay, carrier_delay,
    late_aircraft_delay, weather_delay
  FROM h0
),
s AS (
  SELECT *, arr_delay AS y,
    row_number() OVER (PARTITION BY airline, route ORDER BY fl_date ASC NULLS LAST, row_id) AS pos,
    count(*) OVER (PARTITION BY airline, route) AS n
  FROM h WHERE route IS NOT NULL
)"""

_W = "PARTITION BY airline, route ORDER BY pos"

WINDOW_CTE = HISTORY_CTE + f""",
f AS (
  SELECT *,
    coalesce(lag(y, 1) OVER ({_W}), 0) AS lag_1, coalesce(lag(y, 2) OVER ({_W}), 0) AS lag_2,
    coalesce(lag(y, 3) OVER ({_W}), 0) AS lag_3, coalesce(lag(y, 7) OVER ({_W}), 0) AS lag_7,
    coalesce(lag(y, 14) OVER ({_W}), 0) AS lag_14,
    coalesce(y - lag(y, 1) OVER ({_W}), 0) AS diff_1, coalesce(y - lag(y, 7) OVER ({_W}), 0) AS diff_7,
    CASE WHEN count(y) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(y) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_mean_7,
    CASE WHEN count(y) OVER ({_W} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
         THEN avg(y) OVER ({_W} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS rolling_mean_30,
    CASE WHEN count(y) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN stddev_samp(y) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_std_7,
    coalesce(y, last_value(y IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
      AS y_filled
  FROM s
)"""

CODES_CTE = """
a_codes AS (SELECT airline, CAST(row_number() OVER (ORDER BY airline) - 1 AS INTEGER) AS airline_code
            FROM (SELECT DISTINCT airline FROM h WHERE airline IS NOT NULL)),
r_codes AS (SELECT route, CAST(row_number() OVER (ORDER BY route) - 1 AS INTEGER) AS route_code
            FROM (SELECT DISTINCT route FROM h WHERE route IS NOT NULL)),
codes AS (
  SELECT p.airline, p.route, coalesce(a.airline_code, -1) AS airline_code, coalesce(r.route_code, -1) AS route_code
  FROM (SELECT DISTINCT airline, route FROM h) p
  LEFT JOIN a_codes a ON p.airline = a.airline LEFT JOIN r_codes r ON p.route = r.route
)"""

INGEST_ROUTE_HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM h"

CALENDAR_FEATURES_SQL = "WITH " + HISTORY_CTE + """
SELECT row_id, fl_date, CAST(isodow(fl_date) - 1 AS INTEGER) AS weekday, CAST(weekofyear(fl_date) AS INTEGER) AS week_of_year,
  CAST(month(fl_date) AS INTEGER) AS month, isodow(fl_date) - 1 >= 5 AS is_weekend
FROM h
"""

ROUTE_SEARCH_SQL = "WITH " + HISTORY_CTE + """
SELECT route, CAST(row_number() OVER (ORDER BY route) AS INTEGER) AS rank, false AS resolved
FROM (SELECT DISTINCT route FROM h WHERE route IS NOT NULL ORDER BY route LIMIT 50)
"""

ROUTE_AIRLINES_SQL = "WITH " + HISTORY_CTE + """
SELECT route, list_sort(list_distinct(list(airline))) AS airlines,
  list_sort(list_distinct(list(airline)))[1] AS default_airline
FROM h WHERE route IS NOT NULL GROUP BY route
"""

SERIES_CODES_SQL = "WITH " + HISTORY_CTE + "," + CODES_CTE + "\nSELECT * FROM codes"

LAG_FEATURES_SQL = "WITH " + WINDOW_CTE + "\nSELECT row_id, airline, route, lag_1, lag_2, lag_3, lag_7, lag_14 FROM f"
DIFF_FEATURES_SQL = "WITH " + WINDOW_CTE + "\nSELECT row_id, airline, route, diff_1, diff_7 FROM f"
ROLLING_FEATURES_SQL = ("WITH " + WINDOW_CTE +
                        "\nSELECT row_id, airline, route, rolling_mean_7, rolling_mean_30, rolling_std_7 FROM f")
FORWARD_FILL_DELAY_SQL = "WITH " + WINDOW_CTE + "\nSELECT row_id, airline, route, y_filled FROM f"

CHRONOLOGICAL_SPLIT_SQL = "WITH " + HISTORY_CTE + """
SELECT row_id, airline, route, CAST(pos AS INTEGER) AS position,
  CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM s
"""

LATEST_PER_SERIES_SQL = "WITH " + HISTORY_CTE + """
SELECT row_id, airline, route, fl_date, arr_delay, dep_delay, weather_delay, nas_delay, security_delay,
  carrier_delay, late_aircraft_delay, crs_dep_time, crs_arr_time, distance
FROM s WHERE pos = n
"""

SCHEDULED_ROWS_SQL = "WITH " + HISTORY_CTE + "," + CODES_CTE + """,
chosen AS (
  SELECT row_id, airline, route, fl_date, false AS fallback FROM s WHERE y IS NULL
  UNION ALL
  SELECT row_id, airline, route, fl_date, true FROM s
  WHERE pos = n AND (airline, route) NOT IN (SELECT DISTINCT airline, route FROM s WHERE y IS NULL)
)
SELECT c.row_id, c.airline, c.route, c.fl_date, c.fallback,
  coalesce(k.airline_code, 0) AS airline_code, coalesce(k.route_code, 0) AS route_code
FROM chosen c LEFT JOIN codes k ON c.airline IS NOT DISTINCT FROM k.airline AND c.route = k.route
"""

PAD_SHORT_SERIES_SQL = "WITH " + HISTORY_CTE + """
SELECT airline, route, CAST(CASE WHEN n < 15 THEN pos + 15 - n ELSE pos END AS INTEGER) AS position,
  row_id AS source_row_id, CASE WHEN n < 15 THEN coalesce(y, 0) ELSE y END AS y
FROM s
UNION ALL
SELECT airline, route, CAST(k AS INTEGER), row_id, coalesce(y, 0)
FROM s, range(1, 16) t(k)
WHERE n < 15 AND pos = 1 AND k <= 15 - n
"""

SERIES_FEATURE_MATRIX_SQL = "WITH " + WINDOW_CTE + "," + CODES_CTE + """,
g AS (
  SELECT f.*, k.airline_code, k.route_code,
    avg(rolling_mean_7) OVER (PARTITION BY f.airline, f.route) AS m7,
    avg(rolling_mean_30) OVER (PARTITION BY f.airline, f.route) AS m30,
    avg(rolling_std_7) OVER (PARTITION BY f.airline, f.route) AS s7
  FROM f LEFT JOIN codes k ON f.airline IS NOT DISTINCT FROM k.airline AND f.route = k.route
)
SELECT row_id, airline, route,
  coalesce(weather_delay, 0) AS weather_delay, coalesce(nas_delay, 0) AS nas_delay,
  coalesce(security_delay, 0) AS security_delay, coalesce(carrier_delay, 0) AS carrier_delay,
  coalesce(late_aircraft_delay, 0) AS late_aircraft_delay, CAST(coalesce(crs_dep_time, 0) AS DOUBLE) AS crs_dep_time,
  CAST(coalesce(crs_arr_time, 0) AS DOUBLE) AS crs_arr_time, coalesce(distance, 0) AS distance,
  coalesce(dep_delay, 0) AS dep_delay,
  CAST(coalesce(isodow(fl_date) - 1, 0) AS DOUBLE) AS weekday, CAST(coalesce(weekofyear(fl_date), 0) AS DOUBLE) AS week_of_year,
  CAST(coalesce(month(fl_date), 0) AS DOUBLE) AS month,
  CAST(coalesce(CAST(isodow(fl_date) - 1 >= 5 AS INTEGER), 0) AS DOUBLE) AS is_weekend,
  CAST(coalesce(airline_code, 0) AS DOUBLE) AS airline_code, CAST(coalesce(route_code, 0) AS DOUBLE) AS route_code,
  diff_1, diff_7, lag_1, lag_2, lag_3, lag_7, lag_14,
  coalesce(rolling_mean_7, m7, 0) AS rolling_mean_7, coalesce(rolling_mean_30, m30, 0) AS rolling_mean_30,
  coalesce(rolling_std_7, s7, 0) AS rolling_std_7, y
FROM g
"""

FORECAST_CALENDAR_SQL = "WITH " + HISTORY_CTE + """,
last AS (SELECT airline, route, max(fl_date) AS d FROM s WHERE fl_date IS NOT NULL GROUP BY airline, route),
days AS (SELECT airline, route, CAST(k AS INTEGER) AS step, CAST(d + CAST(k AS INTEGER) AS DATE) AS date_std
         FROM last, range(1, 8) t(k))
SELECT airline, route, step, date_std, CAST(isodow(date_std) - 1 AS INTEGER) AS weekday,
  CAST(weekofyear(date_std) AS INTEGER) AS week_of_year, CAST(month(date_std) AS INTEGER) AS month,
  isodow(date_std) - 1 >= 5 AS is_weekend
FROM days
"""

RECURSIVE_FORECAST_SQL = "WITH RECURSIVE " + WINDOW_CTE + """,
seeds AS (
  SELECT airline, route, list(y_filled ORDER BY pos DESC)[1:30] AS recent
  FROM f WHERE pos > n - 30 GROUP BY airline, route
),
last AS (SELECT airline, route, max(fl_date) AS d FROM s WHERE fl_date IS NOT NULL GROUP BY airline, route),
steps(airline, route, step, d, recent, prediction) AS (
  SELECT seeds.airline, seeds.route, 0, last.d, recent, CAST(NULL AS DOUBLE)
  FROM seeds JOIN last ON seeds.airline = last.airline AND seeds.route = last.route
  UNION ALL
  SELECT airline, route, step + 1, d, list_prepend(p, recent)[1:30], p
  FROM (SELECT *, 1 + 0.5 * coalesce(recent[1], 0) + 0.2 * coalesce(recent[7], 0)
                  + 0.1 * coalesce(list_avg(recent[1:7]), 0) + 0.05 * coalesce(list_avg(recent[1:30]), 0) AS p
        FROM steps WHERE step < 7)
)
SELECT airline, route, CAST(step AS INTEGER) AS step, CAST(d + CAST(step AS INTEGER) AS DATE) AS date_std, prediction
FROM steps WHERE step > 0
"""

HISTORY_DAYS_SQL = "WITH " + HISTORY_CTE + """
SELECT airline, route, count(DISTINCT fl_date) AS days FROM s GROUP BY airline, route
"""

CHOOSE_FORECAST_METHOD_SQL = "WITH " + HISTORY_CTE + """
SELECT airline, route, count(DISTINCT fl_date) AS days,
  CASE WHEN 7 < 15 OR count(DISTINCT fl_date) < 30 THEN 'recursive' ELSE 'seasonal' END AS method
FROM s GROUP BY airline, route
"""

DAILY_CTE = HISTORY_CTE + """,
daily AS (
  SELECT airline, route, fl_date, avg(y) AS mean_delay, count(*) AS flights
  FROM s WHERE fl_date IS NOT NULL GROUP BY airline, route, fl_date
)"""

DAILY_MEAN_DELAY_SQL = "WITH " + DAILY_CTE + "\nSELECT * FROM daily"

WINSORIZE_DAILY_SQL = "WITH " + DAILY_CTE + """,
b AS (SELECT airline, route, quantile_cont(mean_delay, 0.01) AS lo, quantile_cont(mean_delay, 0.99) AS hi
      FROM daily WHERE mean_delay IS NOT NULL GROUP BY airline, route)
SELECT d.airline, d.route, d.fl_date, least(greatest(d.mean_delay, b.lo), b.hi) AS y, b.lo AS floor, b.hi AS cap
FROM daily d JOIN b ON d.airline = b.airline AND d.route = b.route WHERE d.mean_delay IS NOT NULL
"""

_LOWER = "(SELECT coalesce(avg(arr_delay), 0) - 3 * coalesce(stddev_samp(arr_delay), 1) FROM h)"

DELAY_THRESHOLDS_SQL = "WITH " + WINDOW_CTE + f"""
SELECT airline, route, avg(y_filled) + stddev_samp(y_filled) AS upper, {_LOWER} AS lower
FROM f GROUP BY airline, route
"""

FACTOR_MEDIANS_SQL = "WITH " + HISTORY_CTE + """
SELECT 'weather_delay' AS factor, CAST(median(weather_delay) AS DOUBLE) AS median FROM h
UNION ALL SELECT 'nas_delay', median(nas_delay) FROM h
UNION ALL SELECT 'security_delay', median(security_delay) FROM h
UNION ALL SELECT 'carrier_delay', median(carrier_delay) FROM h
UNION ALL SELECT 'late_aircraft_delay', median(late_aircraft_delay) FROM h
UNION ALL SELECT 'dep_delay', median(dep_delay) FROM h
"""

SERIES_DELAY_PROFILE_SQL = "WITH " + WINDOW_CTE + f"""
SELECT airline, route, count(*) AS rows, count(DISTINCT fl_date) AS days, avg(y) AS mean_delay,
  stddev_samp(y) AS std_delay, avg(y_filled) + stddev_samp(y_filled) AS upper, {_LOWER} AS lower,
  CASE WHEN 30 < 15 OR count(DISTINCT fl_date) < 30 THEN 'recursive' ELSE 'seasonal' END AS method
FROM f GROUP BY airline, route
"""

# Job name -> reference SQL.
REFERENCE = {
    "ingest_route_history": INGEST_ROUTE_HISTORY_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "route_search": ROUTE_SEARCH_SQL,
    "route_airlines": ROUTE_AIRLINES_SQL,
    "series_codes": SERIES_CODES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "diff_features": DIFF_FEATURES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "forward_fill_delay": FORWARD_FILL_DELAY_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "latest_per_series": LATEST_PER_SERIES_SQL,
    "scheduled_rows": SCHEDULED_ROWS_SQL,
    "pad_short_series": PAD_SHORT_SERIES_SQL,
    "series_feature_matrix": SERIES_FEATURE_MATRIX_SQL,
    "forecast_calendar": FORECAST_CALENDAR_SQL,
    "recursive_forecast": RECURSIVE_FORECAST_SQL,
    "history_days": HISTORY_DAYS_SQL,
    "choose_forecast_method": CHOOSE_FORECAST_METHOD_SQL,
    "daily_mean_delay": DAILY_MEAN_DELAY_SQL,
    "winsorize_daily": WINSORIZE_DAILY_SQL,
    "delay_thresholds": DELAY_THRESHOLDS_SQL,
    "factor_medians": FACTOR_MEDIANS_SQL,
    "series_delay_profile": SERIES_DELAY_PROFILE_SQL,
}
