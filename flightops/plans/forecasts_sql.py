"""Reference SQL (DuckDB dialect) for the jobs over stored forecast runs."""

from .history_sql import DAILY_CTE, _clean

# Forecast rows with cleaned series keys (fr).
FORECAST_CTE = f"""
fr AS (
  SELECT FORECAST_ID AS forecast_id, RUN_TS AS run_ts, {_clean('AIRLINE')} AS airline, {_clean('ROUTE')} AS route,
    AIRLINE AS airline_text, ROUTE AS route_text, DATE_STD AS date_std, METHOD AS method,
    PREDICTED_DELAY_RAW AS raw, CONTRIBUTIONS AS contributions
  FROM series_forecasts
)"""

# Winsorized daily history (wz) and the per-series clip bounds (cb).
BOUNDS_CTE = DAILY_CTE + """,
wb AS (SELECT airline, route, quantile_cont(mean_delay, 0.01) AS lo, quantile_cont(mean_delay, 0.99) AS hi
       FROM daily WHERE mean_delay IS NOT NULL GROUP BY airline, route),
wz AS (SELECT d.airline, d.route, least(greatest(d.mean_delay, wb.lo), wb.hi) AS y
       FROM daily d JOIN wb ON d.airline = wb.airline AND d.route = wb.route WHERE d.mean_delay IS NOT NULL),
cb AS (SELECT airline, route, quantile_cont(y, 0.01) AS lower_bound, quantile_cont(y, 0.99) AS upper_bound
       FROM wz GROUP BY airline, route)"""

CLIPPED_CTE = BOUNDS_CTE + "," + FORECAST_CTE + """,
cl AS (
  SELECT fr.*, cb.lower_bound, cb.upper_bound,
    CASE WHEN raw IS NULL THEN NULL WHEN cb.lower_bound IS NULL THEN raw
         ELSE least(greatest(raw, cb.lower_bound), cb.upper_bound) END AS predicted_delay
  FROM fr LEFT JOIN cb ON fr.airline = cb.airline AND fr.route = cb.route
)"""

CLIP_FORECAST_SQL = "WITH " + CLIPPED_CTE + """
SELECT forecast_id, airline, route, date_std, raw AS predicted_delay_raw, predicted_delay, lower_bound, upper_bound
FROM cl
"""

CLIP_DIAGNOSTICS_SQL = "WITH " + CLIPPED_CTE + """
SELECT run_ts, airline, route, min(raw) AS min_raw, max(raw) AS max_raw, max(lower_bound) AS lower_bound,
  max(upper_bound) AS upper_bound, count(*) FILTER (WHERE raw < lower_bound) AS n_below,
  count(*) FILTER (WHERE raw > upper_bound) AS n_above
FROM cl GROUP BY run_ts, airline, route
"""

FORECAST_GUARD_SQL = "WITH " + DAILY_CTE + "," + FORECAST_CTE + """,
sd AS (SELECT airline, route, stddev_samp(y) AS sd FROM s GROUP BY airline, route),
g AS (SELECT run_ts, airline, route, max(abs(raw)) AS max_abs_raw, count(DISTINCT raw) AS distinct_values
      FROM fr WHERE method = 'seasonal' GROUP BY run_ts, airline, route),
j AS (SELECT g.*, CASE WHEN sd.sd IS NULL OR sd.sd = 0 THEN 1.0 ELSE sd.sd END AS history_std
      FROM g LEFT JOIN sd ON g.airline = sd.airline AND g.route = sd.route)
SELECT run_ts, airline, route, max_abs_raw, history_std, distinct_values,
  (max_abs_raw IS NULL OR max_abs_raw > 10 * history_std OR distinct_values <= 1) AS fallback
FROM j
"""

# One row per distinct contribution name of a forecast, first value kept, rounded (ce).
ENTRIES_CTE = FORECAST_CTE + """,
parts AS (
  SELECT forecast_id, unnest(string_split(coalesce(contributions, ''), ';')) AS part,
    generate_subscripts(string_split(coalesce(contributions, ''), ';'), 1) AS i
  FROM fr
),
ce AS (
  SELECT forecast_id, i, trim(split_part(part, ':', 1)) AS name,
    round(CASE WHEN instr(part, ':') > 0 THEN try_cast(trim(substr(part, instr(part, ':') + 1)) AS DOUBLE) END, 1)
      AS v
  FROM parts WHERE trim(part) <> ''
  QUALIFY row_number() OVER (PARTITION BY forecast_id, trim(split_part(part, ':', 1)) ORDER BY i) = 1
)"""

_ORDER = ("['WEATHER_DELAY', 'AIR_SYSTEM_DELAY', 'SECURITY_DELAY', 'AIRLINE_DELAY', 'LATE_AIRCRAFT_DELAY', "
          "'DEPARTURE_DELAY', 'DAY_OF_WEEK', 'lag_1', 'lag_7', 'rolling_mean_7']")

RANK_CONTRIBUTIONS_SQL = "WITH " + ENTRIES_CTE + f""",
agg AS (
  SELECT forecast_id,
    string_agg(name || ':' || printf('%+.1f', v), '; '
               ORDER BY -abs(v), coalesce(nullif(list_position({_ORDER}, name), 0), 11), name) AS txt
  FROM ce WHERE v IS NOT NULL AND v <> 0 GROUP BY forecast_id
)
SELECT fr.forecast_id, CASE WHEN fr.contributions IS NULL THEN NULL ELSE coalesce(agg.txt, '') END
  AS top_contributors
FROM fr LEFT JOIN agg ON fr.forecast_id = agg.forecast_id
"""

_FACTORS = [("weather_delay", "WEATHER_DELAY"), ("air_system_delay", "AIR_SYSTEM_DELAY"),
            ("security_delay", "SECURITY_DELAY"), ("airline_delay", "AIRLINE_DELAY"),
            ("late_aircraft_delay", "LATE_AIRCRAFT_DELAY"), ("departure_delay", "DEPARTURE_DELAY")]

BREAKDOWN_CTE = ENTRIES_CTE + """,
bd AS (
  SELECT fr.forecast_id, """ + ",\n    ".join(
    f"coalesce(max(ce.v) FILTER (WHERE ce.name = '{n}'), 0.0) AS {o}" for o, n in _FACTORS) + """
  FROM fr LEFT JOIN ce ON fr.forecast_id = ce.forecast_id GROUP BY fr.forecast_id
)"""

FORECAST_FACTOR_BREAKDOWN_SQL = "WITH " + BREAKDOWN_CTE + """
SELECT fr.forecast_id, fr.date_std, fr.raw AS predicted_delay, """ + ", ".join(f"bd.{o}" for o, _ in _FACTORS) + """
FROM fr JOIN bd ON fr.forecast_id = bd.forecast_id
"""

_LISTED = ", ".join(
    f"CASE WHEN {c} > 0 OR {c} > m_{c} THEN '{c}' END"
    for c in ["weather_delay", "nas_delay", "security_delay", "carrier_delay", "late_aircraft_delay", "dep_delay"])

RISK_CTE = """,
med AS (SELECT median(weather_delay) AS m_weather_delay, median(nas_delay) AS m_nas_delay,
          median(security_delay) AS m_security_delay, median(carrier_delay) AS m_carrier_delay,
          median(late_aircraft_delay) AS m_late_aircraft_delay, median(dep_delay) AS m_dep_delay FROM h),
fac AS (SELECT airline, route, list_filter([""" + _LISTED + """], lambda x: x IS NOT NULL) AS factors
        FROM s, med WHERE pos = n),
lo AS (SELECT coalesce(avg(arr_delay), 0) - 3 * coalesce(stddev_samp(arr_delay), 1) AS lower FROM h),
rk AS (
  SELECT fr.*, coalesce(raw > 0 OR raw < lo.lower, false) AS risk, fac.factors
  FROM fr LEFT JOIN fac ON fr.airline = fac.airline AND fr.route = fac.route CROSS JOIN lo
),
rr AS (
  SELECT *, CASE WHEN raw IS NULL THEN NULL ELSE
    CASE WHEN risk AND raw < 0 THEN 'early:' || CAST(CAST(round_even(-raw, 0) AS BIGINT) AS VARCHAR)
         ELSE 'delay:' || CAST(CAST(round_even(raw, 0) AS BIGINT) AS VARCHAR) END
    || '|' || CASE WHEN len(coalesce(factors, [])) > 0 THEN array_to_string(factors, ',') ELSE 'unknown' END
  END AS message
  FROM rk
)"""

FORECAST_RISK_REPORT_SQL = "WITH " + DAILY_CTE + "," + FORECAST_CTE + RISK_CTE + """
SELECT forecast_id, airline, route, date_std, raw AS predicted_delay, risk, message FROM rr
"""

EXPORT_FORECAST_RUN_SQL = "WITH " + DAILY_CTE + "," + BREAKDOWN_CTE + RISK_CTE + """
SELECT strftime(rr.run_ts, '%Y%m%d_%H%M%S') AS run_stamp,
  replace(replace(rr.airline_text, '/', '_'), ' ', '') AS airline_key,
  replace(replace(rr.route_text, '/', '_'), ' ', '') AS route_key,
  rr.date_std, rr.raw AS predicted_delay, rr.risk, rr.message, """ + ", ".join(f"bd.{o}" for o, _ in _FACTORS) + """
FROM rr JOIN bd ON rr.forecast_id = bd.forecast_id
"""

REFERENCE = {
}
