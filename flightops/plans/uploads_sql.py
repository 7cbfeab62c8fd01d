"""Reference SQL (DuckDB dialect) for the dashboard upload jobs."""

# Trimmed cells (spaces, tabs, line breaks) with '' as missing, and the numbers the cards read.
_CELLS = """
cells AS (
  SELECT LINE_ID AS line_id, UPLOAD_ID AS upload_id,
    nullif(regexp_replace(coalesce(TAIL_NUMBER, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS tail_number,
    nullif(regexp_replace(coalesce(TAIL_NUM, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS tail_num,
    nullif(regexp_replace(coalesce(REGISTRATION, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS registration,
    nullif(regexp_replace(coalesce(FLIGHT_NUMBER, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS flight_number,
    nullif(regexp_replace(coalesce(ORIGIN, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS o1,
    nullif(regexp_replace(coalesce(ORIG, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS o2,
    nullif(regexp_replace(coalesce("FROM", ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS o3,
    nullif(regexp_replace(coalesce(DESTINATION_AIRPORT, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS d1,
    nullif(regexp_replace(coalesce(DEST, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS d2,
    nullif(regexp_replace(coalesce("TO", ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS d3,
    nullif(regexp_replace(coalesce(MKT_UNIQUE_CARRIER, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS c1,
    nullif(regexp_replace(coalesce(CARRIER, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS c2,
    nullif(regexp_replace(coalesce(OP_UNIQUE_CARRIER, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS c3,
    CAST(trunc(try_cast(regexp_replace(coalesce(DEP_DELAY, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS dep,
    CAST(trunc(try_cast(regexp_replace(coalesce(ARR_DELAY, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS arr,
    CAST(trunc(try_cast(regexp_replace(coalesce(WEATHER_DELAY, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS wx,
    CAST(trunc(try_cast(regexp_replace(coalesce(SECURITY_DELAY, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS sec,
    CAST(trunc(try_cast(regexp_replace(coalesce(CRS_ARR_TIME, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS DOUBLE)) AS INTEGER) AS crs_arr,
    CAST(trunc(try_cast(replace(regexp_replace(coalesce(FUEL_PERCENT, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '%', '') AS DOUBLE)) AS INTEGER) AS fuel_raw
  FROM upload_rows
),
resolved AS (
  SELECT line_id, upload_id, coalesce(tail_number, tail_num, registration, flight_number) AS aircraft,
    coalesce(o1, o2, o3) AS origin, coalesce(d1, d2, d3) AS destination, coalesce(c1, c2, c3) AS carrier
  FROM cells
)"""

_CARDS = _CELLS + """,
v AS (
  SELECT *, CAST(coalesce(wx, 0) + coalesce(dep, 0) + coalesce(sec, 0) AS INTEGER) AS delay,
    fuel_raw IS NULL AS fuel_is_proxy,
    CAST(CASE WHEN fuel_raw IS NULL THEN least(greatest(100 - coalesce(dep, 0), 5), 100)
         ELSE least(greatest(fuel_raw, 0), 100) END AS INTEGER) AS fuel_percent
  FROM cells
),
cards AS (
  SELECT line_id, upload_id,
    printf('%02d:%02d', coalesce(crs_arr, 0) // 100, coalesce(crs_arr, 0) % 100) AS scheduled_arrival,
    printf('%02d:%02d',
      (((coalesce(crs_arr, 0) // 100) * 60 + coalesce(crs_arr, 0) % 100 + delay) % 1440 + 1440) % 1440 // 60,
      (((coalesce(crs_arr, 0) // 100) * 60 + coalesce(crs_arr, 0) % 100 + delay) % 1440 + 1440) % 1440 % 60)
      AS predicted_arrival,
    delay,
    CASE WHEN delay >= 60 THEN 'high' WHEN delay >= 15 THEN 'medium' ELSE 'low' END AS severity,
    least(greatest(delay / 120.0, 0.0), 1.0) AS gauge,
    CASE WHEN coalesce(dep, arr, 0) >= 60 THEN 'high' WHEN coalesce(dep, arr, 0) >= 15 THEN 'medium'
         ELSE 'low' END AS departure_risk,
    CASE WHEN coalesce(wx, 0) >= 60 THEN 'high' WHEN coalesce(wx, 0) > 0 THEN 'medium' ELSE 'low' END AS weather_risk,
    CASE WHEN coalesce(sec, 0) >= 60 THEN 'high' WHEN coalesce(sec, 0) > 0 THEN 'medium' ELSE 'low' END AS security_risk,
    fuel_percent, fuel_is_proxy,
    CASE WHEN fuel_percent < 25 THEN 'high' WHEN fuel_percent < 40 THEN 'medium' ELSE 'low' END AS fuel_risk
  FROM v
)"""

RESOLVE_UPLOAD_ALIASES_SQL = "WITH " + _CELLS + "\nSELECT * FROM resolved"

DASHBOARD_UPLOAD_SUMMARY_SQL = "WITH " + _CELLS + """
SELECT upload_id, count(*) AS flights, count(DISTINCT carrier) AS carriers,
  count(DISTINCT destination) AS destinations
FROM resolved GROUP BY upload_id
"""

AIRCRAFT_CATALOG_SQL = "WITH " + _CELLS + """
SELECT upload_id, aircraft, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY aircraft) AS INTEGER) AS position
FROM (SELECT DISTINCT upload_id, aircraft FROM resolved WHERE aircraft IS NOT NULL)
"""

ROUTE_CATALOG_SQL = "WITH " + _CELLS + """
SELECT upload_id, route, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY route) AS INTEGER) AS position
FROM (SELECT DISTINCT upload_id, origin || ' → ' || destination AS route FROM resolved
      WHERE origin IS NOT NULL AND destination IS NOT NULL)
"""

DASHBOARD_FLIGHT_CARDS_SQL = "WITH " + _CARDS + """
SELECT line_id, upload_id, scheduled_arrival, predicted_arrival, delay, severity, gauge, departure_risk,
  weather_risk, security_risk, fuel_percent, fuel_is_proxy, fuel_risk,
  CAST((weather_risk = 'high')::INT + (departure_risk = 'high')::INT + (fuel_risk = 'high')::INT AS INTEGER) AS high_count,
  CAST((weather_risk = 'medium')::INT + (departure_risk = 'medium')::INT + (fuel_risk = 'medium')::INT AS INTEGER) AS medium_count,
  CAST((weather_risk = 'low')::INT + (departure_risk = 'low')::INT + (fuel_risk = 'low')::INT AS INTEGER) AS low_count
FROM cards
"""

DELAY_OUTLOOK_SQL = "WITH " + _CARDS + """
SELECT c.line_id,
  CASE WHEN wx >= 60 THEN '60+' WHEN wx > 0 THEN CAST(wx AS VARCHAR) ELSE 'none' END AS weather_outlook,
  CASE WHEN sec >= 60 THEN '60+' WHEN sec > 0 THEN CAST(sec AS VARCHAR) ELSE 'none' END AS security_outlook,
  CASE WHEN dep >= 60 THEN '60+' WHEN dep >= 15 THEN CAST(dep AS VARCHAR) ELSE 'none' END AS departure_outlook,
  CASE WHEN c.fuel_percent < 25 THEN '45+' WHEN c.fuel_percent < 40 THEN '30-45' ELSE 'none' END AS fuel_outlook
FROM cards c JOIN cells USING (line_id)
"""

UPLOAD_RISK_OVERVIEW_SQL = "WITH " + _CARDS + """
SELECT upload_id, count(*) AS flights,
  CAST(count(*) FILTER (WHERE departure_risk = 'high') AS BIGINT) AS high_departure,
  CAST(count(*) FILTER (WHERE fuel_risk = 'high') AS BIGINT) AS high_fuel,
  CAST(count(*) FILTER (WHERE severity = 'high') AS BIGINT) AS high_severity,
  CAST(count(*) FILTER (WHERE fuel_is_proxy) AS BIGINT) AS proxy_fuel,
  avg(gauge) AS mean_gauge
FROM cards GROUP BY upload_id
"""
