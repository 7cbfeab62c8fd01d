"""Reference SQL (DuckDB dialect) for the prediction and operations jobs, over tables named as in the folder."""

CAUSE_RISK_LABELS_SQL = """
SELECT ROW_ID AS row_id, TAIL_NUMBER AS tail_number,
  coalesce(CARRIER_DELAY, 0) + coalesce(SECURITY_DELAY, 0) + coalesce(WEATHER_DELAY, 0) AS total_delay,
  CASE WHEN CARRIER_DELAY IS NULL THEN NULL WHEN abs(CARRIER_DELAY) < 15 THEN 'LOW'
       WHEN abs(CARRIER_DELAY) <= 60 THEN 'MEDIUM' ELSE 'HIGH' END AS carrier_delay_risk,
  CASE WHEN SECURITY_DELAY IS NULL THEN NULL WHEN abs(SECURITY_DELAY) < 15 THEN 'LOW'
       WHEN abs(SECURITY_DELAY) <= 60 THEN 'MEDIUM' ELSE 'HIGH' END AS security_delay_risk,
  CASE WHEN WEATHER_DELAY IS NULL THEN NULL WHEN abs(WEATHER_DELAY) < 15 THEN 'LOW'
       WHEN abs(WEATHER_DELAY) <= 60 THEN 'MEDIUM' ELSE 'HIGH' END AS weather_delay_risk
FROM cause_predictions
"""

JOIN_RISKS_SQL = """
SELECT p.ROW_ID AS row_id, p.TAIL_NUMBER AS tail_number, p.CARRIER_DELAY AS carrier_delay,
  p.SECURITY_DELAY AS security_delay, p.WEATHER_DELAY AS weather_delay,
  r.CARRIER_DELAY_RISK AS carrier_delay_risk, r.SECURITY_DELAY_RISK AS security_delay_risk,
  r.WEATHER_DELAY_RISK AS weather_delay_risk
FROM cause_predictions p LEFT JOIN cause_risks r ON p.TAIL_NUMBER = r.TAIL_NUMBER
"""

FLIGHT_REPORT_SQL = """
WITH p AS (
  SELECT * FROM cause_predictions WHERE TAIL_NUMBER IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY ROW_ID) = 1
), r0 AS (
  SELECT *, row_number() OVER () AS file_row FROM cause_risks
), r AS (
  SELECT TAIL_NUMBER,
    nullif(upper(regexp_replace(CARRIER_DELAY_RISK, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')), '') AS c,
    nullif(upper(regexp_replace(SECURITY_DELAY_RISK, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')), '') AS s,
    nullif(upper(regexp_replace(WEATHER_DELAY_RISK, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')), '') AS w
  FROM r0 WHERE TAIL_NUMBER IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY file_row) = 1
), j AS (
  SELECT p.TAIL_NUMBER AS tail_number, p.CARRIER_DELAY AS cd, p.SECURITY_DELAY AS sd, p.WEATHER_DELAY AS wd,
    coalesce(p.CARRIER_DELAY, 0) + coalesce(p.SECURITY_DELAY, 0) + coalesce(p.WEATHER_DELAY, 0) AS total,
    r.c, r.s, r.w
  FROM p LEFT JOIN r ON p.TAIL_NUMBER = r.TAIL_NUMBER
)
SELECT tail_number, cd AS carrier_delay, sd AS security_delay, wd AS weather_delay, total AS total_delay,
  c AS carrier_delay_risk, s AS security_delay_risk, w AS weather_delay_risk,
  list_transform(list_filter([
    CASE WHEN cd > 15 THEN 'carrier_delay' END, CASE WHEN wd > 10 THEN 'weather_delay' END,
    CASE WHEN sd > 5 THEN 'security_delay' END, CASE WHEN c IN ('MEDIUM', 'HIGH') THEN 'carrier_risk' END,
    CASE WHEN w IN ('MEDIUM', 'HIGH') THEN 'weather_risk' END,
    CASE WHEN s IN ('MEDIUM', 'HIGH') THEN 'security_risk' END], lambda x: x IS NOT NULL),
    lambda t: {'type': t, 'suggestions': list_transform(range(1, 11), lambda i: printf('%s_%02d', split_part(t, '_', 1), i))})
    AS anomalies,
  list_filter([
    CASE WHEN total > 20 THEN 'total_delay' END,
    CASE WHEN c = 'HIGH' OR s = 'HIGH' OR w = 'HIGH' THEN 'high_risk' END,
    CASE WHEN wd > 10 THEN 'weather' END, CASE WHEN sd > 5 THEN 'security' END], lambda x: x IS NOT NULL) AS advice
FROM j
"""

OPERATIONS_ADVICE_SQL = """
WITH f AS (
  SELECT regexp_replace(flight_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS flight_id, date_of_flight,
    scheduled_arrival, predicted_delay,
    coalesce(predicted_delay, 0) > 0 AS delayed, coalesce(predicted_delay, 0) < 0 AS early,
    coalesce(risk, false) AS r, coalesce(weather, false) AS w, coalesce(crew_timeout, false) AS c,
    coalesce(fuel, false) AS u
  FROM ops_predictions
), a AS (
  SELECT *, list_concat(
    CASE WHEN delayed THEN [printf('delayed_%02d', i) FOR i IN range(1, 8)] ELSE [] END,
    CASE WHEN early THEN [printf('early_%02d', i) FOR i IN range(1, 7)] ELSE [] END,
    CASE WHEN r THEN [printf('risk_%02d', i) FOR i IN range(1, 8)] ELSE [] END,
    CASE WHEN w THEN [printf('weather_%02d', i) FOR i IN range(1, 8)] ELSE [] END,
    CASE WHEN c THEN [printf('crew_%02d', i) FOR i IN range(1, 8)] ELSE [] END,
    CASE WHEN u THEN [printf('fuel_%02d', i) FOR i IN range(1, 8)] ELSE [] END) AS blocks
  FROM f
)
SELECT flight_id, date_of_flight, scheduled_arrival, predicted_delay, delayed, early,
  CASE WHEN len(blocks) = 0 THEN ['on_time_01'] ELSE blocks END AS advice,
  CAST(CASE WHEN len(blocks) = 0 THEN 1 ELSE len(blocks) END AS INTEGER) AS n_lines
FROM a
"""

FLIGHT_STATUS_SQL = """
SELECT flight_id, date_of_flight,
  CASE WHEN coalesce(predicted_delay, 0) > 0 THEN 'Delayed' WHEN coalesce(predicted_delay, 0) < 0 THEN 'Early'
       ELSE 'On Time' END AS delay_status,
  CASE WHEN coalesce(risk, false) THEN 'High Risk' ELSE 'Normal' END AS risk_status,
  CASE WHEN coalesce(predicted_delay, 0) > 0 THEN 'Delayed' WHEN coalesce(risk, false) THEN 'High Risk'
       WHEN coalesce(predicted_delay, 0) < 0 THEN 'Early' ELSE 'On Time' END AS status
FROM ops_predictions
"""

ALLOCATE_BUFFERS_SQL = """
WITH f AS (
  SELECT regexp_replace(flight_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS flight_id, date_of_flight,
    predicted_delay
  FROM ops_predictions
)
SELECT flight_id, date_of_flight, predicted_delay,
  max(CASE WHEN predicted_delay > 15 THEN 5.0 ELSE 0.0 END) OVER (PARTITION BY flight_id) AS buffer_minutes
FROM f
"""
