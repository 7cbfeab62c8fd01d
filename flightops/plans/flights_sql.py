"""Reference SQL (DuckDB dialect) for the on-time record jobs."""

_TRIM = "'^[ \\t\\r\\n]+|[ \\t\\r\\n]+$'"

# Latest delivery per record, parsed dates, rejection rule, cleaned columns.
CLEAN_FLIGHTS_CTE = f"""
latest AS (
  SELECT * FROM flight_legs
  QUALIFY row_number() OVER (PARTITION BY RECORD_ID ORDER BY LOADED_AT DESC) = 1
),
dated AS (
  SELECT *, nullif(regexp_replace(FL_DATE, {_TRIM}, '', 'g'), '') AS fl_text,
    CAST(coalesce(try_strptime(nullif(regexp_replace(FL_DATE, {_TRIM}, '', 'g'), ''), '%m/%d/%Y %I:%M:%S %p'),
                  try_strptime(nullif(regexp_replace(FL_DATE, {_TRIM}, '', 'g'), ''), '%Y%m%d'),
                  try_strptime(nullif(regexp_replace(FL_DATE, {_TRIM}, '', 'g'), ''), '%Y-%m-%d')) AS DATE) AS parsed,
    try(make_date(YEAR, MONTH, DAY_OF_MONTH)) AS parts
  FROM latest
),
flights AS (
  SELECT RECORD_ID AS record_id, CASE WHEN fl_text IS NULL THEN parts ELSE parsed END AS fl_date,
    upper(regexp_replace(MKT_UNIQUE_CARRIER, {_TRIM}, '', 'g')) AS airline,
    upper(regexp_replace(OP_UNIQUE_CARRIER, {_TRIM}, '', 'g')) AS operating_airline,
    MKT_CARRIER_FL_NUM AS flight_number,
    nullif(upper(regexp_replace(TAIL_NUM, {_TRIM}, '', 'g')), '') AS tail_number,
    upper(regexp_replace(ORIGIN, {_TRIM}, '', 'g')) AS origin,
    upper(regexp_replace(ORIGIN_STATE_ABR, {_TRIM}, '', 'g')) AS origin_state,
    ORIGIN_AIRPORT_ID AS origin_airport_id,
    upper(regexp_replace(DEST, {_TRIM}, '', 'g')) AS dest,
    upper(regexp_replace(DEST_STATE_ABR, {_TRIM}, '', 'g')) AS dest_state,
    DEST_AIRPORT_ID AS dest_airport_id, CRS_DEP_TIME AS crs_dep_time, DEP_TIME AS dep_time,
    CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END AS dep_delay,
    CASE WHEN isnan(DEP_DEL15) THEN NULL ELSE DEP_DEL15 END AS dep_del15,
    DEP_TIME_BLK AS dep_block,
    CASE WHEN isnan(TAXI_OUT) THEN NULL ELSE TAXI_OUT END AS taxi_out,
    WHEELS_OFF AS wheels_off, WHEELS_ON AS wheels_on,
    CASE WHEN isnan(TAXI_IN) THEN NULL ELSE TAXI_IN END AS taxi_in,
    CRS_ARR_TIME AS crs_arr_time, ARR_TIME AS arr_time,
    CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END AS arr_delay,
    CASE WHEN isnan(ARR_DEL15) THEN NULL ELSE ARR_DEL15 END AS arr_del15,
    ARR_TIME_BLK AS arr_block,
    CASE WHEN isnan(CANCELLED) THEN NULL ELSE CANCELLED END AS cancelled,
    CANCELLATION_CODE AS cancellation_code,
    CASE WHEN isnan(DIVERTED) THEN NULL ELSE DIVERTED END AS diverted,
    CASE WHEN isnan(CRS_ELAPSED_TIME) THEN NULL ELSE CRS_ELAPSED_TIME END AS crs_elapsed_time,
    CASE WHEN isnan(ACTUAL_ELAPSED_TIME) THEN NULL ELSE ACTUAL_ELAPSED_TIME END AS actual_elapsed_time,
    CASE WHEN isnan(AIR_TIME) THEN NULL ELSE AIR_TIME END AS air_time,
    CASE WHEN isnan(DISTANCE) THEN NULL ELSE DISTANCE END AS distance,
    DISTANCE_GROUP AS distance_group,
    CASE WHEN isnan(CARRIER_DELAY) THEN NULL ELSE CARRIER_DELAY END AS carrier_delay,
    CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END AS weather_delay,
    CASE WHEN isnan(NAS_DELAY) THEN NULL ELSE NAS_DELAY END AS nas_delay,
    CASE WHEN isnan(SECURITY_DELAY) THEN NULL ELSE SECURITY_DELAY END AS security_delay,
    CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END AS late_aircraft_delay,
    LOADED_AT AS loaded_at
  FROM dated
  WHERE fl_text IS NULL OR (parsed IS NOT NULL AND parsed IS NOT DISTINCT FROM parts)
)"""

INGEST_ONTIME_RECORDS_SQL = "WITH " + CLEAN_FLIGHTS_CTE + "\nSELECT * FROM flights"

COMPLETED_FLIGHTS_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """
SELECT record_id, fl_date, airline, tail_number, origin, dest, crs_dep_time, crs_arr_time, dep_delay, distance,
  carrier_delay, weather_delay, security_delay
FROM flights WHERE cancelled = 0 AND diverted = 0
"""

BATCH_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT CASE WHEN TAIL_NUM <> '' THEN TAIL_NUM END) AS tails,
  count(DISTINCT DEST) AS destinations, count(DISTINCT MKT_UNIQUE_CARRIER) AS airlines
FROM flight_legs
"""

DEPARTURE_RISK_GRADES_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """
SELECT record_id,
  CASE WHEN coalesce(trunc(dep_delay), trunc(arr_delay), 0) >= 60 THEN 'high'
       WHEN coalesce(trunc(dep_delay), trunc(arr_delay), 0) >= 15 THEN 'medium' ELSE 'low' END AS departure_risk,
  CASE WHEN coalesce(weather_delay, 0) >= 60 THEN 'high' WHEN coalesce(weather_delay, 0) > 0 THEN 'medium'
       ELSE 'low' END AS weather_risk,
  CASE WHEN coalesce(security_delay, 0) >= 60 THEN 'high' WHEN coalesce(security_delay, 0) > 0 THEN 'medium'
       ELSE 'low' END AS security_risk
FROM flights
"""

PREDICTED_ARRIVAL_TIMES_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """,
d AS (
  SELECT record_id, coalesce(crs_arr_time, 0) AS t,
    CAST(trunc(coalesce(weather_delay, 0) + coalesce(dep_delay, 0) + coalesce(security_delay, 0)) AS INTEGER) AS delay
  FROM flights
)
SELECT record_id, delay, printf('%02d:%02d', t // 100, t % 100) AS scheduled_arrival,
  printf('%02d:%02d', (((t // 100) * 60 + t % 100 + delay) % 1440 + 1440) % 1440 // 60,
                      (((t // 100) * 60 + t % 100 + delay) % 1440 + 1440) % 1440 % 60) AS predicted_arrival,
  CASE WHEN delay >= 60 THEN 'high' WHEN delay >= 15 THEN 'medium' ELSE 'low' END AS severity
FROM d
"""

FIRST_FLIGHT_PER_TAIL_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """
SELECT tail_number, record_id, fl_date, origin, dest, origin || '-' || dest AS route
FROM flights WHERE tail_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY record_id) = 1
"""

IMPUTE_MEDIAN_SQL = "WITH " + CLEAN_FLIGHTS_CTE + """
SELECT record_id,
  coalesce(dep_delay, median(dep_delay) OVER ()) AS dep_delay,
  coalesce(taxi_out, median(taxi_out) OVER ()) AS taxi_out,
  coalesce(taxi_in, median(taxi_in) OVER ()) AS taxi_in,
  coalesce(air_time, median(air_time) OVER ()) AS air_time,
  coalesce(actual_elapsed_time, median(actual_elapsed_time) OVER ()) AS actual_elapsed_time,
  coalesce(arr_delay, median(arr_delay) OVER ()) AS arr_delay
FROM flights
"""

_VOCABULARY = ["9E", "AA", "AS", "AX", "B6", "C5", "CP", "DL", "EM", "EV", "F9", "G4", "G7",
               "HA", "MQ", "NK", "OH", "OO", "PT", "QX", "UA", "WN", "YV", "YX", "ZW"]
_ONE_HOT = ",\n  ".join(
    f"CAST(coalesce(operating_airline = '{c}', false) AS TINYINT) AS airline_{c.lower()}" for c in _VOCABULARY)


def _aligned(source: str) -> str:
    """Scoring matrix over a CTE named ``source`` holding clean flights."""
    return f"""
raw AS (
  SELECT record_id, day(fl_date) AS day_of_month, airline AS marketing_airline, origin_airport_id,
    origin AS origin_airport_code, origin_state, dest_airport_id, dest AS dest_airport_code, dest_state,
    dep_delay, dep_block AS departure_block, arr_block AS arrival_block,
    crs_elapsed_time AS scheduled_flight_duration, air_time, distance AS flight_distance,
    distance_group AS distance_group_id, crs_dep_time, month(fl_date) AS m, isodow(fl_date) AS dow,
    operating_airline
  FROM {source}
),
filled AS (
  SELECT record_id, marketing_airline, origin_airport_code, origin_state, dest_airport_code, dest_state,
    departure_block, arrival_block, operating_airline,
    CAST(coalesce(day_of_month, median(day_of_month) OVER ()) AS INTEGER) AS day_of_month,
    CAST(coalesce(origin_airport_id, median(origin_airport_id) OVER ()) AS INTEGER) AS origin_airport_id,
    CAST(coalesce(dest_airport_id, median(dest_airport_id) OVER ()) AS INTEGER) AS dest_airport_id,
    coalesce(dep_delay, median(dep_delay) OVER ()) AS dep_delay,
    coalesce(scheduled_flight_duration, median(scheduled_flight_duration) OVER ()) AS scheduled_flight_duration,
    coalesce(air_time, median(air_time) OVER ()) AS air_time,
    coalesce(flight_distance, median(flight_distance) OVER ()) AS flight_distance,
    CAST(coalesce(distance_group_id, median(distance_group_id) OVER ()) AS INTEGER) AS distance_group_id,
    CAST(coalesce(crs_dep_time, median(crs_dep_time) OVER ()) AS INTEGER) AS crs_dep_time,
    CAST(coalesce(m, median(m) OVER ()) AS INTEGER) AS m,
    CAST(coalesce(dow, median(dow) OVER ()) AS INTEGER) AS dow
  FROM raw
),
aligned AS (
  SELECT record_id, day_of_month, marketing_airline, origin_airport_id, origin_airport_code, origin_state,
    dest_airport_id, dest_airport_code, dest_state, dep_delay, departure_block, arrival_block,
    scheduled_flight_duration, air_time, flight_distance, distance_group_id,
    sin(2 * pi() * (crs_dep_time // 100) / 24) AS dep_hour_sin, cos(2 * pi() * (crs_dep_time // 100) / 24) AS dep_hour_cos,
    sin(2 * pi() * (crs_dep_time % 100) / 60) AS dep_min_sin, cos(2 * pi() * (crs_dep_time % 100) / 60) AS dep_min_cos,
    sin(2 * pi() * m / 12) AS month_sin, cos(2 * pi() * m / 12) AS month_cos,
    sin(2 * pi() * dow / 7) AS day_of_week_sin, cos(2 * pi() * dow / 7) AS day_of_week_cos,
  {_ONE_HOT}
  FROM filled
)"""


ALIGN_SCORING_FEATURES_SQL = "WITH " + CLEAN_FLIGHTS_CTE + "," + _aligned("flights") + "\nSELECT * FROM aligned"
