"""Reference SQL (DuckDB dialect) stating what the queries return, for testing.

Each constant is a complete statement over views named after the landed
tables (``trip_records``, ``zone_lookup``, ``trip_updates``). The shared CTEs
spell out staging, silver and the fact once; the statements add the query.
Ties that the queries break deterministically are broken the same way here.
"""

STAGED_TRIPS_CTE = """
stg_trips AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
         CAST(PULocationID AS INTEGER) AS pu_location_id,
         CAST(DOLocationID AS INTEGER) AS do_location_id,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(payment_type AS INTEGER) AS payment_type,
         source_month
  FROM trip_records),
stg_zones AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
         service_zone
  FROM zone_lookup)"""

SILVER_TRIPS_CTE = STAGED_TRIPS_CTE + """,
valid_trips AS (
  SELECT *, datediff('minute', pickup_ts, dropoff_ts) AS trip_duration_min
  FROM stg_trips
  WHERE fare_amount > 0 AND trip_distance >= 0 AND dropoff_ts >= pickup_ts
    AND datediff('minute', pickup_ts, dropoff_ts) BETWEEN 0 AND 300),
ranked_trips AS (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
                   fare_amount, total_amount
      ORDER BY source_month DESC, passenger_count DESC NULLS LAST,
               trip_distance DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST,
               tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
               improvement_surcharge DESC NULLS LAST, payment_type DESC NULLS LAST) AS rn
  FROM valid_trips),
deduped_trips AS (
  SELECT vendor_id, pickup_ts, dropoff_ts, CAST(pickup_ts AS DATE) AS pickup_date,
         hour(pickup_ts) AS pickup_hour, pu_location_id, do_location_id, passenger_count,
         trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, payment_type, trip_duration_min, source_month
  FROM ranked_trips WHERE rn = 1),
silver_trips AS (
  SELECT * FROM deduped_trips
  WHERE pu_location_id IN (SELECT location_id FROM stg_zones)
    AND do_location_id IN (SELECT location_id FROM stg_zones))"""

FACT_TRIP_CTE = SILVER_TRIPS_CTE + """,
fact_trip AS (
  SELECT md5(coalesce(CAST(vendor_id AS VARCHAR), '') || '|' ||
             coalesce(CAST(pickup_ts AS VARCHAR), '') || '|' ||
             coalesce(CAST(dropoff_ts AS VARCHAR), '') || '|' ||
             coalesce(CAST(pu_location_id AS VARCHAR), '') || '|' ||
             coalesce(CAST(do_location_id AS VARCHAR), '') || '|' ||
             coalesce(CAST(fare_amount AS VARCHAR), '') || '|' ||
             coalesce(CAST(total_amount AS VARCHAR), '')) AS trip_sk,
         vendor_id, pickup_ts, dropoff_ts, pickup_date, pickup_hour,
         pu_location_id AS pu_zone_id, do_location_id AS do_zone_id, passenger_count,
         trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, payment_type, trip_duration_min, source_month
  FROM silver_trips),
dim_zone AS (SELECT location_id AS zone_id, borough, zone, service_zone FROM stg_zones),
zone_once AS (SELECT DISTINCT zone_id, borough, zone FROM dim_zone)"""

STAGE_TRIPS_SQL = "WITH " + STAGED_TRIPS_CTE + "\nSELECT * FROM stg_trips"

STAGE_ZONES_SQL = "WITH " + STAGED_TRIPS_CTE + "\nSELECT * FROM stg_zones"

SILVER_TRIPS_SQL = "WITH " + SILVER_TRIPS_CTE + "\nSELECT * FROM silver_trips"

FACT_TRIP_SQL = "WITH " + FACT_TRIP_CTE + "\nSELECT * FROM fact_trip"

DIM_ZONE_SQL = "WITH " + FACT_TRIP_CTE + "\nSELECT * FROM dim_zone"

DIM_DATE_SQL = "WITH " + SILVER_TRIPS_CTE + """
SELECT pickup_date AS date_day, year(pickup_date) AS year, month(pickup_date) AS month,
       day(pickup_date) AS day, strftime(pickup_date, '%W') AS week_of_year,
       dayofweek(pickup_date) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT pickup_date FROM silver_trips) d ORDER BY 1"""

DIM_DATE_NAMED_SQL = "WITH " + SILVER_TRIPS_CTE + """
SELECT pickup_date AS date_day, CAST(year(pickup_date) AS INTEGER) AS year_num,
       CAST(month(pickup_date) AS INTEGER) AS month_num,
       CAST(day(pickup_date) AS INTEGER) AS day_num,
       CAST(dayofweek(pickup_date) AS INTEGER) AS day_of_week_num,
       dayname(pickup_date) AS day_name,
       CASE WHEN dayofweek(pickup_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT pickup_date FROM silver_trips) d ORDER BY 1"""

DAILY_METRICS_SQL = "WITH " + FACT_TRIP_CTE + """
SELECT pickup_date, count(*) AS trip_count, round(sum(total_amount), 2) AS revenue,
       round(avg(CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END), 4)
         AS avg_fare_per_mile
FROM fact_trip GROUP BY pickup_date ORDER BY pickup_date"""

PAYMENT_SHARE_STAR_SQL = "WITH " + FACT_TRIP_CTE + """,
counts AS (
  SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, payment_type, count(*) AS trip_count
  FROM fact_trip GROUP BY ALL),
totals AS (SELECT pickup_month, sum(trip_count) AS month_trip_count FROM counts GROUP BY 1)
SELECT c.pickup_month, c.payment_type,
       CASE WHEN c.payment_type = 1 THEN 'card' ELSE 'cash' END AS payment_label,
       c.trip_count, CAST(t.month_trip_count AS BIGINT) AS month_trip_count,
       round(100.0 * c.trip_count / t.month_trip_count, 2) AS share_pct
FROM counts c JOIN totals t USING (pickup_month)
WHERE c.payment_type IN (1, 2) ORDER BY 1, 2"""

PAYMENT_SHARE_BY_BOROUGH_SQL = "WITH " + FACT_TRIP_CTE + """,
trips AS (
  SELECT f.*, z.borough AS pickup_borough, strftime(pickup_date, '%Y-%m') AS pickup_month
  FROM fact_trip f LEFT JOIN zone_once z ON f.pu_zone_id = z.zone_id),
counts AS (SELECT pickup_month, pickup_borough, payment_type, count(*) AS trip_count
           FROM trips GROUP BY ALL),
totals AS (SELECT pickup_month, pickup_borough, sum(trip_count) AS group_trip_count
           FROM counts GROUP BY ALL)
SELECT c.pickup_month, c.pickup_borough, c.payment_type,
       CASE WHEN c.payment_type = 1 THEN 'card' ELSE 'cash' END AS payment_label,
       c.trip_count, CAST(t.group_trip_count AS BIGINT) AS group_trip_count,
       round(100.0 * c.trip_count / t.group_trip_count, 2) AS share_pct
FROM counts c JOIN totals t
  ON c.pickup_month = t.pickup_month AND c.pickup_borough IS NOT DISTINCT FROM t.pickup_borough
WHERE c.payment_type IN (1, 2)"""

TIP_RATE_SQL = "WITH " + FACT_TRIP_CTE + """
SELECT z.borough AS pickup_borough, f.pickup_hour, count(*) AS trip_count,
       round(avg(CASE WHEN f.fare_amount > 0 THEN 100.0 * f.tip_amount / f.fare_amount END), 2)
         AS tip_rate_pct
FROM fact_trip f LEFT JOIN zone_once z ON f.pu_zone_id = z.zone_id
GROUP BY ALL ORDER BY 1 NULLS LAST, 2"""

ROUTE_TOTALS_SQL = "WITH " + FACT_TRIP_CTE + """
SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pu_zone_id, do_zone_id,
       count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
FROM fact_trip GROUP BY ALL ORDER BY 1, 2, 3"""

ROUTE_TOTALS_NAMED_SQL = "WITH " + FACT_TRIP_CTE + """,
routes AS (
  SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pu_zone_id, do_zone_id,
         count(*) AS trip_count, round(sum(total_amount), 2) AS revenue
  FROM fact_trip GROUP BY ALL)
SELECT r.pickup_month, r.pu_zone_id, r.do_zone_id, p.borough AS pu_borough, p.zone AS pu_zone,
       d.borough AS do_borough, d.zone AS do_zone, r.trip_count, r.revenue
FROM routes r LEFT JOIN zone_once p ON r.pu_zone_id = p.zone_id
LEFT JOIN zone_once d ON r.do_zone_id = d.zone_id"""

TOP_ROUTES_SQL = "WITH " + FACT_TRIP_CTE + """,
routes AS (
  SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pu_zone_id, do_zone_id,
         count(*) AS trip_count, sum(total_amount) AS revenue
  FROM fact_trip GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_month
           ORDER BY trip_count DESC, revenue DESC, pu_zone_id, do_zone_id) AS rank_in_month
  FROM routes)
SELECT pickup_month, pu_zone_id, do_zone_id, trip_count, round(revenue, 2) AS revenue,
       rank_in_month
FROM ranked WHERE rank_in_month <= 10 ORDER BY 1, rank_in_month"""

TOP_PICKUP_ZONES_SQL = "WITH " + FACT_TRIP_CTE + """,
sums AS (
  SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pu_zone_id, count(*) AS trip_count,
         sum(total_amount) AS revenue
  FROM fact_trip GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_month
           ORDER BY trip_count DESC, revenue DESC, pu_zone_id) AS rank_in_month
  FROM sums)
SELECT r.pickup_month, r.pu_zone_id, z.borough, z.zone, r.trip_count,
       round(r.revenue, 2) AS revenue, r.rank_in_month
FROM ranked r LEFT JOIN zone_once z ON r.pu_zone_id = z.zone_id
WHERE rank_in_month <= 10 ORDER BY 1, rank_in_month"""

HOURLY_ZONE_DEMAND_SQL = "WITH " + FACT_TRIP_CTE + """
SELECT pickup_date, pickup_hour, pu_zone_id, count(*) AS trip_count,
       round(sum(total_amount), 2) AS revenue
FROM fact_trip GROUP BY ALL ORDER BY 1, 2, 3"""

BOROUGH_DAILY_METRICS_SQL = "WITH " + FACT_TRIP_CTE + """
SELECT f.pickup_date, z.borough AS pickup_borough, count(*) AS trip_count,
       round(sum(f.total_amount), 2) AS revenue,
       round(avg(CASE WHEN f.trip_distance > 0 THEN f.fare_amount / f.trip_distance END), 4)
         AS avg_fare_per_mile
FROM fact_trip f LEFT JOIN zone_once z ON f.pu_zone_id = z.zone_id
GROUP BY ALL"""

WEEKDAY_HOUR_PROFILE_SQL = "WITH " + FACT_TRIP_CTE + """,
counts AS (
  SELECT CAST(dayofweek(pickup_date) AS INTEGER) AS day_of_week_num, pickup_hour,
         count(*) AS trip_count
  FROM fact_trip GROUP BY ALL),
days AS (
  SELECT CAST(dayofweek(pickup_date) AS INTEGER) AS day_of_week_num,
         count(DISTINCT pickup_date) AS days, min(dayname(pickup_date)) AS day_name
  FROM fact_trip GROUP BY ALL)
SELECT c.day_of_week_num, d.day_name, c.pickup_hour, c.trip_count, d.days,
       round(c.trip_count / d.days, 2) AS avg_trips_per_day
FROM counts c JOIN days d USING (day_of_week_num) ORDER BY 1, 3"""

ZONE_ACTIVITY_SQL = "WITH " + FACT_TRIP_CTE + """,
ends AS (
  SELECT pu_zone_id AS zone_id, pickup_date, 1 AS p, 0 AS d FROM fact_trip
  UNION ALL
  SELECT do_zone_id AS zone_id, pickup_date, 0 AS p, 1 AS d FROM fact_trip),
stats AS (
  SELECT zone_id, sum(p) AS pickups, sum(d) AS dropoffs, min(pickup_date) AS first_date,
         max(pickup_date) AS last_date
  FROM ends GROUP BY zone_id)
SELECT z.zone_id, z.borough, z.zone, CAST(coalesce(s.pickups, 0) AS BIGINT) AS pickups,
       CAST(coalesce(s.dropoffs, 0) AS BIGINT) AS dropoffs, s.first_date, s.last_date
FROM zone_once z LEFT JOIN stats s USING (zone_id) ORDER BY 1"""

GATE_VIOLATIONS_CTE = STAGED_TRIPS_CTE + """,
narrow AS (
  SELECT *, (epoch(dropoff_ts) - epoch(pickup_ts)) / 60.0 AS trip_duration_min FROM stg_trips),
counts AS (
  SELECT count(*) FILTER (WHERE pickup_ts IS NULL) AS c1,
         count(*) FILTER (WHERE dropoff_ts IS NULL) AS c2,
         count(*) FILTER (WHERE pu_location_id IS NULL) AS c3,
         count(*) FILTER (WHERE do_location_id IS NULL) AS c4,
         count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS c5,
         count(*) FILTER (WHERE trip_duration_min < 0 OR trip_duration_min > 300) AS c6,
         count(*) FILTER (WHERE trip_distance < 0 OR trip_distance > 100) AS c7
  FROM narrow),
checks AS (
  SELECT 1 AS check_order, 'stg_trips' AS table_name, 'pickup_ts' AS column_name,
         'not_null' AS rule, c1 AS failures FROM counts
  UNION ALL SELECT 2, 'stg_trips', 'dropoff_ts', 'not_null', c2 FROM counts
  UNION ALL SELECT 3, 'stg_trips', 'pu_location_id', 'not_null', c3 FROM counts
  UNION ALL SELECT 4, 'stg_trips', 'do_location_id', 'not_null', c4 FROM counts
  UNION ALL SELECT 5, 'stg_trips', 'payment_type', 'accepted_values', c5 FROM counts
  UNION ALL SELECT 6, 'stg_trips', 'trip_duration_min', 'range', c6 FROM counts
  UNION ALL SELECT 7, 'stg_trips', 'trip_distance', 'range', c7 FROM counts)"""

STAGING_GATE_SQL = "WITH " + GATE_VIOLATIONS_CTE + "\nSELECT * FROM checks ORDER BY check_order"

GATE_CHECK_SQL = "WITH " + GATE_VIOLATIONS_CTE + """
SELECT * FROM checks WHERE failures > 0 ORDER BY check_order LIMIT 1"""

DQ_ACCEPTED_VALUES_SQL = "WITH " + SILVER_TRIPS_CTE + """
SELECT payment_type, count(*) AS occurrences FROM silver_trips
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1 ORDER BY 1"""

DQ_UNIQUE_SQL = "WITH " + FACT_TRIP_CTE + """,
dim_date AS (SELECT DISTINCT pickup_date AS date_day FROM silver_trips)
SELECT 'dim_zone' AS table_name, 'zone_id' AS column_name, CAST(zone_id AS VARCHAR) AS value,
       count(*) AS occurrences
FROM dim_zone WHERE zone_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_day', strftime(date_day, '%Y-%m-%d'), count(*)
FROM dim_date WHERE date_day IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'fact_trip', 'trip_sk', trip_sk, count(*)
FROM fact_trip WHERE trip_sk IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

DQ_DISTANCE_RANGE_SQL = "WITH " + STAGED_TRIPS_CTE + """
SELECT * FROM stg_trips WHERE trip_distance < 0 OR trip_distance > 100"""

DQ_DURATION_RANGE_SQL = "WITH " + STAGED_TRIPS_CTE + """
SELECT * FROM stg_trips
WHERE datediff('minute', pickup_ts, dropoff_ts) < 0
   OR datediff('minute', pickup_ts, dropoff_ts) > 300"""

WITHDRAW_MONTH_SQL = """
WITH trip_records AS (SELECT * FROM main.trip_records WHERE source_month <> '2024-03'),""" + FACT_TRIP_CTE + """
SELECT * FROM fact_trip"""

MONTH_REPORT_REFRESH_SQL = "WITH " + FACT_TRIP_CTE + """
SELECT pickup_date, count(*) AS trip_count, round(sum(total_amount), 2) AS revenue,
       round(avg(fare_amount / trip_distance) FILTER (trip_distance > 0), 4) AS avg_fare_per_mile,
       bool_or(source_month = '2024-04') AS refreshed
FROM fact_trip GROUP BY pickup_date"""

CLEANING_FUNNEL_SQL = "WITH " + SILVER_TRIPS_CTE + """,
raw_counts AS (
  SELECT source_month, count(*) AS raw_rows,
         count(*) FILTER (WHERE fare_amount > 0 AND trip_distance >= 0
                            AND dropoff_ts >= pickup_ts
                            AND datediff('minute', pickup_ts, dropoff_ts) BETWEEN 0 AND 300)
           AS valid_rows
  FROM stg_trips GROUP BY 1),
kept AS (
  SELECT source_month, count(*) AS deduped_rows,
         count(*) FILTER (WHERE pu_location_id IN (SELECT location_id FROM stg_zones)
                            AND do_location_id IN (SELECT location_id FROM stg_zones))
           AS silver_rows
  FROM deduped_trips GROUP BY 1)
SELECT r.source_month, r.raw_rows, r.valid_rows, coalesce(k.deduped_rows, 0) AS deduped_rows,
       coalesce(k.silver_rows, 0) AS silver_rows
FROM raw_counts r LEFT JOIN kept k USING (source_month) ORDER BY 1"""

DURATION_RULE_DIFF_SQL = "WITH " + STAGED_TRIPS_CTE + """,
flags AS (
  SELECT coalesce(fare_amount > 0 AND trip_distance >= 0 AND dropoff_ts >= pickup_ts
                  AND datediff('minute', pickup_ts, dropoff_ts) BETWEEN 0 AND 300, false) AS b,
         coalesce(fare_amount > 0 AND trip_distance >= 0 AND dropoff_ts >= pickup_ts
                  AND (epoch(dropoff_ts) - epoch(pickup_ts)) / 60.0 BETWEEN 0 AND 300, false) AS e
  FROM stg_trips)
SELECT CASE WHEN b AND e THEN 'both' WHEN b THEN 'boundary_only'
            WHEN e THEN 'elapsed_only' ELSE 'neither' END AS outcome, count(*) AS trips
FROM flags GROUP BY 1 ORDER BY 1"""

STRAY_DATE_TRIPS_SQL = """
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY ALL ORDER BY 1, 2"""

INGEST_LAG_SQL = """
WITH firsts AS (SELECT source_month, min(ingested_at) AS first_ingested_at
                FROM trip_records GROUP BY 1)
SELECT t.source_month, count(*) AS rows, min(f.first_ingested_at) AS first_ingested_at,
       max(t.ingested_at) AS last_ingested_at,
       count(*) FILTER (WHERE t.ingested_at > f.first_ingested_at + INTERVAL 24 HOUR) AS late_rows,
       max(t.tpep_pickup_datetime) AS max_pickup_ts
FROM trip_records t JOIN firsts f USING (source_month) GROUP BY 1 ORDER BY 1"""

RESTATED_TRIPS_SQL = "WITH " + STAGED_TRIPS_CTE + """,
spans AS (
  SELECT *, max(source_month) OVER k AS latest_month, min(source_month) OVER k AS first_month
  FROM stg_trips
  WINDOW k AS (PARTITION BY vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
                            fare_amount, total_amount))
SELECT vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, fare_amount,
       total_amount, list_sort(list_distinct(list(source_month))) AS months,
       count(*) AS copies, max(source_month) AS latest_month,
       round(max(tip_amount) FILTER (WHERE source_month = latest_month)
             - min(tip_amount) FILTER (WHERE source_month = first_month), 2) AS tip_change
FROM spans
GROUP BY vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, fare_amount,
         total_amount
HAVING count(DISTINCT source_month) >= 2"""

ZONE_QUARANTINE_SQL = "WITH " + SILVER_TRIPS_CTE + """
SELECT d.* EXCLUDE (pu_ok, do_ok),
       CASE WHEN pu_ok AND NOT do_ok THEN 'dropoff_zone'
            WHEN do_ok AND NOT pu_ok THEN 'pickup_zone'
            ELSE 'both_zones' END AS reason
FROM (SELECT *, coalesce(pu_location_id IN (SELECT location_id FROM stg_zones), false) AS pu_ok,
             coalesce(do_location_id IN (SELECT location_id FROM stg_zones), false) AS do_ok
      FROM deduped_trips) d
WHERE NOT (pu_ok AND do_ok)"""

REPORT_RECONCILIATION_SQL = "WITH " + FACT_TRIP_CTE + """,
fact_m AS (SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, count(*) AS fact_trips
           FROM fact_trip GROUP BY 1),
share_m AS (SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, count(*) AS share_month_trips
            FROM fact_trip GROUP BY 1
            HAVING count(*) FILTER (WHERE payment_type IN (1, 2)) > 0)
SELECT f.pickup_month, f.fact_trips, f.fact_trips AS daily_trips, s.share_month_trips,
       (SELECT count(*) FROM fact_trip) AS tip_rate_trips, true AS consistent
FROM fact_m f LEFT JOIN share_m s USING (pickup_month) ORDER BY 1"""

SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'trip_records' AS source_name, count(*) AS row_count, max(ingested_at) AS max_ingested_at,
         max(tpep_pickup_datetime) AS max_pickup_ts FROM trip_records
  UNION ALL
  SELECT 'trip_updates', count(*), max(ingested_at), max(tpep_pickup_datetime) FROM trip_updates)
SELECT *, CAST(floor((epoch(TIMESTAMPTZ '2024-09-01 00:00:00+00') - epoch(max_ingested_at))
                     / 3600) AS BIGINT) AS age_hours,
       CASE WHEN floor((epoch(TIMESTAMPTZ '2024-09-01 00:00:00+00') - epoch(max_ingested_at))
                       / 3600) > 2160 THEN 'error'
            WHEN floor((epoch(TIMESTAMPTZ '2024-09-01 00:00:00+00') - epoch(max_ingested_at))
                       / 3600) > 1440 THEN 'warn' ELSE 'pass' END AS status
FROM s"""

STAGE_TRIPS_NARROW_SQL = "WITH " + STAGED_TRIPS_CTE + """
SELECT vendor_id, pickup_ts, dropoff_ts, CAST(pickup_ts AS DATE) AS pickup_date,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, pu_location_id, do_location_id,
       trip_distance, fare_amount, tip_amount, total_amount, payment_type,
       (epoch(dropoff_ts) - epoch(pickup_ts)) / 60.0 AS trip_duration_min
FROM stg_trips"""

VALID_TRIPS_SQL = "WITH " + SILVER_TRIPS_CTE + "\nSELECT * FROM valid_trips"

DEDUPE_LATEST_SQL = "WITH " + SILVER_TRIPS_CTE + "\nSELECT * FROM deduped_trips"

VALIDATE_ZONES_SQL = "WITH " + SILVER_TRIPS_CTE + """
SELECT * FROM valid_trips
WHERE pu_location_id IN (SELECT location_id FROM stg_zones)
  AND do_location_id IN (SELECT location_id FROM stg_zones)"""

SURROGATE_KEY_SQL = "WITH " + STAGED_TRIPS_CTE + """
SELECT md5(coalesce(CAST(vendor_id AS VARCHAR), '') || '|' ||
           coalesce(CAST(pickup_ts AS VARCHAR), '') || '|' ||
           coalesce(CAST(dropoff_ts AS VARCHAR), '') || '|' ||
           coalesce(CAST(pu_location_id AS VARCHAR), '') || '|' ||
           coalesce(CAST(do_location_id AS VARCHAR), '') || '|' ||
           coalesce(CAST(fare_amount AS VARCHAR), '') || '|' ||
           coalesce(CAST(total_amount AS VARCHAR), '')) AS trip_sk,
       vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, fare_amount, total_amount
FROM stg_trips"""

# The 18 raw trip columns, in file order, profiled by RAW_COLUMN_PROFILE_SQL.
PROFILED_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def _profile_select(column: str) -> str:
    return (f"SELECT source_month, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS nulls, "
            f"count(DISTINCT \"{column}\") AS distinct_values, "
            f"CAST(min(\"{column}\") AS VARCHAR) AS min_value, "
            f"CAST(max(\"{column}\") AS VARCHAR) AS max_value "
            f"FROM trip_records GROUP BY source_month")


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c) for c in PROFILED_COLUMNS)
