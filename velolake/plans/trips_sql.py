"""Reference SQL (DuckDB dialect) for the trip-side queries.

Each constant states, over the landed tables registered as views under their
own names, what the matching query in ``velolake.plans.trips`` returns.  The
test suite runs both and compares them row for row.
"""

from __future__ import annotations

_TIME = r"regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?')"


def _parse(c: str) -> str:
    return f"CASE WHEN {_TIME.format(c=c)} THEN TRY_CAST({c} AS TIMESTAMP) END"


# Raw rows with parsed times; Silver; the fact table; sightings; the station dimension.
PARSED_TRIPS_CTE = f"""
parsed AS (
  SELECT ride_id, rideable_type,
         {_parse('started_at')} AS started_at,
         {_parse('ended_at')} AS ended_at,
         start_station_name, start_station_id, end_station_name, end_station_id,
         start_lat, start_lng, end_lat, end_lng, member_casual, source_file, source_month
  FROM trip_records
)"""

SILVER_CTE = (
    PARSED_TRIPS_CTE
    + """,
silver AS (
  SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
         end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
         CASE WHEN contains(regexp_extract(source_file, '[^/]*$'), 'JC') THEN 'jc' ELSE 'nyc' END AS region,
         strftime(started_at, '%Y%m') AS trip_month,
         source_month
  FROM parsed
  WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at
  QUALIFY row_number() OVER (PARTITION BY source_month, ride_id ORDER BY
      started_at, ended_at, member_casual NULLS LAST, start_station_id NULLS LAST, end_station_id NULLS LAST, rideable_type NULLS LAST,
      source_file NULLS LAST, start_station_name NULLS LAST, end_station_name NULLS LAST, start_lat NULLS LAST, start_lng NULLS LAST,
      end_lat NULLS LAST, end_lng NULLS LAST) = 1
)"""
)

FACT_CTE = (
    SILVER_CTE
    + """,
fact AS (
  SELECT ride_id, CAST(started_at AS DATE) AS start_date_key, CAST(ended_at AS DATE) AS end_date_key,
         started_at, ended_at, start_station_id, end_station_id, rideable_type, member_casual,
         region, trip_month, date_diff('minute', started_at, ended_at)::BIGINT AS duration_minutes
  FROM silver
)"""
)

DIM_STATION_CTE = (
    FACT_CTE
    + """,
sightings AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat,
         start_lng AS lng, started_at AS event_time, 'start' AS side
  FROM silver WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, 'end'
  FROM silver WHERE end_station_id IS NOT NULL
),
dim_station AS (
  SELECT station_id,
         first(station_name ORDER BY event_time DESC, station_name DESC) FILTER (WHERE station_name IS NOT NULL) AS station_name,
         first(lat ORDER BY event_time DESC, lat DESC) FILTER (WHERE lat IS NOT NULL) AS lat,
         first(lng ORDER BY event_time DESC, lng DESC) FILTER (WHERE lng IS NOT NULL) AS lng
  FROM sightings GROUP BY station_id
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_key, dayofweek(CAST(d AS DATE)) IN (0, 6) AS is_weekend
  FROM generate_series(DATE '2025-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
)"""
)

TRIPS_CLEAN = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

FACT_TRIPS = "WITH " + FACT_CTE + "\nSELECT * FROM fact"

STATION_SIGHTINGS = "WITH " + DIM_STATION_CTE + "\nSELECT * FROM sightings"

DIM_STATION = "WITH " + DIM_STATION_CTE + "\nSELECT * FROM dim_station"

BUSIEST_STATIONS = (
    "WITH "
    + DIM_STATION_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, station_name ASC NULLS LAST) AS INTEGER) AS rank,
       station_name, trip_count
FROM (SELECT d.station_name, count(f.ride_id) AS trip_count
      FROM fact f JOIN dim_station d ON f.start_station_id = d.station_id
      GROUP BY d.station_name)
ORDER BY trip_count DESC, station_name ASC NULLS LAST
LIMIT 10"""
)

TRIPS_BY_DAY = (
    "WITH "
    + DIM_STATION_CTE
    + """
SELECT d.date_key AS date, count(f.ride_id) AS trip_count
FROM fact f JOIN dim_date d ON f.start_date_key = d.date_key
GROUP BY d.date_key"""
)

RIDER_SPLIT = (
    "WITH "
    + FACT_CTE
    + """
SELECT member_casual, count(ride_id) AS trip_count,
       count(ride_id) / sum(count(ride_id)) OVER () AS share
FROM fact WHERE member_casual IS NOT NULL GROUP BY member_casual"""
)

DURATION_HISTOGRAM = (
    "WITH "
    + FACT_CTE
    + """
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(2 * b.bin AS INTEGER) AS lower_exclusive,
       CAST(2 * b.bin + 2 AS INTEGER) AS upper_inclusive, count(f.duration_minutes) AS trip_count
FROM range(40) b(bin)
LEFT JOIN fact f ON f.duration_minutes > 0 AND f.duration_minutes <= 80
                 AND (f.duration_minutes - 1) // 2 = b.bin
GROUP BY b.bin"""
)

HOURLY_PIVOT = (
    "WITH "
    + FACT_CTE
    + """
SELECT CAST(hour(started_at) AS BIGINT) AS hour,
       CAST(sum(CASE WHEN start_date_key = DATE '2026-05-23' THEN 1 END) AS BIGINT) AS trips_2026_05_23,
       CAST(sum(CASE WHEN start_date_key = DATE '2026-05-24' THEN 1 END) AS BIGINT) AS trips_2026_05_24,
       CAST(sum(CASE WHEN start_date_key = DATE '2026-05-25' THEN 1 END) AS BIGINT) AS trips_2026_05_25
FROM fact
WHERE start_date_key IN (DATE '2026-05-23', DATE '2026-05-24', DATE '2026-05-25')
GROUP BY 1 ORDER BY 1"""
)

DAILY_TRIPS_BY_REGION = (
    "WITH "
    + FACT_CTE
    + """
SELECT start_date_key, region, count(*) AS trip_count
FROM fact WHERE start_date_key BETWEEN DATE '2026-05-23' AND DATE '2026-05-27'
GROUP BY start_date_key, region"""
)

SILVER_MONTH_AUDIT = (
    "WITH " + SILVER_CTE + "\nSELECT region, trip_month, count(*) AS trip_count FROM silver GROUP BY 1, 2"
)

GOLD_MONTH_AUDIT_FULL = (
    "WITH "
    + FACT_CTE
    + "\nSELECT region, strftime(started_at, '%Y%m') AS year_month, count(*) AS trip_count FROM fact GROUP BY 1, 2"
)

MONTH_LEAK_ROWS = (
    "WITH "
    + SILVER_CTE
    + """
SELECT region, source_month, trip_month, count(*) AS trip_count
FROM silver WHERE trip_month <> source_month GROUP BY 1, 2, 3"""
)

INVALID_TRIP_ROWS = (
    "WITH "
    + PARSED_TRIPS_CTE
    + """
SELECT source_file, ride_id, started_at, ended_at,
       CASE WHEN started_at IS NULL THEN 'missing_start'
            WHEN ended_at IS NULL THEN 'missing_end'
            ELSE 'end_not_after_start' END AS reason
FROM parsed
WHERE NOT (started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at)"""
)

DEDUP_REPORT = (
    "WITH "
    + SILVER_CTE
    + """,
valid AS (SELECT * FROM parsed WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at)
SELECT r.source_month, r.raw_rows, coalesce(v.valid_rows, 0) AS valid_rows,
       coalesce(k.kept_rows, 0) AS kept_rows,
       coalesce(v.valid_rows, 0) - coalesce(k.kept_rows, 0) AS duplicates_removed,
       coalesce(rep.repeated, 0) AS repeated_ride_ids
FROM (SELECT source_month, count(*) AS raw_rows FROM trip_records GROUP BY 1) r
LEFT JOIN (SELECT source_month, count(*) AS valid_rows FROM valid GROUP BY 1) v USING (source_month)
LEFT JOIN (SELECT source_month, count(*) AS kept_rows FROM silver GROUP BY 1) k USING (source_month)
LEFT JOIN (SELECT source_month, count(*) AS repeated FROM
             (SELECT source_month, ride_id FROM valid GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1) rep
  USING (source_month)"""
)

BRONZE_FILE_COUNTS = (
    "WITH "
    + PARSED_TRIPS_CTE
    + """
SELECT source_file, max(source_month) AS source_month, count(*) AS rows,
       count(DISTINCT ride_id) AS distinct_ride_ids,
       count(*) FILTER (WHERE started_at IS NULL OR ended_at IS NULL) AS bad_times,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM parsed GROUP BY source_file"""
)

STATION_RENAME_AUDIT = (
    "WITH "
    + DIM_STATION_CTE
    + """
SELECT s.station_id, s.names, s.sightings, d.station_name AS current_name
FROM (SELECT station_id, count(DISTINCT station_name) AS names, count(*) AS sightings
      FROM sightings GROUP BY station_id HAVING count(DISTINCT station_name) >= 2) s
LEFT JOIN dim_station d USING (station_id)"""
)

DUPLICATE_RIDE_IDS = (
    "WITH "
    + FACT_CTE
    + """
SELECT ride_id, count(*) AS occurrences, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at
FROM fact WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1"""
)

HOURLY_DEMAND = (
    "WITH " + FACT_CTE + "\nSELECT CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS trip_count FROM fact GROUP BY 1"
)

HOURLY_DEMAND_BY_RIDER = (
    "WITH "
    + FACT_CTE
    + """
SELECT CAST(hour(started_at) AS INTEGER) AS hour, member_casual, count(*) AS trip_count
FROM fact WHERE member_casual IS NOT NULL GROUP BY 1, 2"""
)

WEEKDAY_WEEKEND_DEMAND = (
    "WITH "
    + DIM_STATION_CTE
    + """
SELECT d.is_weekend, count(DISTINCT f.start_date_key) AS days, count(*) AS trip_count,
       count(*) / count(DISTINCT f.start_date_key) AS avg_trips_per_day
FROM fact f JOIN dim_date d ON f.start_date_key = d.date_key
GROUP BY d.is_weekend"""
)

RIDER_SHARE_BY_MONTH = (
    "WITH "
    + FACT_CTE
    + """
SELECT trip_month, region, member_casual, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_month, region) AS share
FROM fact WHERE member_casual IS NOT NULL GROUP BY 1, 2, 3"""
)

STATION_DAILY_FLOW = (
    "WITH "
    + FACT_CTE
    + """
SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, start_date_key AS date, 1 AS dep, 0 AS arr FROM fact
      WHERE start_station_id IS NOT NULL
      UNION ALL
      SELECT end_station_id, end_date_key, 0, 1 FROM fact WHERE end_station_id IS NOT NULL)
GROUP BY 1, 2"""
)

TOP_ROUTES = (
    "WITH "
    + FACT_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, trips, avg_duration_minutes
FROM (SELECT start_station_id, end_station_id, count(*) AS trips,
             avg(duration_minutes) AS avg_duration_minutes
      FROM fact WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
ORDER BY trips DESC, start_station_id, end_station_id LIMIT 10"""
)

# Exact per-day figures; the approximate queries are checked against these within their bounds.
EXACT_ACTIVE_STATIONS_PER_DAY = (
    "WITH "
    + FACT_CTE
    + """
SELECT t.start_date_key, t.trips, coalesce(s.active_stations, 0) AS active_stations
FROM (SELECT start_date_key, count(*) AS trips FROM fact GROUP BY 1) t
LEFT JOIN (SELECT start_date_key, count(DISTINCT sid) AS active_stations FROM
             (SELECT start_date_key, start_station_id AS sid FROM fact
              UNION ALL SELECT start_date_key, end_station_id FROM fact)
           GROUP BY 1) s USING (start_date_key)"""
)

DAILY_DURATIONS = (
    "WITH " + FACT_CTE + "\nSELECT start_date_key, list(duration_minutes ORDER BY duration_minutes) AS durations FROM fact GROUP BY 1"
)

RIDEABLE_SHARE_BY_MONTH = (
    "WITH "
    + FACT_CTE
    + """
SELECT trip_month, region, rideable_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_month, region) AS share
FROM fact WHERE rideable_type IS NOT NULL GROUP BY 1, 2, 3"""
)

DAILY_RIDERSHIP_VS_USUAL = (
    "WITH " + SILVER_CTE + """,
months AS (
  SELECT DISTINCT region, strptime(source_month || '01', '%Y%m%d')::DATE AS first FROM silver
  WHERE regexp_full_match(source_month, '\\d{4}(0[1-9]|1[0-2])')
),
days AS (SELECT region, unnest(generate_series(first, last_day(first), INTERVAL 1 DAY))::DATE AS date FROM months),
counted AS (
  SELECT d.region, d.date, count(s.ride_id) AS trips,
         count(*) FILTER (WHERE s.member_casual = 'member') / nullif(count(s.member_casual), 0) AS member_share
  FROM days d LEFT JOIN silver s ON s.region = d.region AND s.started_at::DATE = d.date GROUP BY 1, 2
),
peaks AS (
  SELECT region, started_at::DATE AS date, hour(started_at) AS peak_hour FROM silver GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY region, started_at::DATE ORDER BY count(*) DESC, hour(started_at)) = 1
),
usual AS (SELECT region, dayofweek(date) AS weekday, median(trips) AS usual_trips FROM counted GROUP BY 1, 2)
SELECT c.region, c.date, c.trips, u.usual_trips, CASE WHEN u.usual_trips <> 0 THEN c.trips / u.usual_trips - 1 END AS deviation,
       c.member_share, CAST(p.peak_hour AS INTEGER) AS peak_hour
FROM counted c JOIN usual u ON u.region = c.region AND u.weekday = dayofweek(c.date)
LEFT JOIN peaks p ON p.region = c.region AND p.date = c.date"""
)
