"""Reference SQL (DuckDB dialect) for the lake-writing jobs in ``velolake.plans.loads``."""

from __future__ import annotations

from velolake.plans.trips_sql import DIM_STATION_CTE, FACT_CTE, SILVER_CTE

_FACT_BY_SOURCE_CTE = (
    DIM_STATION_CTE
    + """,
fact_src AS (
  SELECT ride_id, CAST(started_at AS DATE) AS start_date_key, CAST(ended_at AS DATE) AS end_date_key,
         started_at, ended_at, start_station_id, end_station_id, rideable_type, member_casual,
         region, trip_month, date_diff('minute', started_at, ended_at)::BIGINT AS duration_minutes,
         source_month
  FROM silver
),
run1 AS (SELECT * EXCLUDE (source_month) FROM fact_src WHERE source_month = '202605'),
add2 AS (SELECT * EXCLUDE (source_month) FROM fact_src WHERE source_month = '202606'
         AND ((SELECT max(trip_month) FROM run1) IS NULL OR trip_month > (SELECT max(trip_month) FROM run1))),
run2 AS (SELECT * FROM run1 WHERE ride_id NOT IN (SELECT ride_id FROM add2) UNION ALL SELECT * FROM add2),
add3 AS (SELECT * EXCLUDE (source_month) FROM fact_src WHERE source_month = '202607'
         AND ((SELECT max(trip_month) FROM run2) IS NULL OR trip_month > (SELECT max(trip_month) FROM run2))),
run3 AS (SELECT * FROM run2 WHERE ride_id NOT IN (SELECT ride_id FROM add3) UNION ALL SELECT * FROM add3)"""
)

SILVER_PARTITION_OVERWRITE = (
    "WITH "
    + SILVER_CTE
    + """
SELECT region, source_month, count(*) AS trip_count FROM silver
WHERE source_month IN ('202605', '202606') GROUP BY 1, 2"""
)

FACT_TRIPS_FULL_REFRESH = "WITH " + FACT_CTE + "\nSELECT * FROM fact"

FACT_TRIPS_INCREMENTAL = "WITH " + _FACT_BY_SOURCE_CTE + "\nSELECT * FROM run3"

GOLD_MONTH_AUDIT = (
    "WITH "
    + _FACT_BY_SOURCE_CTE
    + "\nSELECT region, strftime(started_at, '%Y%m') AS year_month, count(*) AS trip_count FROM run3 GROUP BY 1, 2"
)

FACT_TRIPS_BY_MONTH_WRITE = (
    "WITH "
    + FACT_CTE
    + """
SELECT trip_month, count(*) AS trip_count, CAST(sum(duration_minutes) AS BIGINT) AS duration_sum
FROM fact GROUP BY trip_month"""
)

QUALITY_CHECKS = (
    "WITH "
    + DIM_STATION_CTE
    + """,
results AS (
  SELECT 'unique_dim_station_station_id' AS check_name,
         (SELECT count(*) FROM (SELECT station_id FROM dim_station WHERE station_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_dim_station_station_id',
         (SELECT count(*) FROM dim_station WHERE station_id IS NULL)
  UNION ALL SELECT 'unique_fact_trips_ride_id',
         (SELECT count(*) FROM (SELECT ride_id FROM fact WHERE ride_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null_fact_trips_ride_id', (SELECT count(*) FROM fact WHERE ride_id IS NULL)
  UNION ALL SELECT 'relationships_fact_trips_start_station_id',
         (SELECT count(*) FROM fact WHERE start_station_id IS NOT NULL
            AND start_station_id NOT IN (SELECT station_id FROM dim_station))
  UNION ALL SELECT 'relationships_fact_trips_end_station_id',
         (SELECT count(*) FROM fact WHERE end_station_id IS NOT NULL
            AND end_station_id NOT IN (SELECT station_id FROM dim_station))
)
SELECT check_name, failures, failures = 0 AS passed FROM results"""
)

ORPHAN_STATION_REFS = (
    "WITH "
    + DIM_STATION_CTE
    + """
SELECT ride_id, 'start' AS side, start_station_id AS station_id FROM fact
WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM dim_station)
UNION ALL
SELECT ride_id, 'end', end_station_id FROM fact
WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM dim_station)"""
)

CI_SAMPLE_EXPORT = (
    "WITH "
    + SILVER_CTE
    + "\nSELECT region, source_month, least(count(*), 150) AS sample_rows FROM silver GROUP BY 1, 2"
)
