"""Reference SQL (DuckDB dialect) for the live-side queries in ``velolake.plans.live``.

Instants are returned as naive UTC timestamps.
"""

from __future__ import annotations

from velolake.plans.trips_sql import DIM_STATION_CTE


def _int_field(name: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(v, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(v, '$.{name}') AS {sql_type}) END AS {name}"
    )


# Broker records decoded; usable events; 5-minute window averages.
DECODED_CTE = f"""
checked AS (
  SELECT *, CASE WHEN ok THEN msg_value ELSE '{{}}' END AS v
  FROM (SELECT *, coalesce(json_valid(msg_value), false)
                  AND coalesce(json_type(CASE WHEN json_valid(msg_value) THEN msg_value ELSE '0' END) = 'OBJECT', false) AS ok
        FROM status_messages)
),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         CASE WHEN json_type(v, '$.station_id') = 'VARCHAR'
              THEN json_extract_string(v, '$.station_id') END AS station_id,
         {_int_field('num_bikes_available', 'INTEGER')},
         {_int_field('num_docks_available', 'INTEGER')},
         {_int_field('is_renting', 'INTEGER')},
         {_int_field('last_reported', 'BIGINT')},
         {_int_field('fetched_at', 'BIGINT')}
  FROM checked
),
events AS (
  SELECT *, make_timestamp(last_reported * 1000000) AS event_time FROM decoded
),
windows AS (
  SELECT station_id,
         make_timestamp(CAST(floor(last_reported / 300.0) AS BIGINT) * 300 * 1000000) AS window_start,
         make_timestamp((CAST(floor(last_reported / 300.0) AS BIGINT) * 300 + 300) * 1000000) AS window_end,
         avg(num_bikes_available) AS avg_bikes_available
  FROM events WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
  GROUP BY 1, 2, 3
)"""

BRIDGE_CTE = """
docs AS (SELECT DISTINCT * FROM station_feed_docs),
feed_rows AS (
  SELECT s.station_id AS gbfs_station_id, s.short_name, s.name AS station_name,
         make_timestamp(last_updated * 1000000) AS last_refreshed, s.lat, s.lon, last_updated
  FROM (SELECT last_updated, unnest(data.stations) AS s FROM docs)
  WHERE s.station_id IS NOT NULL
),
bridge AS (
  SELECT gbfs_station_id, short_name, station_name, last_refreshed FROM feed_rows
  QUALIFY row_number() OVER (PARTITION BY gbfs_station_id
                             ORDER BY last_refreshed DESC, short_name DESC NULLS LAST,
                                      station_name DESC NULLS LAST) = 1
)"""

LIVE_CTE = DIM_STATION_CTE + "," + DECODED_CTE + "," + BRIDGE_CTE + """,
latest AS (SELECT max(window_start) AS ws FROM windows),
mapped_latest AS (
  SELECT w.station_id, w.window_start, w.avg_bikes_available, b.gbfs_station_id, b.short_name,
         coalesce(d.station_name, b.station_name) AS display_name,
         round(w.avg_bikes_available) AS rounded
  FROM windows w JOIN bridge b ON w.station_id = b.gbfs_station_id
  LEFT JOIN dim_station d ON b.short_name = d.station_id
  WHERE w.window_start = (SELECT ws FROM latest)
),
lowest AS (
  SELECT CAST(row_number() OVER (ORDER BY rounded ASC NULLS LAST, short_name ASC NULLS LAST, gbfs_station_id) AS INTEGER) AS rank,
         display_name, short_name AS station_id, rounded AS avg_bikes_available, window_start
  FROM mapped_latest ORDER BY rank LIMIT 10
),
highest AS (
  SELECT CAST(row_number() OVER (ORDER BY rounded DESC NULLS LAST, short_name ASC NULLS LAST, gbfs_station_id) AS INTEGER) AS rank,
         display_name, short_name AS station_id, rounded AS avg_bikes_available, window_start
  FROM mapped_latest ORDER BY rank LIMIT 10
),
empty_now AS (
  SELECT count(*) FILTER (WHERE avg_bikes_available = 0) AS cnt FROM windows
  WHERE window_start = (SELECT ws FROM latest)
)"""


def _label(col: str) -> str:
    local = f"timezone('America/New_York', CAST({col} AS TIMESTAMP) AT TIME ZONE 'UTC')"
    return (
        f"strftime({local}, '%Y-%m-%d %I:%M:%S %p') || ' ' || "
        f"CASE WHEN date_diff('hour', CAST({col} AS TIMESTAMP), {local}) = -4 THEN 'EDT' ELSE 'EST' END"
    )


STATUS_MESSAGE_DECODE = (
    "WITH "
    + DECODED_CTE
    + """
SELECT kafka_partition, kafka_offset, station_id, num_bikes_available, num_docks_available,
       is_renting, last_reported, fetched_at, event_time FROM events"""
)

STATUS_FLATTEN = """
SELECT s.station_id, s.num_bikes_available, s.num_docks_available, s.is_renting, s.last_reported,
       last_updated AS fetched_at
FROM (SELECT last_updated, unnest(data.stations) AS s FROM status_snapshots)
WHERE s.station_id IS NOT NULL"""

STATION_FEED_FLATTEN = """
SELECT s.station_id AS gbfs_station_id, s.short_name, s.name AS station_name,
       make_timestamp(last_updated * 1000000) AS last_refreshed
FROM (SELECT last_updated, unnest(data.stations) AS s FROM station_feed_docs)
WHERE s.station_id IS NOT NULL"""

SNAPSHOT_AVAILABILITY_WINDOWS = (
    "WITH flat AS ("
    + STATUS_FLATTEN
    + """)
SELECT station_id,
       make_timestamp(CAST(floor(last_reported / 300.0) AS BIGINT) * 300 * 1000000) AS window_start,
       make_timestamp((CAST(floor(last_reported / 300.0) AS BIGINT) * 300 + 300) * 1000000) AS window_end,
       avg(num_bikes_available) AS avg_bikes_available
FROM flat WHERE last_reported IS NOT NULL GROUP BY 1, 2, 3"""
)

AVAILABILITY_WINDOWS = "WITH " + DECODED_CTE + "\nSELECT * FROM windows"

LATEST_WINDOW = (
    "WITH "
    + DECODED_CTE
    + """
SELECT window_start AS latest_window_start, count(*) AS stations FROM windows
WHERE window_start = (SELECT max(window_start) FROM windows) GROUP BY 1"""
)

EMPTY_STATIONS_NOW = "WITH " + LIVE_CTE + "\nSELECT cnt FROM empty_now"

LOWEST_AVAILABILITY = "WITH " + LIVE_CTE + "\nSELECT * FROM lowest"

HIGHEST_AVAILABILITY = "WITH " + LIVE_CTE + "\nSELECT * FROM highest"

EMPTY_STATIONS_DETAIL = (
    "WITH "
    + LIVE_CTE
    + f"""
SELECT w.station_id, b.short_name, coalesce(d.station_name, b.station_name) AS display_name,
       w.window_start, {_label('w.window_start')} AS window_label
FROM windows w LEFT JOIN bridge b ON w.station_id = b.gbfs_station_id
LEFT JOIN dim_station d ON b.short_name = d.station_id
WHERE w.window_start = (SELECT ws FROM latest) AND w.avg_bikes_available = 0"""
)

CHRONIC_SHORTAGE = (
    "WITH "
    + LIVE_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY empty_windows DESC, display_name ASC NULLS LAST, short_name ASC NULLS LAST) AS INTEGER) AS rank,
       display_name, empty_windows, CAST(round_even(empty_windows * 5 / 60.0, 1) AS DOUBLE) AS hours_empty
FROM (SELECT coalesce(d.station_name, b.station_name) AS display_name, b.short_name, count(*) AS empty_windows
      FROM windows w JOIN bridge b ON w.station_id = b.gbfs_station_id
      LEFT JOIN dim_station d ON b.short_name = d.station_id
      WHERE w.avg_bikes_available = 0 GROUP BY 1, 2)
ORDER BY rank LIMIT 10"""
)

LIVE_DASHBOARD_SNAPSHOT = (
    "WITH "
    + LIVE_CTE
    + f"""
SELECT panel, rank, display_name, station_id, value, window_start, {_label('window_start')} AS window_label
FROM (
  SELECT 'empty_count' AS panel, 0 AS rank, NULL::VARCHAR AS display_name, NULL::VARCHAR AS station_id,
         CAST(cnt AS DOUBLE) AS value, (SELECT ws FROM latest) AS window_start FROM empty_now
  UNION ALL SELECT 'lowest', rank, display_name, station_id, avg_bikes_available, window_start FROM lowest
  UNION ALL SELECT 'highest', rank, display_name, station_id, avg_bikes_available, window_start FROM highest
)"""
)

AVAILABILITY_DAILY_ROLLUP = (
    "WITH "
    + DECODED_CTE
    + """
SELECT station_id, CAST(window_start AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE avg_bikes_available = 0) AS empty_windows,
       avg(avg_bikes_available) AS mean_avg_bikes, min(avg_bikes_available) AS min_avg_bikes,
       max(avg_bikes_available) AS max_avg_bikes
FROM windows GROUP BY 1, 2"""
)

LATE_CTE = (
    DECODED_CTE
    + """,
tagged AS (
  SELECT *, make_timestamp(CAST(floor(epoch(kafka_timestamp) / 3600) AS BIGINT) * 3600 * 1000000) AS batch_hour
  FROM events
),
marks AS (
  SELECT batch_hour,
         max(max_event) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
  FROM (SELECT batch_hour, max(event_time) AS max_event FROM tagged GROUP BY 1)
),
classified AS (
  SELECT t.*, m.watermark,
         CASE WHEN t.station_id IS NULL OR t.event_time IS NULL THEN 'unusable'
              WHEN m.watermark IS NOT NULL AND
                   make_timestamp((CAST(floor(t.last_reported / 300.0) AS BIGINT) * 300 + 300) * 1000000) <= m.watermark
                THEN 'dropped_late'
              ELSE 'accepted' END AS status
  FROM tagged t JOIN marks m USING (batch_hour)
)"""
)

AVAILABILITY_LATE_DATA = (
    "WITH "
    + LATE_CTE
    + """
SELECT station_id,
       make_timestamp(CAST(floor(last_reported / 300.0) AS BIGINT) * 300 * 1000000) AS window_start,
       make_timestamp((CAST(floor(last_reported / 300.0) AS BIGINT) * 300 + 300) * 1000000) AS window_end,
       avg(num_bikes_available) AS avg_bikes_available
FROM classified WHERE status = 'accepted' GROUP BY 1, 2, 3"""
)

LATE_RECORDS_DROPPED = (
    "WITH "
    + LATE_CTE
    + """
SELECT batch_hour, count(*) AS records, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'dropped_late') AS dropped_late,
       count(*) FILTER (WHERE status = 'unusable') AS unusable, max(watermark) AS watermark
FROM classified GROUP BY batch_hour"""
)

STATION_HISTORY_SCD2 = (
    "WITH "
    + BRIDGE_CTE
    + """,
flagged AS (
  SELECT *, row_number() OVER w = 1
            OR (lag(short_name) OVER w IS DISTINCT FROM short_name)
            OR (lag(station_name) OVER w IS DISTINCT FROM station_name) AS starts
  FROM (SELECT * FROM feed_rows
        QUALIFY row_number() OVER (PARTITION BY gbfs_station_id, last_refreshed
                                   ORDER BY short_name DESC NULLS LAST, station_name DESC NULLS LAST) = 1)
  WINDOW w AS (PARTITION BY gbfs_station_id ORDER BY last_refreshed)
)
SELECT gbfs_station_id, short_name, station_name, last_refreshed AS valid_from,
       lead(last_refreshed) OVER (PARTITION BY gbfs_station_id ORDER BY last_refreshed) AS valid_to,
       lead(last_refreshed) OVER (PARTITION BY gbfs_station_id ORDER BY last_refreshed) IS NULL AS is_current
FROM flagged WHERE starts"""
)

ID_BRIDGE_MATCH_RATE = (
    "WITH "
    + LIVE_CTE
    + """,
ids AS (SELECT DISTINCT station_id FROM dim_station)
SELECT 'direct' AS method,
       (SELECT count(*) FROM ids WHERE station_id IN (SELECT station_id FROM windows)) AS matched,
       (SELECT count(*) FROM ids) AS total,
       (SELECT count(*) FROM ids WHERE station_id IN (SELECT station_id FROM windows))
         / (SELECT count(*) FROM ids) AS match_rate
UNION ALL
SELECT 'bridged',
       (SELECT count(*) FROM ids WHERE station_id IN (SELECT short_name FROM bridge WHERE short_name IS NOT NULL)),
       (SELECT count(*) FROM ids),
       (SELECT count(*) FROM ids WHERE station_id IN (SELECT short_name FROM bridge WHERE short_name IS NOT NULL))
         / (SELECT count(*) FROM ids)"""
)

UNMAPPED_LIVE_STATIONS = (
    "WITH "
    + DECODED_CTE
    + ","
    + BRIDGE_CTE
    + """
SELECT station_id, count(*) AS windows, max(window_start) AS last_window_start
FROM windows WHERE station_id NOT IN (SELECT gbfs_station_id FROM bridge)
GROUP BY station_id"""
)

UNBRIDGED_TRIP_STATIONS = (
    "WITH "
    + DIM_STATION_CTE
    + ","
    + BRIDGE_CTE
    + """
SELECT d.station_id, d.station_name,
       (SELECT count(*) FROM fact f WHERE f.start_station_id = d.station_id) AS starts
FROM dim_station d
WHERE d.station_id NOT IN (SELECT short_name FROM bridge WHERE short_name IS NOT NULL)"""
)

REBALANCING_EVENTS = (
    "WITH "
    + DECODED_CTE
    + """,
reports AS (
  SELECT station_id, last_reported, num_bikes_available AS bikes FROM decoded
  WHERE station_id IS NOT NULL AND last_reported IS NOT NULL AND num_bikes_available IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, last_reported
                             ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
pairs AS (
  SELECT station_id, lag(last_reported) OVER w AS reported_before, last_reported AS reported_after,
         lag(bikes) OVER w AS bikes_before, bikes AS bikes_after
  FROM reports WINDOW w AS (PARTITION BY station_id ORDER BY last_reported)
)
SELECT station_id, reported_before, reported_after, bikes_before, bikes_after,
       CAST(bikes_after - bikes_before AS INTEGER) AS change
FROM pairs WHERE reported_before IS NOT NULL AND abs(bikes_after - bikes_before) >= 10"""
)

STATION_REFERENCE_REFRESH = "WITH " + BRIDGE_CTE + "\nSELECT * FROM bridge"

STATION_EMPTY_STREAKS = (
    "WITH "
    + DECODED_CTE
    + """,
empty AS (
  SELECT station_id, window_start,
         CAST(epoch(window_start) / 300 AS BIGINT)
           - row_number() OVER (PARTITION BY station_id ORDER BY window_start) AS island
  FROM windows WHERE avg_bikes_available = 0
),
streaks AS (
  SELECT station_id, island, count(*) AS n, min(window_start) AS start FROM empty GROUP BY 1, 2
)
SELECT station_id, count(*) AS empty_streaks, CAST(sum(n) AS BIGINT) AS empty_windows,
       CAST(max(n) AS BIGINT) AS longest_streak_windows, CAST(max(n) * 5 AS BIGINT) AS longest_streak_minutes,
       arg_max(start, (n, start)) AS longest_streak_start
FROM streaks GROUP BY station_id"""
)

REBALANCING_BY_HOUR = (
    "WITH ev AS ("
    + REBALANCING_EVENTS.replace("WITH ", "WITH ", 1)
    + """)
SELECT station_id,
       CAST(hour(timezone('America/New_York', make_timestamp(reported_after * 1000000) AT TIME ZONE 'UTC')) AS INTEGER) AS hour,
       count(*) AS events,
       count(*) FILTER (WHERE change > 0) AS restocks,
       count(*) FILTER (WHERE change < 0) AS drains,
       CAST(sum(abs(change)) AS BIGINT) AS bikes_moved
FROM ev GROUP BY 1, 2"""
)

SHORTAGE_WITHOUT_ALTERNATIVE = (
    "WITH " + DECODED_CTE + "," + BRIDGE_CTE + """,
located AS (
  SELECT gbfs_station_id AS station_id, lat, lon FROM feed_rows WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gbfs_station_id ORDER BY last_updated DESC, lat DESC, lon DESC) = 1
),
near AS (
  SELECT a.station_id, b.station_id AS other
  FROM located a JOIN located b ON a.station_id <> b.station_id
   AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
       + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500
),
empties AS (
  SELECT w.station_id, EXISTS (
    SELECT 1 FROM near n JOIN windows o ON o.station_id = n.other
    WHERE n.station_id = w.station_id AND o.window_start = w.window_start AND o.avg_bikes_available > 0) AS helped
  FROM windows w WHERE w.avg_bikes_available = 0
)
SELECT e.station_id, count(*) AS empty_windows,
       CASE WHEN any_value(l.lat) IS NOT NULL THEN count(*) FILTER (WHERE NOT helped) END AS stranded_windows,
       CASE WHEN any_value(l.lat) IS NOT NULL THEN count(*) FILTER (WHERE NOT helped) * 5 / 60.0 END AS hours_stranded
FROM empties e LEFT JOIN located l USING (station_id) GROUP BY e.station_id"""
)

ORGANIC_STATION_FLOW = (
    "WITH " + DECODED_CTE + """,
reports AS (
  SELECT station_id, last_reported, num_bikes_available AS bikes FROM events
  WHERE station_id IS NOT NULL AND event_time IS NOT NULL AND num_bikes_available IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, last_reported
                             ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
changes AS (
  SELECT station_id, make_timestamp(last_reported // 3600 * 3600 * 1000000) AS hour_start,
         bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY last_reported) AS change
  FROM reports
)
SELECT station_id, hour_start,
       CAST(coalesce(sum(-change) FILTER (WHERE change BETWEEN -5 AND -1), 0) AS BIGINT) AS bikes_taken,
       CAST(coalesce(sum(change) FILTER (WHERE change BETWEEN 1 AND 5), 0) AS BIGINT) AS bikes_returned,
       count(*) FILTER (WHERE abs(change) > 5) AS excluded_changes,
       CAST(coalesce(sum(change) FILTER (WHERE abs(change) > 5), 0) AS BIGINT) AS excluded_bikes
FROM changes WHERE change IS NOT NULL GROUP BY 1, 2"""
)

STATION_ROLLUP_RETENTION = (
    "WITH " + DECODED_CTE + """,
dated AS (
  SELECT *, CAST(window_start AS DATE) AS day, CAST((SELECT max(window_start) FROM windows) AS DATE) - 1 AS last_rolled FROM windows
)
SELECT station_id, 'window' AS grain, window_start AS period_start, 1 AS windows, CASE WHEN avg_bikes_available = 0 THEN 1 ELSE 0 END AS empty_windows,
       avg_bikes_available AS mean_avg_bikes, avg_bikes_available AS min_avg_bikes, avg_bikes_available AS max_avg_bikes
FROM dated WHERE day > last_rolled
UNION ALL
SELECT station_id, 'day', CAST(day AS TIMESTAMP), count(*), count(*) FILTER (WHERE avg_bikes_available = 0),
       avg(avg_bikes_available), min(avg_bikes_available), max(avg_bikes_available)
FROM dated WHERE day <= last_rolled GROUP BY station_id, day"""
)
