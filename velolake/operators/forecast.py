"""Departures per station and hour in the coming week, from smoothed rates of the past.

A station's mean departures in each hour of the day are drawn toward the pattern of the whole city, which steadies quiet
stations, and scaled by how the city's hour differs between weekdays.  How much of both to apply is tried out on the last weeks
before the forecast: a correction is used only if it lowered the error in every one of them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = 24
#: (days that the city's pattern counts for, share of the weekday's difference applied); the first is the plain mean.
SETTINGS = [(pull, share) for share in (0.0, 0.5, 1.0) for pull in (0, 20, 60, 200)]
TRIAL_WEEKS, FEWEST_DAYS = 4, 14


def departures_by_hour(trips: DataFrame) -> DataFrame:
    """station_id, hour_start and departures for every hour with trips; ``trips`` has start_station_id and started_at."""
    hour = F.to_timestamp_ntz(F.date_format("started_at", "yyyy-MM-dd HH:00:00"), F.lit("yyyy-MM-dd HH:mm:ss"))
    known = trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    return known.groupBy(F.col("start_station_id").alias("station_id"), hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("departures"))


def between(counts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    day = F.to_date("hour_start")
    return counts.where((day >= F.lit(start)) & (day < F.lit(end)))


def week_of_rates(counts: DataFrame, train_from: dt.date, week_start: dt.date) -> DataFrame:
    """For each station and hour of the week: own mean, the mean that the city's pattern gives it, and the weekday's factor."""
    days = (week_start - train_from).days
    past = between(counts, train_from, week_start).withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    own = past.groupBy("station_id", "hour").agg((F.sum("departures") / days).alias("own"))
    stations = own.groupBy("station_id").agg(F.sum("own").alias("daily"))
    # The calendar's 24 and 168 rows are broadcast.
    weekdays = counts.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    times = [sum((train_from + dt.timedelta(i)).weekday() == w for i in range(days)) for w in range(7)]
    city = past.groupBy("hour").agg((F.sum("departures") / days).alias("city"))
    by_weekday = past.groupBy("weekday", "hour").agg(F.sum("departures").alias("total"))
    pattern = city.join(weekdays, how="cross").join(by_weekday, ["weekday", "hour"], "left")
    often = F.element_at(F.lit(times), F.col("weekday") + 1)
    # A weekday that never came has no factor of its own.
    factor = F.when(often > 0, F.coalesce("total", F.lit(0)) / F.greatest(often, F.lit(1)) / F.col("city")).otherwise(1.0)
    pattern = pattern.select("weekday", "hour", "city", factor.alias("factor"))
    whole = stations.agg(F.sum("daily").alias("whole"))
    grid = stations.select("station_id", "daily", F.explode(F.sequence(F.lit(0), F.lit(7 * HOURS - 1))).alias("ahead"))
    start = F.lit(dt.datetime.combine(week_start, dt.time())).cast("timestamp_ntz")
    grid = grid.withColumn("hour_start", start + F.make_dt_interval(hours=F.col("ahead")))
    grid = grid.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    return (
        grid.join(own, ["station_id", "hour"], "left").join(F.broadcast(pattern), ["weekday", "hour"], "left").join(F.broadcast(whole), how="cross")
        .select(
            "station_id", "hour_start", F.coalesce("own", F.lit(0.0)).alias("own"),
            (F.col("daily") * F.coalesce("city", F.lit(0.0)) / F.col("whole")).alias("typical"), F.coalesce("factor", F.lit(1.0)).alias("factor"),
        )
    )


def predicted(pull: int, share: float, days: int) -> Column:
    steady = (F.col("own") * days + F.col("typical") * pull) / (days + pull)
    return steady * (1 + share * (F.col("factor") - 1))


def best_setting(counts: DataFrame, train_from: dt.date, week_start: dt.date) -> tuple[int, float]:
    """The setting with the least squared error over the trial weeks, of those that beat the plain mean in each."""
    trials = []
    for back in range(1, TRIAL_WEEKS + 1):
        start = week_start - dt.timedelta(weeks=back)
        days = (start - train_from).days
        if days < FEWEST_DAYS:
            break
        known = week_of_rates(counts, train_from, start).join(between(counts, start, start + dt.timedelta(7)), ["station_id", "hour_start"], "left")
        off = [predicted(*setting, days) - F.coalesce("departures", F.lit(0)) for setting in SETTINGS]
        trials.append(known.agg(F.array(*[F.sum(o * o) for o in off]).alias("errors")))
    if not trials:
        return SETTINGS[0]
    errors = [row.errors for row in reduce(DataFrame.unionAll, trials).collect() if row.errors[0] is not None]
    better = [i for i in range(len(SETTINGS)) if i == 0 or errors and all(e[i] < e[0] for e in errors)]
    return SETTINGS[min(better, key=lambda i: sum(e[i] for e in errors))]


def station_demand_forecast(counts: DataFrame, train_from: dt.date, week_start: dt.date) -> DataFrame:
    """168 hours from ``week_start`` for every station with a trip since ``train_from``: predicted and actual departures.

    ``counts`` comes from :func:`departures_by_hour` and is read several times, so it should be stored.
    """
    setting = best_setting(counts, train_from, week_start)
    actual = between(counts, week_start, week_start + dt.timedelta(7))
    return week_of_rates(counts, train_from, week_start).join(actual, ["station_id", "hour_start"], "left").select(
        "station_id", "hour_start", predicted(*setting, (week_start - train_from).days).alias("predicted_departures"),
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("actual_departures"),
    )
