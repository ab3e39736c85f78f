"""Hourly traffic forecast: current level x daily volume for the day type x hourly share.

The day types are the seven days of the week plus holidays. Volumes and shares are historical medians, making
them robust to spikes and outages. The level is the median ratio of recent daily totals to those volumes.
Sessions are aggregated into hourly counts in one pass, so later steps are bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import integer_divide, total
from earshot.functions.times import SECONDS_PER_DAY, utc_midnight, add_minutes, utc_date
from earshot.operators.frames import build_date_spine, stack
from earshot.operators.timestamps import START
from earshot.settings import DateRange

LEVEL_DAYS = 14
SUNDAY, HOLIDAY = 6, 7

# Historical session count at which an hour's day-type share and its overall share are weighted equally.
TRUSTED_SESSIONS = 2_000


def traffic_forecast(
    sessions: DataFrame, horizon: DateRange, dates: DataFrame | None = None
) -> DataFrame:
    """Forecast sessions for every hour of ``horizon`` from all rows that start before it.

    Returns ``forecast_sessions``, ``actual_sessions`` and the seasonal naive baseline ``naive_sessions``:
    the same hour in the last week before the horizon. If the ``dates`` calendar is given, the result also has
    ``is_holiday``, and holidays are forecast from past holidays, falling back to Sundays if there are none.
    """
    day = F.col("day")
    session_count = F.col("sessions")
    is_holiday = F.col("is_holiday")
    is_history = day < horizon.first
    day_type_window = Window.partitionBy("kind")
    hour_window = Window.partitionBy("hour")
    hour_day_type_window = Window.partitionBy("hour", "kind")
    hour_of_week_window = Window.partitionBy("hour", F.weekday(day))

    # Treat a day with no rows as missing data rather than zero traffic.
    day_total = F.nullifzero(
        F.sum(F.when(is_history, session_count)).over(Window.partitionBy(day))
    )
    has_holiday_history = (
        F.count(F.when(is_holiday, F.col("day_total"))).over(hour_window) > 0
    )
    day_type = (
        F.when(is_holiday & has_holiday_history, HOLIDAY)
        .when(is_holiday, SUNDAY)
        .otherwise(F.weekday(day))
    )
    is_recent = day >= horizon.preceding(LEVEL_DAYS).first
    level = F.median(
        F.when(is_recent, F.col("day_total") / F.col("usual_volume"))
    ).over(hour_window)
    median_share = F.median(session_count / F.col("day_total"))
    sample_size = F.zeroifnull(
        F.sum(F.when(is_history, session_count)).over(hour_day_type_window)
    )
    weight = sample_size / (sample_size + TRUSTED_SESSIONS)
    hour_share = weight * F.zeroifnull(median_share.over(hour_day_type_window)) + (
        1 - weight
    ) * median_share.over(hour_window)
    volume = F.coalesce("usual_volume", F.median("day_total").over(hour_window))
    return (
        _hourly_counts(sessions, horizon, dates)
        .withColumn("day_total", day_total)
        .withColumn("kind", day_type)
        .withColumn("usual_volume", F.median("day_total").over(day_type_window))
        .select(
            day,
            add_minutes(utc_midnight(day), 60 * F.col("hour")).alias("hour_start"),
            *([] if dates is None else [is_holiday]),
            session_count.alias("actual_sessions"),
            F.max_by(session_count, F.when(is_history, day))
            .over(hour_of_week_window)
            .alias("naive_sessions"),
            F.zeroifnull(F.coalesce(level, F.lit(1.0)) * volume * hour_share).alias(
                "forecast_sessions"
            ),
        )
        .filter(~is_history)
        .drop("day")
    )


def _hourly_counts(
    sessions: DataFrame, horizon: DateRange, dates: DataFrame | None
) -> DataFrame:
    """Return ``day, is_holiday, hour, sessions`` for days with data, the horizon and the week before it."""
    hour = integer_divide(F.pmod(F.unix_seconds(START), F.lit(SECONDS_PER_DAY)), 3_600)
    dfs = [
        sessions.groupBy(
            utc_date(F.col(START)).alias("day"), hour.alias("hour")
        ).count(),
        build_date_spine(sessions.sparkSession, horizon.widened(before=7)).withColumn(
            "is_holiday", F.lit(False)
        ),
    ]
    if dates is not None:
        dfs.append(
            dates.filter("is_holiday").select(
                F.col("calendar_date").alias("day"), "is_holiday"
            )
        )
    counts_by_hour = F.array(
        *[total(F.when(F.col("hour") == h, F.col("count"))) for h in range(24)]
    )
    return (
        stack(dfs)
        .filter(F.col("day") <= horizon.last)
        .groupBy("day")
        .agg(
            (F.count_if("is_holiday") > 0).alias("is_holiday"),
            counts_by_hour.alias("by_hour"),
        )
        .select("day", "is_holiday", F.posexplode("by_hour").alias("hour", "sessions"))
    )
