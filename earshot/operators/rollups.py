"""Approximate active customer counts for any date range, rolled up from daily sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.sketches import distinct_sketch, estimate_merged_distinct
from earshot.functions.times import month_start, utc_date, week_start
from earshot.operators.activity import filter_identified, filter_timestamped_sessions
from earshot.operators.frames import explode_structs, named_struct
from earshot.operators.timestamps import START
from earshot.settings import DateRange


def build_daily_summaries(sessions: DataFrame) -> DataFrame:
    """Aggregate rows that have a timestamp and a customer ID into ``day, session_rows, customer_sketch``."""
    return (
        filter_identified(filter_timestamped_sessions(sessions))
        .groupBy(utc_date(F.col(START)).alias("day"))
        .agg(
            F.count("*").alias("session_rows"),
            distinct_sketch("customer_id").alias("customer_sketch"),
        )
    )


def roll_up(summaries: DataFrame, period: DateRange) -> DataFrame:
    """Aggregate daily summaries by day, week and month, and over the whole ``period``."""
    day = F.col("day")
    in_period = day.between(period.first, period.last)
    grains = explode_structs(
        named_struct(grain="day", period_start=day),
        named_struct(grain="week", period_start=week_start(day)),
        named_struct(grain="month", period_start=month_start(day)),
        named_struct(
            grain="window", period_start=F.when(in_period, F.lit(period.first))
        ),
    )
    return (
        summaries.select(grains, "session_rows", "customer_sketch")
        .filter(F.col("period_start").isNotNull())
        .groupBy("grain", "period_start")
        .agg(
            F.sum("session_rows").alias("session_rows"),
            estimate_merged_distinct("customer_sketch").alias("active_customers"),
        )
    )
