"""Data quality jobs that check the raw exports before downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import skew, timestamps, validation
from earshot.operators.frames import stack
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from earshot.sources import archive

HEAVY_USER_SHARE = 0.002


def validate_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and columns of the six entity tables; fail if one is missing or unreadable."""
    raw = Run(spark, data_dir, settings).raw
    return validation.validate_tables(raw.several(validation.ENTITY_TABLES))


def source_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the source files of the entity tables to help detect missing, duplicate or undersized exports."""
    raw = Run(spark, data_dir, settings).raw
    return stack(
        archive.file_inventory(raw[name]).select(F.lit(name).alias("table_name"), "*")
        for name in validation.ENTITY_TABLES
    )


def check_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the presence, type and null count of each KPI input column."""
    raw = Run(spark, data_dir, settings).raw
    expected_columns = dict(validation.REQUIRED_COLUMNS)
    expected_columns["sessions"] += timestamps.TIME_COLUMNS
    return stack(
        validation.check_columns(raw[name], columns).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in expected_columns.items()
    )


def key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw tables' null, orphaned and ambiguous foreign keys, which distort the KPIs."""
    raw = Run(spark, data_dir, settings).raw
    table_names = {
        name
        for fk in validation.FOREIGN_KEYS
        for name in (fk.table_name, fk.parent_table)
    }
    return validation.audit_foreign_keys(raw.several(sorted(table_names)))


def time_format_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the timestamp formats in the activity tables to show which values can and cannot be normalized."""
    raw = Run(spark, data_dir, settings).raw
    table_names = ("sessions", "session_events", "archived_events")
    return timestamps.time_format_profile(
        {name: raw.timed(name) for name in table_names}
    )


def timestamp_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten lowest raw session timestamps alongside their parsed values."""
    return timestamps.timestamp_preview(
        Run(spark, data_dir, settings).raw.timed("sessions")
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find hot keys: accounts with about 0.2% or more of all session rows, such as shared logins."""
    sessions = Run(spark, data_dir, settings).raw["sessions"]
    return skew.estimate_hot_keys(sessions, "customer_id", HEAVY_USER_SHARE)
