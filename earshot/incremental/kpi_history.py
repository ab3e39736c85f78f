"""KPI snapshots recorded after each incremental load of sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators import kpis
from earshot.operators.activity import sessions_in_window
from earshot.operators.frames import combine_single_rows
from earshot.operators.ordering import top_n_per_key
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange
from earshot.sources import files
from earshot.sources.partitions import KeyedTable
from earshot.sources.scratch import materialize


class KpiHistory:
    """Cumulative KPIs over all sessions loaded so far, with one row per load.

    Session ids are stored to deduplicate redelivered sessions, but only until the customer becomes
    engaged, which no later load can reverse. The state therefore has one row per active customer,
    each holding fewer than ``min_sessions`` ids, and the KPIs remain exact.
    """

    def __init__(
        self,
        root: str,
        customers: DataFrame,
        subscriptions: DataFrame,
        period: DateRange,
        min_sessions: int = MIN_ENGAGED_SESSIONS,
        file_format: str = "parquet",
    ) -> None:
        spark = customers.sparkSession
        self.table = KeyedTable(spark, root, "run_number", file_format)
        self.state = KeyedTable(
            spark, files.join(root, "_state", "customers"), "customer_id", file_format
        )
        self.accounts = materialize(
            kpis.count_accounts(customers, subscriptions, period)
        )
        self.period = period
        self.min_sessions = min_sessions

    def apply(self, sessions: DataFrame, load_id: int) -> None:
        """Ingest normalised sessions and record the KPIs with ``load_id`` as the run number."""
        self.state.upsert(self._arrivals(sessions), load_id, self._merge)
        counts = self.state.rows().agg(
            F.count("*").alias("active_users"),
            F.count_if("engaged").alias("engaged_users"),
        )
        snapshot = combine_single_rows(counts, self.accounts).select(
            F.lit(load_id).alias("run_number"), *counts.columns, *kpis.kpi_percentages()
        )
        self.table.upsert(snapshot, load_id)

    def _arrivals(self, sessions: DataFrame) -> DataFrame:
        distinct_sessions = (
            sessions_in_window(sessions, self.period)
            .select("customer_id", "session_id")
            .distinct()
        )
        # Any min_sessions distinct ids meet the engagement threshold, so additional ids cannot affect the KPIs.
        return (
            top_n_per_key(
                distinct_sessions,
                "customer_id",
                [F.asc_nulls_last("session_id")],
                self.min_sessions,
            )
            .groupBy("customer_id")
            .agg(
                F.lit(False).alias("engaged"),
                F.collect_list("session_id").alias("session_ids"),
            )
        )

    def _merge(self, partial_states: DataFrame) -> DataFrame:
        session_ids = F.array_distinct(F.flatten(F.collect_list("session_ids")))
        return (
            partial_states.groupBy("customer_id")
            .agg(
                F.bool_or("engaged").alias("engaged"), session_ids.alias("session_ids")
            )
            .withColumn(
                "engaged",
                F.col("engaged") | (F.size("session_ids") >= self.min_sessions),
            )
            .withColumn("session_ids", F.when(~F.col("engaged"), F.col("session_ids")))
        )
