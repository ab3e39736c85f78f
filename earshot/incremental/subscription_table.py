"""Incremental table holding the latest version of each subscription."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.curation import (
    get_latest_subscriptions,
    get_rejected_subscriptions,
)
from earshot.sources.partitions import KeyedTable, PartitionedTable


class SubscriptionTable:
    """Subscriptions upserted by ``subscription_id``; rows missing the key are written to ``<root>_quarantine``.

    Existing and incoming rows are ranked by the same ordering, so a late-arriving older version
    never overwrites a newer one.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.table = KeyedTable(spark, root, "subscription_id", file_format)
        self.quarantine = PartitionedTable(
            spark, f"{root.rstrip('/')}_quarantine", "reason", file_format
        )

    def apply(self, subscriptions: DataFrame, load_id: int) -> None:
        """Upsert one export of raw subscription rows."""
        self.quarantine.append(get_rejected_subscriptions(subscriptions), load_id)
        self.table.upsert(
            get_latest_subscriptions(subscriptions), load_id, get_latest_subscriptions
        )
