"""Curated tables that are updated incrementally, without rereading previously loaded raw rows.

Each exposes ``apply(df, load_id)``, where ``load_id`` is a monotonically increasing number such as a
streaming batch id. A load re-aggregates only the keys it contains and rewrites only their partitions.
Loads are idempotent: a retry, even after a partial failure, completes any missing writes and changes
nothing else. The output is ``table``, a regular partitioned directory.
"""
