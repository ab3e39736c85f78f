"""Exact distinct counts across a many-to-many relationship, such as listeners per artist via tracks.

A plain join fans out every value of a key to every group of that key. That is cheap for a popular
track with two artists, but not for a placeholder track shared by thousands. Instead, each value is
assigned an *anchor*: whichever of its keys has the most groups. Values are pre-aggregated by anchor
and only the counts are joined, so a value with a single key, such as a play, is never replicated.

A group linked to an anchor key receives that anchor's full count. Any other group counts only the
subset of the anchor's values reachable through their non-anchor keys. The maximum of the two counts
is therefore exact. The non-anchor join is salted on both sides: a key's groups are hashed into
buckets (tiles), and its values are spread across salt buckets.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.frames import named_struct, stack
from earshot.operators.lanes import salted_lookup, with_group_aggregates
from earshot.sources.scratch import staged

GROUPS_PER_TILE = 256


def count_distinct_by_linked_group(
    facts: Mapping[str, DataFrame], links: DataFrame
) -> DataFrame:
    """Count distinct non-null values per matched group, with one column named after each entry in ``facts``.

    Each fact DataFrame has two columns, a key and a value; ``links`` has a key and a group. All facts
    share a single query plan that does not depend on the data distribution.
    """
    group_col, key = links.columns[1], F.col("key")
    links = links.toDF("key", group_col).dropna().distinct()
    links = staged(with_group_aggregates(links, "key", group_col, width=F.count("*")))
    pairs = stack(
        df.toDF("key", "id")
        .dropna()
        .select(
            key,
            named_struct(fact=fact_index, id=F.col("id").cast("string")).alias("value"),
        )
        for fact_index, df in enumerate(facts.values())
    )
    linked_pairs = salted_lookup(
        pairs.distinct(), links.select(key, "width").distinct(), "key", "value"
    ).dropna(subset="width")
    anchored_pairs = staged(
        with_group_aggregates(
            linked_pairs, "value", "key", anchor=F.max_by(key, F.struct("width", key))
        )
    )

    count_aggs = [
        F.count_if(F.col("value.fact") == fact_index).alias(name)
        for fact_index, name in enumerate(facts)
    ]
    anchor_counts = (
        anchored_pairs.filter(key == F.col("anchor"))
        .groupBy(key, "anchor")
        .agg(*count_aggs)
    )
    group_anchor_counts = salted_lookup(
        links.select(key, group_col), anchor_counts, "key", group_col
    ).dropna(subset="anchor")

    num_tiles = F.ceil(F.col("width") / GROUPS_PER_TILE)
    tiled_links = links.select(
        named_struct(key=key, tile=F.pmod(F.xxhash64(group_col), num_tiles)).alias(
            "cell"
        ),
        group_col,
    )
    non_anchor_pairs = (
        anchored_pairs.filter(key != F.col("anchor"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(F.struct(key, "tile").alias("cell"), "anchor", "value")
    )
    non_anchor_matches = (
        salted_lookup(non_anchor_pairs, tiled_links, "cell", "value")
        .select(group_col, "anchor", "value")
        .dropna()
        .distinct()
    )
    return (
        stack(
            [
                group_anchor_counts,
                non_anchor_matches.groupBy(group_col, "anchor").agg(*count_aggs),
            ]
        )
        .groupBy(group_col, "anchor")
        .agg(*[F.max(name).alias(name) for name in facts])
        .groupBy(group_col)
        .agg(*[total(name).alias(name) for name in facts])
    )
