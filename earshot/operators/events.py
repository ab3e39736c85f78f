"""Merge current and archived player event exports, and compute feature adoption and artist reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import percentage, total
from earshot.functions.text import normalize_label, parse_digits
from earshot.functions.times import is_in_period
from earshot.operators.activity import customer_base, filter_identified
from earshot.operators.fanout import count_distinct_by_linked_group
from earshot.operators.lanes import salted_lookup
from earshot.operators.skew import collect_hot_key_shares, salted_join
from earshot.operators.subscriptions import with_paid_flag
from earshot.operators.timestamps import START, parse_time_column
from earshot.settings import DateRange
from earshot.sources.scratch import materialize, staged

_SHARED_COLUMNS = (
    "event_id",
    "session_id",
    "customer_id",
    "track_id",
    "event_type",
    "event_ts",
)


def normalize_events(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, parsed from whichever time column the export contains."""
    return parse_time_column(events, "event_ts")


def diff_schemas(
    left: DataFrame, right: DataFrame
) -> dict[str, tuple[str | None, str | None]]:
    """Map each missing or type-mismatched column to its types in ``left`` and ``right``."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    type_pairs = {
        name: (left_types.get(name), right_types.get(name))
        for name in left_types | right_types
    }
    return {name: pair for name, pair in type_pairs.items() if pair[0] != pair[1]}


def merge_event_exports(current: DataFrame, archived: DataFrame) -> DataFrame:
    """Union both raw exports under a common schema, excluding archived events already in ``current``."""
    current_rows = normalize_events(current).select(
        *_SHARED_COLUMNS,
        "played_ms",
        "player.play_source",
        F.lit("current").alias("origin"),
    )
    archived_rows = normalize_events(archived).select(
        *_SHARED_COLUMNS,
        parse_digits(F.col("played_ms"), "int").alias("played_ms"),
        "play_source",
        F.lit("archive").alias("origin"),
    )
    # IDs tend to increase over time, so this bound filters out most of the larger export before the shuffle.
    max_archived_id = archived.agg(F.max("event_id")).scalar()
    current_ids = (
        current.select("event_id")
        .filter(F.col("event_id") <= max_archived_id)
        .distinct()
    )
    hot_key_shares = collect_hot_key_shares(archived, "event_id")
    return current_rows.unionByName(
        salted_join(archived_rows, current_ids, "event_id", hot_key_shares, "left_anti")
    )


def match_events_to_sessions(
    events: DataFrame, deduplicated_sessions: DataFrame
) -> DataFrame:
    """Return distinct events with their session's ``session_start_ts``, or null if unmatched.

    The join is null-safe on ``customer_id``, and salted because one session may contain most of the events.
    """
    join_key = F.struct("customer_id", "session_id").alias("session")
    keyed_events = events.distinct().select(join_key, F.struct("*").alias("action"))
    return salted_lookup(
        keyed_events, deduplicated_sessions.select(join_key, START), "session", "action"
    ).select("action.*", START)


def summarize_session_playback(session_events: DataFrame) -> DataFrame:
    """Aggregate plays, skips and listening time for each session matched by :func:`match_events_to_sessions`."""
    event_type = normalize_label("event_type")
    valid_played_ms = F.when(
        event_type.isin("play", "skip") & (F.col("played_ms") >= 0), F.col("played_ms")
    )
    return (
        session_events.filter(F.col(START).isNotNull())
        .groupBy("customer_id", "session_id", START)
        .agg(
            F.count("*").alias("n_actions"),
            F.count_if(event_type == "play").alias("plays"),
            F.count_if(event_type == "skip").alias("skips"),
            F.count_distinct(F.when(event_type == "play", F.col("track_id"))).alias(
                "tracks_played"
            ),
            total(valid_played_ms).alias("heard_ms"),
        )
    )


def get_feature_events(events: DataFrame, period: DateRange) -> DataFrame:
    """Return the normalized events in ``period`` that have an event type, adding its cleaned label as ``feature``."""
    return (
        events.filter(is_in_period(F.col("event_ts"), period))
        .withColumn("feature", normalize_label("event_type"))
        .filter(F.col("feature").isNotNull())
    )


def feature_adoption(
    events: DataFrame,
    engaged_users: DataFrame,
    subscriptions: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Count events, users, engaged users and paid users for each player feature."""
    feature_events = filter_identified(get_feature_events(events, period))
    event_counts = feature_events.groupBy("feature").agg(
        F.count_distinct("event_id").alias("n_events")
    )
    feature_users = materialize(
        feature_events.select("feature", "customer_id").distinct()
    )
    total_users = customer_base(feature_users).agg(F.count("*")).scalar()
    user_counts = (
        with_paid_flag(feature_users, subscriptions, period)
        .join(
            engaged_users.select("customer_id", F.lit(True).alias("engaged")),
            "customer_id",
            "left",
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("users"),
            F.count_if("engaged").alias("engaged_users"),
            F.count_if("paid").alias("paid_users"),
        )
    )
    return event_counts.join(user_counts, "feature").select(
        "feature",
        "n_events",
        "users",
        percentage("users", total_users).alias("adoption_pct"),
        "engaged_users",
        "paid_users",
    )


def artist_reach(
    events: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    engaged_users: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Count distinct plays, tracks, listeners and engaged listeners for every artist in ``period``."""
    reach = _compute_reach(
        events, tracks.select("track_id", "artist_id"), engaged_users, period
    )
    return (
        artists.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"))
        .join(reach, "artist_id", "left")
        .fillna(0, reach.columns[1:])
    )


def genre_reach(
    events: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    engaged_users: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Compute the :func:`artist_reach` metrics for each genre played, counting each play once per genre."""
    artist_genres = (
        artists.select("artist_id", F.explode("genres").alias("genre"))
        .withColumn("genre", normalize_label("genre"))
        .distinct()
    )
    track_artists = tracks.select("track_id", "artist_id")
    track_genres = salted_join(
        track_artists,
        artist_genres,
        "artist_id",
        collect_hot_key_shares(tracks, "artist_id"),
    ).drop("artist_id")
    return _compute_reach(events, track_genres, engaged_users, period)


def _compute_reach(
    events: DataFrame,
    track_groups: DataFrame,
    engaged_users: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Compute reach metrics for each group linked to a ``track_id`` in ``track_groups``.

    The joins are salted because a popular track or a shared account can cause heavy skew.
    """
    play_events = get_feature_events(events, period).filter(
        (F.col("feature") == "play") & F.col("track_id").isNotNull()
    )
    distinct_plays = play_events.select(
        "customer_id", F.struct("event_id", "track_id").alias("play")
    ).distinct()
    engaged_lookup = engaged_users.select(
        "customer_id", F.col("customer_id").alias("engaged_id")
    )
    plays = staged(
        salted_lookup(distinct_plays, engaged_lookup, "customer_id", "play").select(
            "play.*", "customer_id", "engaged_id"
        )
    )
    metric_cols = {
        "plays": "event_id",
        "tracks_played": "track_id",
        "listeners": "customer_id",
        "engaged_listeners": "engaged_id",
    }
    return count_distinct_by_linked_group(
        {
            name: plays.select("track_id", column)
            for name, column in metric_cols.items()
        },
        track_groups,
    )
