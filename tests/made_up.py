"""Small synthetic raw tables for tests. Many rows are intentionally invalid."""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DAY = pa.date32()
FLAG = pa.bool_()
UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_EVENT_COLUMNS = {
    "event_id": ID,
    "session_id": ID,
    "customer_id": ID,
    "track_id": ID,
    "event_type": TEXT,
}

RAW_SCHEMAS = {
    "sessions": {
        "session_id": ID,
        "customer_id": ID,
        "start_timestamp": TEXT,
        "duration_seconds": INT,
        "device_type": TEXT,
        "client_info": TEXT,
        "arrived_at": UTC_TIMESTAMP,
    },
    "customers": {
        "customer_id": ID,
        "display_name": TEXT,
        "country": TEXT,
        "signup_channel": TEXT,
        "signup_date": DAY,
        "updated_at": UTC_TIMESTAMP,
    },
    "subscriptions": {
        "subscription_id": ID,
        "customer_id": ID,
        "subscription_type": TEXT,
        "status": TEXT,
        "amount_paid": pa.decimal128(10, 2),
        "effective_start_date": TEXT,
        "effective_end_date": TEXT,
        "updated_at": UTC_TIMESTAMP,
    },
    "session_events": {
        **_EVENT_COLUMNS,
        "ts": ID,
        "played_ms": INT,
        "player": pa.struct({"play_source": TEXT, "shuffled": FLAG}),
    },
    "archived_events": {
        **_EVENT_COLUMNS,
        "started_at": UTC_TIMESTAMP,
        "played_ms": TEXT,
        "play_source": TEXT,
    },
    "tracks": {
        "track_id": ID,
        "artist_id": ID,
        "title": TEXT,
        "duration_ms": INT,
        "release_date": DAY,
    },
    "artists": {
        "artist_id": ID,
        "artist_name": TEXT,
        "country": TEXT,
        "genres": pa.list_(TEXT),
    },
    "dates": {
        "calendar_date": DAY,
        "calendar_year": INT,
        "month_number": INT,
        "weekday_number": INT,
        "is_weekend": FLAG,
        "is_holiday": FLAG,
    },
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "-5",
    "+1754006400",
    "1754006400 ",
    "2025-02-30",
    "2025-8-1",
    "9" * 20,
]
BOUNDARY_TIMESTAMPS = [
    "2025-05-31 23:59:59",
    "2025-06-23 23:59:59",
    "2025-06-24",
    "2025-06-30 23:59:59.999999999",
    "2025-07-01",
    "2025-07-01T01:00:00+02:00",
    "2025-07-31 00:00:01",
    " 2025-08-31 ",
    "2025-08-31 09:00:00",
    "2025-08-31 23:59:59.999999",
    "2025-09-01",
    "20250801",
    "0",
    "1969-12-31 23:58:00",
    "1582-10-10 01:00:00",
    "1500-03-04 05:06:07",
]


def parse_utc(text: str) -> datetime:
    """Parse a naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_file(
    path: Path, table: str, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    """Write one Parquet file for a raw table. Columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(RAW_SCHEMAS[table])).drop_columns(without),
        path,
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all raw tables as nested directories. Tables with no rows provided are written empty."""
    for table in RAW_SCHEMAS:
        table_rows = rows.get(table, [])
        write_file(data_dir / table / "a.parquet", table, table_rows[::2])
        write_file(
            data_dir / table / "2025" / "08" / "b.parquet", table, table_rows[1::2]
        )
    return str(data_dir)


def session(session_id, customer_id, start, arrived="2025-09-20", seconds=None) -> dict:
    """Build a row for the sessions table."""
    return {
        "session_id": session_id,
        "customer_id": customer_id,
        "start_timestamp": start,
        "duration_seconds": seconds,
        "arrived_at": parse_utc(arrived),
    }


def make_subscription(
    customer_id, plan, amount, status, start, end, **extra_columns
) -> dict:
    """Build a row for the subscriptions table."""
    return {
        "customer_id": customer_id,
        "subscription_type": plan,
        "amount_paid": None if amount is None else Decimal(str(amount)),
        "status": status,
        "effective_start_date": start,
        "effective_end_date": end,
        **extra_columns,
    }


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows from small value sets so that nulls, ties, duplicates and boundary values occur together."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [None, -3, 0, *range(1, 60), 2**62]

    def random_customer_id():
        return choice(
            [choice(customer_ids), choice(customer_ids[:12]), choice([None, 1, 1])]
        )

    def random_timestamp():
        day = parse_utc("2025-05-28") + timedelta(
            days=choice([rng.randrange(112), 33, 34, 64, 65, 94, 95])
        )
        return day + timedelta(
            seconds=choice([rng.randrange(86_400), rng.randrange(-1_800, 1_800, 60)])
        )

    def to_random_epoch_unit(timestamp):
        return int(timestamp.timestamp()) * choice([1, 10**3, 10**6, 10**9])

    def to_random_format(timestamp):
        localized = timestamp.astimezone(
            timezone(timedelta(minutes=choice([-1080, -210, 0, 345, 1080])))
        )
        return choice(
            [
                f"{timestamp:%Y-%m-%d %H:%M:%S}",
                localized.isoformat(),
                str(to_random_epoch_unit(timestamp)),
            ]
        )

    def maybe_edge_case(edge_cases, default):
        return choice(edge_cases) if rng.random() < 0.1 else default

    def random_effective_date():
        day = choice(
            [date(2025, 5, 25), date(2025, 6, 28), date(2025, 8, 27)]
        ) + timedelta(rng.randrange(9))
        return maybe_edge_case(
            INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS,
            f"{day}{choice(['', '', ' 12:00:00', 'T23:00:00-05:00'])}",
        )

    def make_session_row():
        start = random_timestamp()
        delay = timedelta(
            minutes=choice([-30, 1, 5, 20, 61, 65, 66, 400, 3_000, 60_000])
        )
        return (
            maybe_edge_case([None], rng.randrange(700)),
            random_customer_id(),
            maybe_edge_case(
                INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS, to_random_format(start)
            ),
            choice([None, -1, 0, 60, 300, 1_799, 90_000]),
            choice([None, "", "phone", " Phone ", "TV"]),
            choice([None, "player/1"]),
            start.replace(second=0) + delay,
        )

    def make_customer_row():
        return (
            choice(customer_ids[:50]),
            choice([None, 'line\n"break"']),
            choice([None, "", " ", "de", " DE", "us", "unknown", "\tus"]),
            choice([None, "ads", "Ads ", "friend"]),
            maybe_edge_case(
                [None], random_timestamp().date() - timedelta(choice([0, 30, 400]))
            ),
            random_timestamp(),
        )

    def make_subscription_row():
        return (
            maybe_edge_case([None], rng.randrange(60)),
            choice([*customer_ids, 70, 71, 72, 1, 1, 1]),
            choice(
                [
                    None,
                    "",
                    "Free",
                    "carefree",
                    "Premium",
                    " premium ",
                    "Family",
                    "Étudiant",
                ]
            ),
            choice(
                [None, "active", "active", "ACTIVE", " active", "Trialing", "cancelled"]
            ),
            choice([None, Decimal("0"), Decimal("-1"), Decimal("9.99")]),
            random_effective_date(),
            choice(
                [
                    None,
                    random_effective_date(),
                    random_effective_date(),
                    random_effective_date(),
                    maybe_edge_case(["9999-12-31"], random_effective_date()),
                ]
            ),
            choice([None, parse_utc("2025-06-01"), parse_utc("2025-07-01")]),
        )

    def make_common_event_fields():
        event_type = choice([None, "", " ", "play", "play", " PLAY", "skip", "Like"])
        ids = [maybe_edge_case([None], rng.randrange(n)) for n in (500, 800, 25)]
        return (
            choice([ids[0], ids[0], 7]),
            ids[1],
            random_customer_id(),
            choice([ids[2], ids[2], 3]),
            event_type,
        )

    def make_event_row():
        edge_case_epochs = [
            None,
            -1,
            0,
            10**12,
            10**12 + 1,
            10**15,
            10**18,
            2**63 - 1,
            -(2**63),
        ]
        player = choice(
            [None, {"play_source": None}, {"play_source": "radio", "shuffled": True}]
        )
        return (
            *make_common_event_fields(),
            maybe_edge_case(edge_case_epochs, to_random_epoch_unit(random_timestamp())),
            choice([None, -4, 1_000]),
            player,
        )

    def make_archived_event_row():
        played_ms_values = [
            None,
            "",
            "12",
            "007",
            "+5",
            "-5",
            " 5",
            "5\n",
            "5.0",
            "1e3",
            "2147483647",
            "2147483648",
        ]
        return (
            *make_common_event_fields(),
            maybe_edge_case([None], random_timestamp()),
            choice(played_ms_values),
            choice([None, "album"]),
        )

    def make_track_row():
        return (
            maybe_edge_case([None], rng.randrange(22)),
            maybe_edge_case([None], rng.randrange(12)),
            "title",
            1_000,
            None,
        )

    def make_artist_row():
        genres = choice(
            [None, [], ["pop", " Pop"], ["jazz", None, ""], ["pop", "folk"]]
        )
        return (
            maybe_edge_case([None], rng.randrange(2, 16)),
            choice([None, "Zed", "abba", "Émile"]),
            None,
            genres,
        )

    def generate_table_rows(table, make_row, n):
        rows = [dict(zip(RAW_SCHEMAS[table], make_row())) for _ in range(n)]
        return rows + rng.sample(rows, n // 10)

    days = [date(2025, 5, 20) + timedelta(n) for n in range(130) if n % 11]
    return {
        "sessions": [
            *generate_table_rows("sessions", make_session_row, 4_000),
            session(None, 80, "2025-06-10"),
            session(None, 80, "2025-07-10"),
            session(1, 70, "2025-06-30 23:59:59"),
            session(2, 70, "2025-09-01"),
        ],
        "customers": [*generate_table_rows("customers", make_customer_row, 70), {}],
        "subscriptions": [
            *generate_table_rows("subscriptions", make_subscription_row, 400),
            {},
        ],
        "session_events": [
            *generate_table_rows("session_events", make_event_row, 700),
            {},
        ],
        "archived_events": [
            *generate_table_rows("archived_events", make_archived_event_row, 200),
            {},
        ],
        "tracks": [
            *generate_table_rows("tracks", make_track_row, 30),
            *[{"track_id": 3, "artist_id": n} for n in range(9, 50)],
            {},
        ],
        "artists": [*generate_table_rows("artists", make_artist_row, 20), {}],
        "dates": [
            dict(
                zip(
                    RAW_SCHEMAS["dates"],
                    (d, d.year, d.month, d.isoweekday(), d.weekday() > 4, d.day == 5),
                )
            )
            for d in days
        ],
    }
