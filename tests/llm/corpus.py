"""Test corpora and helpers. All texts, pages and credentials in these tests are synthetic."""

import random
import struct
from hashlib import sha256
from importlib.resources import files
from itertools import accumulate
from pathlib import Path
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_VOCAB_RNG = random.Random(0)
VOCABULARY = [
    "".join(_VOCAB_RNG.choices(ascii_lowercase, k=_VOCAB_RNG.randint(2, 9)))
    for _ in range(20_000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "_lane",
    "_range",
    "number",
    "n_words",
    "kept",
    "fingerprint",
    "root",
    "a.b",
    "c d",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, very short, very long and non-ASCII documents, some with null or duplicate IDs."""
    rng = random.Random(1)
    duplicate_row = (7, generate_text(rng, 40))
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "One"),
        (4, "Ünï ΣΟΦΟΣ İ K 日本語 😀\x00 a b é"),
        (5, generate_text(rng, 30_000)),
        (6, "xy" * 5_000),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 40)),
        (None, generate_text(rng, 40)),
        (None, generate_text(rng, 40)),
        (None, None),
        (-(2**63), generate_text(rng, 12)),
    ]


def table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the given corpus table."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def create_corpus_df(
    spark, rows: list[tuple], table_name: str = "documents", clashing: bool = False
):
    """Create a corpus DataFrame. If `clashing` is set, append CONFLICTING_COLUMNS, each filled with its own name."""
    arrow_table = table(table_name, rows)
    for column in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(2)


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables to Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_corpus_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a corpus table from Parquet as a list of tuples."""
    columns = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(SCHEMAS[table_name])
    ).to_pydict()
    return list(zip(*columns.values()))


def run_duckdb_query(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the package's SQL queries against the corpus in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(
            connection.sql(
                (files("earshot.llm") / "sql" / f"{query_name}.sql").read_text()
            )
        )


def token_digests(ids: list[int], decoded: str) -> tuple[int, str, str]:
    """Return the token count and the SHA-256 digests of the token IDs and the decoded text."""
    return (
        len(ids),
        sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
        sha256(decoded.encode()).hexdigest(),
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
