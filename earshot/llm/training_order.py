"""Write a corpus as shards of fixed-length token sequences, pre-shuffled into training order.

Documents are concatenated in id order into one token stream, which is split into sequences. A keyed
permutation assigns each sequence a ``slot``, its position in training order. A shard is a raw file of
little-endian unsigned token ids, so a reader can compute a slot's byte offset and resume with a single seek.
Two Parquet tables are stored with the shards: ``documents`` holds each document's offset in the stream, and
``index`` has one row per sequence. ``manifest.json`` is written last and marks the output as complete.
"""

import json
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.numbers import integer_divide
from earshot.llm.arrays import chunk_texts, lengths_to_offsets, concat_ranges
from earshot.llm.bpe import CHUNK_BYTES, Tokenizer
from earshot.llm.feistel import FeistelPermutation
from earshot.llm.tables import text_or_empty
from earshot.operators.ordering import with_running_totals
from earshot.sources import files
from earshot.sources.scratch import staged

END_OF_TEXT = "<|endoftext|>"
SEQUENCE_LENGTH = 2_048
SHARD_SEQUENCES = 2_048
MANIFEST = "manifest.json"
DOCUMENTS = "documents"
INDEX = "index"

_INPUT_CHANGED_MESSAGE = (
    "A partition changed between counting and packing; store the input as a table first"
)


@dataclass(frozen=True)
class ShardManifest:
    """Metadata needed to read a shard directory. ``separator`` is the end-of-document and padding token."""

    n_tokens: int
    n_sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    separator: int
    seed: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    location: str,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise, pack, shuffle and write ``docs`` to a new directory accessible to all executors.

    Returns the index, with ``slot, shard, byte_offset, sequence`` (the position before shuffling), ``n_tokens``
    (excluding padding), ``crc32`` of the stored bytes, and the ``doc_ids`` that the sequence spans.

    A separator follows every document, and only the last sequence of the stream is padded. The same rows and
    seed produce identical bytes, regardless of input layout or cluster size. Texts are tokenised twice, first
    only to count tokens, so text is never shuffled and each token is shuffled once. The job fails if a
    partition's rows change between the passes. Shards are committed by rename, so task retries are idempotent.

    A null or empty text produces only a separator. Null ids sort first, rows with the same id are ordered by a
    hash of their text, and duplicate rows are kept. Other columns are ignored. Empty input produces a manifest
    and no shards.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("sequence_length and shard_sequences must be at least 1")
    spark = docs.sparkSession
    if files.exists(spark, location):
        raise FileExistsError(location)
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    ).withColumns(
        {"digest": F.xxhash64("doc_id", "text"), "part": F.spark_partition_id()}
    )

    n_tokens = _write_document_offsets(rows, location, tokenizer)
    n_sequences = -(-n_tokens // sequence_length)
    dtype = "<u2" if len(tokenizer.labels) <= 1 << 16 else "<u4"
    separator = tokenizer.special[END_OF_TEXT]
    layout = ShardManifest(
        n_tokens, n_sequences, sequence_length, shard_sequences, dtype, separator, seed
    )

    segments = rows.mapInArrow(
        partial(
            _split_at_sequence_boundaries,
            tokenizer=tokenizer,
            location=_as_uri(location),
            layout=layout,
        ),
        f"sequence long, position long, doc_id {_id_type(rows)}, content binary",
    )
    _pack_into_shards(segments, location, layout).write.parquet(
        files.join(location, INDEX)
    )
    index = spark.read.parquet(files.escape_glob(files.join(location, INDEX)))
    if index.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0] != n_tokens:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    with _open_atomic(location, MANIFEST) as manifest_file:
        manifest_file.write(json.dumps(asdict(layout), indent=2).encode())
    return index


def read_manifest(location: str) -> ShardManifest:
    """Read the manifest of a completed shard directory."""
    file_system, base_path = fs.FileSystem.from_uri(_as_uri(location))
    with file_system.open_input_stream(f"{base_path}/{MANIFEST}") as manifest_file:
        return ShardManifest(**json.loads(manifest_file.read()))


def read_sequences(location: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require Spark."""
    layout = read_manifest(location)
    file_system, base_path = fs.FileSystem.from_uri(_as_uri(location))
    slots = range(first_slot, layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        with file_system.open_input_file(f"{base_path}/{shard_name(shard)}") as file:
            file.seek(
                max(first_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            for _ in shard_slots:
                yield np.frombuffer(file.read(layout.stride), layout.dtype)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            yield batch[chunk], tokenizer.encode(batch["text"][chunk])


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def _write_document_offsets(
    rows: DataFrame, location: str, tokenizer: Tokenizer
) -> int:
    """Write each document's ``first_token`` and ``n_tokens``, and return the total token count.

    Offsets are partitioned by input partition id so that each task can read those for its own rows.
    This avoids a join that would shuffle all the text.
    """
    schema = f"doc_id {_id_type(rows)}, digest long, part int, n_tokens long"
    token_counts = staged(
        rows.mapInArrow(partial(_count_tokens, tokenizer=tokenizer), schema)
    )
    # Including the partition id in the sort key lets a long run of duplicate rows be split across ranges.
    running_totals = with_running_totals(
        token_counts, ["doc_id", "digest", "part"], ["n_tokens"]
    )
    doc_offsets = running_totals.select(
        *token_counts.columns,
        (F.col("running_n_tokens") - F.col("n_tokens")).alias("first_token"),
    )
    doc_offsets.repartition("part").write.partitionBy("part").parquet(
        files.join(location, DOCUMENTS)
    )
    return token_counts.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]


def _count_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for rows, ids in _encode_chunks(batches, tokenizer):
        yield rows.drop_columns("text").append_column(
            "n_tokens", pa.array(_lengths_with_separator(ids))
        )


def _lengths_with_separator(ids: pa.ListArray) -> np.ndarray:
    """Return each document's token count, including its separator."""
    return ids.value_lengths().to_numpy().astype(np.int64) + 1


def _read_document_offsets(
    location: str, part: int
) -> dict[tuple[int, int], list[int]]:
    """Read one partition's document offsets, keyed by digest and length. Duplicate rows get one offset each."""
    file_system, base_path = fs.FileSystem.from_uri(location)
    columns = ["digest", "n_tokens", "first_token"]
    table = pq.read_table(
        f"{base_path}/{DOCUMENTS}/part={part}", columns=columns, filesystem=file_system
    )
    doc_offsets = defaultdict(list)
    for digest, n_tokens, first_token in zip(*table.to_pydict().values()):
        doc_offsets[digest, n_tokens].append(first_token)
    return doc_offsets


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    location: str,
    layout: ShardManifest,
) -> Iterator[pa.RecordBatch]:
    """Split each document in a partition into segments, one per sequence that it overlaps."""
    doc_offsets, seq_len = None, layout.sequence_length
    for rows, ids in _encode_chunks(batches, tokenizer):
        lengths = _lengths_with_separator(ids)
        try:
            doc_offsets = doc_offsets or _read_document_offsets(
                location, rows["part"][0].as_py()
            )
            starts = np.array(
                [
                    doc_offsets[key].pop()
                    for key in zip(rows["digest"].to_pylist(), lengths.tolist())
                ]
            )
        except (FileNotFoundError, IndexError) as error:
            raise RuntimeError(_INPUT_CHANGED_MESSAGE) from error

        ends = starts + lengths
        n_segments = (ends - 1) // seq_len - starts // seq_len + 1
        doc_indices = np.repeat(np.arange(len(rows)), n_segments)
        sequence = concat_ranges(starts // seq_len, n_segments)
        segment_starts = np.maximum(starts[doc_indices], sequence * seq_len)
        segment_ends = np.minimum(ends[doc_indices], (sequence + 1) * seq_len)
        tokens = np.insert(
            ids.flatten().to_numpy().astype(layout.dtype),
            np.cumsum(lengths - 1),
            layout.separator,
        )
        byte_offsets = (
            lengths_to_offsets(segment_ends - segment_starts) * tokens.itemsize
        ).astype(np.int32)
        content = pa.Array.from_buffers(
            pa.binary(),
            len(doc_indices),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
        )
        yield pa.record_batch(
            {
                "sequence": sequence,
                "position": segment_starts % seq_len,
                "doc_id": rows["doc_id"].take(doc_indices),
                "content": content,
            }
        )


def _pack_into_shards(
    segments: DataFrame, location: str, layout: ShardManifest
) -> DataFrame:
    """Return the index DataFrame. Evaluating it writes the shards as a side effect.

    Slots are dense, so partition ranges are known without sampling: each task writes consecutive whole shards.
    """
    n_shards = max(-(-layout.n_sequences // layout.shard_sequences), 1)
    n_tasks = min(
        n_shards, int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = StructType.fromDDL(
        "slot long, shard long, byte_offset long, sequence long, n_tokens long, crc32 long, "
        f"doc_ids array<{_id_type(segments)}>"
    )
    write_partition = partial(
        _write_shards,
        location=_as_uri(location),
        layout=layout,
        schema=to_arrow_schema(schema),
    )
    return (
        segments.withColumn(
            "slot",
            FeistelPermutation(layout.n_sequences, layout.seed).apply(
                F.col("sequence")
            ),
        )
        .withColumn("shard", integer_divide(F.col("slot"), layout.shard_sequences))
        .repartitionById(
            n_tasks, integer_divide(F.col("shard") * n_tasks, n_shards).cast("int")
        )
        .sortWithinPartitions("slot", "position")
        .mapInArrow(write_partition, schema)
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    location: str,
    layout: ShardManifest,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for shard, shard_segments in groupby(segments, itemgetter("shard")):
        with _open_atomic(location, shard_name(shard)) as file:
            index_rows = [
                _write_sequence(file, group, layout)
                for _, group in groupby(shard_segments, itemgetter("slot"))
            ]
        yield pa.RecordBatch.from_pylist(index_rows, schema)


def _write_sequence(
    file: pa.NativeFile, sequence_segments: Iterable[dict], layout: ShardManifest
) -> dict:
    """Concatenate segments into a padded sequence, append it to ``file`` and return its index row."""
    segments = list(sequence_segments)
    padding = np.array(layout.separator, layout.dtype).tobytes()
    content = b"".join(segment["content"] for segment in segments)
    n_tokens = len(content) // len(padding)
    content += padding * (layout.sequence_length - n_tokens)
    file.write(content)
    return {
        **{name: segments[0][name] for name in ("slot", "shard", "sequence")},
        "byte_offset": segments[0]["slot"] % layout.shard_sequences * layout.stride,
        "n_tokens": n_tokens,
        "crc32": zlib.crc32(content),
        "doc_ids": [segment["doc_id"] for segment in segments],
    }


@contextmanager
def _open_atomic(location: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and rename it to ``name`` only after the write succeeds."""
    file_system, base_path = fs.FileSystem.from_uri(_as_uri(location))
    file_system.create_dir(base_path)
    temp_path = f"{base_path}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, f"{base_path}/{name}")


def _as_uri(location: str) -> str:
    return location if ":/" in location else Path(location).absolute().as_uri()
