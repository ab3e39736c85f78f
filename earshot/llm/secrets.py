"""Secret detection and redaction using three regex patterns, plus a trained tagger for secrets they miss."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import map_chunks
from earshot.llm.secret_examples import TaggedText, generate_synthetic_examples
from earshot.llm.secret_tagger import SecretTagger
from earshot.llm.tables import bounded_sample, text_or_empty

MAX_PASSAGES = 800
PASSAGE_CHARS = 300
NUM_SYNTHETIC_EXAMPLES = 6_000
TAGGED_KIND = "tagged"
REDACTION_PLACEHOLDER = "[SECRET]"


class SecretPattern(NamedTuple):
    """A regex whose last capture group is a secret if it has at least ``min_length`` characters."""

    kind: str
    expression: str
    min_length: int


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A secret's location in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def train_tagger(
    docs: DataFrame,
    max_passages: int = MAX_PASSAGES,
    seed: int = 42,
    text_column: str = "text",
) -> SecretTagger:
    """Train the tagger on one 300-character passage from each of at most ``max_passages`` documents.

    Passages are used both directly, labelled by the regex patterns, and as context for synthetic credentials
    and hard negatives. If the corpus is empty, only synthetic examples are used.
    """
    text = text_or_empty(text_column)
    start = 1 + F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))
    )
    passages = docs.select(F.substr(text, start, F.lit(PASSAGE_CHARS)).alias("passage"))
    sample = [
        row.passage
        for row in bounded_sample(passages, max_passages, "passage").collect()
    ]
    real = [
        TaggedText(text, [span[1:] for span in find_pattern_spans(text)])
        for text in sample
    ]
    synthetic = generate_synthetic_examples(
        [text for text, spans in real if not spans], NUM_SYNTHETIC_EXAMPLES, seed
    )
    return SecretTagger.fit([*real, *synthetic])


def scan_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text_column: str = "text",
    spans_column: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``spans_column`` with the secrets in each full text, as ``kind, start, end`` sorted by start.

    All regex spans are included, with ties broken by pattern order. Tagger spans not contained in a regex span
    are added with kind ``tagged``. Null and empty texts have no spans. Rows are processed independently and
    none are dropped. An assignment's span covers its value, or starts at its name if ``whole_matches`` is set.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def secret_spans(texts: pa.Array) -> pa.Array:
        return map_chunks(
            partial(_scan_batch, tagger=tagger, whole_matches=whole_matches), texts
        )

    return docs.withColumn(spans_column, secret_spans(text_column))


def redact_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text_column: str = "text",
    replacement: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Redact the spans ``scan_secrets`` detects, merging overlaps. Nulls and texts without secrets are unchanged."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return map_chunks(
            partial(_redact_batch, tagger=tagger, replacement=replacement), texts
        )

    return docs.withColumn(text_column, redact(text_column))


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def find_pattern_spans(text: str, whole_matches: bool = False) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each pattern, skipping those below its minimum length."""
    for kind, expression, min_length in PATTERNS:
        for match in re.finditer(expression, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(0 if whole_matches else 1))


def _spans_by_text(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> dict[int, list[Span]]:
    spans_by_index = defaultdict(list)
    candidate_mask = pc.match_substring_regex(
        texts, "|".join(pattern.expression for pattern in PATTERNS)
    )
    for index in pc.indices_nonzero(candidate_mask).to_pylist():
        spans_by_index[index] += find_pattern_spans(texts[index].as_py(), whole_matches)
    for index, start, end in tagger.spans(texts):
        spans_by_index[index].append(Span(TAGGED_KIND, start, end))
    return {
        index: list(_drop_redundant_spans(spans))
        for index, spans in spans_by_index.items()
    }


def _drop_redundant_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != TAGGED_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _scan_batch(texts: pa.Array, tagger: SecretTagger, whole_matches: bool) -> pa.Array:
    spans_by_index = _spans_by_text(texts, tagger, whole_matches)
    return pa.array(
        [spans_by_index.get(index, []) for index in range(len(texts))], _SPANS_TYPE
    )


def _redact_batch(texts: pa.Array, tagger: SecretTagger, replacement: str) -> pa.Array:
    results = texts.to_pylist()
    for index, spans in _spans_by_text(texts, tagger).items():
        text, segments, max_end = results[index], [], 0
        for span in spans:
            if span.start >= max_end:
                segments.append(text[max_end : span.start])
            max_end = max(max_end, span.end)
        results[index] = replacement.join([*segments, text[max_end:]])
    return pa.array(results, pa.string())
