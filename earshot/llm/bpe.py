"""Encode and decode text with byte-level BPE vocabularies that use an end-of-word suffix."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from earshot.llm.arrays import map_chunks, lengths_to_offsets, slice_by_size
from earshot.llm.automaton import Merge, TokenAutomaton

VOCABULARY_FILE = "word_bpe_49k.json"
# Words are deduplicated per chunk before encoding, so larger chunks repeat less work.
CHUNK_BYTES = 16 << 20
SYMBOL_BATCH_SIZE = 1 << 16
TOKEN_BATCH_SIZE = 1 << 18

_DIGEST_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"

# The supported normalization and pre-tokenization settings, in tokenizer JSON format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Latin letters and common punctuation never combine and behave the same in all Unicode versions.
_NON_LATIN_PATTERN = r"[^\x00-\x{24f}\x{2010}-\x{2027}]"
_OTHER, _LETTER, _NUMBER, _SPACE, _BREAK = range(5)
_CHAR_CLASSES = np.int8(
    [
        _LETTER * char.isalpha() + _NUMBER * char.isnumeric()
        for char in map(chr, range(0x3000))
    ]
)
_CHAR_CLASSES[[ord(" "), 0x85, 0xA0, ord("\n")]] = _SPACE, _SPACE, _SPACE, _BREAK


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and its compiled automaton.

    Attributes:
        symbols: Token id of each byte within a word (row 0) and at the end of a word (row 1).
        labels: Token strings, indexed by id.
        special: Mapping from special tokens, which are matched verbatim, to their ids.
    """

    automaton: TokenAutomaton
    symbols: np.ndarray
    labels: pa.Array
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load and compile a tokenizer file, by default from ``TOKENIZER_DIR``. Only the calling process reads it."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        normalizer_steps = (config.get("normalizer") or {}).get("normalizers")
        splitters = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (
            not word_suffix
            or normalizer_steps != _NORMALIZERS
            or splitters[:1] != [_SPLITTER]
        ):
            raise ValueError(
                f"{file} is not a lower-casing, byte-level BPE vocabulary with marked word ends"
            )

        symbols = np.array(
            [
                [vocabulary[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ]
        )
        merges = [
            Merge(vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_label = {
            token_id: label for label, token_id in (vocabulary | special).items()
        }
        labels = pa.array(
            [id_to_label.get(token_id) for token_id in range(max(id_to_label) + 1)],
            pa.string(),
        )
        return cls(
            TokenAutomaton.compile(int(symbols.max()) + 1, merges),
            symbols,
            labels,
            special,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without truncating or adding tokens. Null texts yield empty lists."""
        return map_chunks(self._encode_chunk, texts, CHUNK_BYTES)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated token strings. Null and unknown ids are skipped."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self.labels))
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~is_valid), offsets)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.labels.take(flat_ids[is_valid])), " "
        )

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        """Split texts on whitespace and encode each distinct piece once, since words never span whitespace."""
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        distinct = pieces.flatten().dictionary_encode()
        return _concat_lists(
            self._encode_pieces(distinct.dictionary).take(distinct.indices),
            pieces.offsets,
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces as one flat word list, terminating each piece with a newline sentinel that emits no id."""
        needs_fallback = pc.match_substring_regex(
            pieces, "|".join([_NON_LATIN_PATTERN, *map(re.escape, self.special)])
        )
        latin_words = _pretokenize_latin(pieces.filter(pc.invert(needs_fallback)))
        fallback_words = pa.array(
            self._any_words(pieces.filter(needs_fallback).to_pylist()), pa.string()
        )
        words = pa.concat_arrays([latin_words, fallback_words]).dictionary_encode()

        reserved = {
            "\n": [],
            **{token: [token_id] for token, token_id in self.special.items()},
        }
        encoded = map_chunks(self._encode_words, words.dictionary, SYMBOL_BATCH_SIZE)
        ids = pa.concat_arrays([pa.array(reserved.values(), encoded.type), encoded])
        lookup = pc.coalesce(
            pc.index_in(words.dictionary, pa.array(reserved.keys())),
            np.arange(len(reserved), len(ids)),
        )
        indices = lookup.take(words.indices).to_numpy()
        ids_by_piece = _concat_lists(
            ids.take(indices), np.concatenate([[0], np.flatnonzero(indices == 0) + 1])
        )
        return ids_by_piece.take(
            pc.inverse_permutation(pc.sort_indices(needs_fallback).cast(pa.int64()))
        )

    def _any_words(self, pieces: list[str]) -> Iterator[str]:
        """Pre-tokenize any text using the Unicode tables the vocabulary was built for, which differ from Python's."""
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )
        for piece in pieces:
            for part in re.split(f"({special_pattern})", piece):
                if part in self.special:
                    yield part
                else:
                    yield from (
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )
            yield "\n"

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        offsets = np.frombuffer(
            words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
        )
        data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        symbols = self.symbols[0][data]
        symbols[offsets[1:] - 1] = self.symbols[1][data[offsets[1:] - 1]]
        ids, token_offsets = self.automaton.encode(symbols, offsets)
        return pa.ListArray.from_arrays(token_offsets, ids.astype(np.int32))


def token_ids(text: Column, tokenizer: Tokenizer) -> Column:
    """Encode a text column as an ``array<int>`` of token ids."""

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return bpe_encode(text)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add or replace ``ids_column``. Null, empty and blank texts yield an empty array; no rows are dropped."""
    return docs.withColumn(ids_column, token_ids(F.col(text_column), tokenizer))


def decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``text_column`` with the result of ``Tokenizer.decode``. Null arrays yield an empty string."""

    @F.arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return docs.withColumn(text_column, bpe_decode(ids_column))


def round_trip_digests(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode each text, returning its id and ``n_tokens, ids_sha256, decoded_sha256``.

    The digests hash the token ids as little-endian 32-bit integers and the decoded text as UTF-8, so two
    tokenizations can be compared without storing either. Null texts are treated as empty. Rows are processed
    independently, so document ids may be null or duplicated; other columns are ignored.
    """

    @F.arrow_udf(_DIGEST_SCHEMA)
    def bpe_digests(texts: pa.Array) -> pa.Array:
        return _round_trip(texts, tokenizer).drop_columns("ids").to_struct_array()

    return docs.select(id_column, bpe_digests(text_column).alias("summary")).select(
        id_column, "summary.*"
    )


def with_round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` and the ``round_trip_digests`` columns, encoding each text once.

    Downstream consumers can use the digests to verify the stored ids and their own decoder. Null texts
    are treated as empty, and no rows are dropped.
    """

    @F.arrow_udf(f"ids array<int>, {_DIGEST_SCHEMA}")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        return _round_trip(texts, tokenizer).to_struct_array()

    result = bpe_round_trip(text_column)
    return docs.withColumns(
        {name: result[name] for name in bpe_round_trip.returnType.names}
    )


def _round_trip(texts: pa.Array, tokenizer: Tokenizer) -> pa.RecordBatch:
    ids = tokenizer.encode(texts)
    lengths = ids.value_lengths().cast(pa.int64())
    decoded = (
        text
        for batch in slice_by_size(lengths.to_numpy(), TOKEN_BATCH_SIZE)
        for text in tokenizer.decode(ids[batch])
    )
    id_digests = pa.array(
        [sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids],
        pa.string(),
    )
    text_digests = pa.array(
        [sha256(text.as_buffer()).hexdigest() for text in decoded], pa.string()
    )
    return pa.record_batch(
        {
            "ids": ids,
            "n_tokens": lengths,
            "ids_sha256": id_digests,
            "decoded_sha256": text_digests,
        }
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _pretokenize_latin(pieces: pa.StringArray) -> pa.StringArray:
    """Lowercase and pre-tokenize Latin text by character class, which is much faster than regex matching."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "\n")[
        0
    ].as_py()
    # Pad with spaces so the two-character lookahead after an apostrophe stays in bounds.
    text = joined.lower() + ("\n  " if len(pieces) else "  ")
    codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_classes = _CHAR_CLASSES[codepoints]
    is_start = (
        (np.diff(char_classes, prepend=-1) != 0)
        | (char_classes == _NUMBER)
        | (char_classes == _BREAK)
    )
    quotes = np.flatnonzero(is_start & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = quotes[
            np.all(
                [
                    codepoints[quotes + 1 + i] == ord(char)
                    for i, char in enumerate(suffix)
                ],
                axis=0,
            )
        ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    data = text.encode()
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(char_offsets[is_start], len(data)).astype(np.int32)
    spans = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return spans.filter(char_classes[is_start] != _SPACE)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point."""
    unused_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(unused_chars)
        for char in map(chr, range(256))
    ]
