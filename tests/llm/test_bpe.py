"""Test the automaton against a reference BPE implementation and the tokenizer against Hugging Face `tokenizers`."""

import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.llm import bpe, queries
from earshot.llm.arrays import lengths_to_offsets
from earshot.llm.automaton import Merge, TokenAutomaton
from tests.compare import ordered_rows, physical_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    edge_case_documents,
    read_corpus_rows,
    token_digests,
)

EDGE_CASE_CHARS = [*"'sStTrevmld aA1²!\n\t\x1c\x85\xa0\u2003Σİßé\u0301\u212b’日😀"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    )


def reference_bpe(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if token == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return list(word)


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 18:
        pairs.setdefault(
            tuple(
                rng.choices(range(2 + len(pairs)), range(2 + len(pairs), 0, -1), k=2)
            ),
            2 + len(pairs),
        )
    merges = [Merge(*pair, merged) for pair, merged in pairs.items()]
    words = [word for length in range(10) for word in product((0, 1), repeat=length)]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = TokenAutomaton.compile(2, merges).encode(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_bpe(word, merges) for word in words
    ]


def test_rejects_unknown_merge_tokens_and_unsupported_vocabularies():
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton.compile(2, [Merge(0, 3, 2)])
    with pytest.raises(ValueError, match="word ends"):
        bpe.Tokenizer.load(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join), max_size=6
    )
)
def test_encode_and_decode_match_huggingface_on_edge_cases(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    decoded = [
        library.decode(row, skip_special_tokens=False) for row in ids.to_pylist()
    ]
    assert tokenizer.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("follower", ["b", "\u0323"], ids=["letter", "combining mark"])
def test_encode_matches_huggingface_across_unicode_code_points(
    tokenizer, library, follower
):
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x2E000, 0x34000, 7),
        *range(0xE0000, 0xE0200),
    ]
    fragments = [f"a{chr(code_point)}{follower}" for code_point in code_points]
    texts = [
        " ".join(fragments[start : start + 64])
        for start in range(0, len(fragments), 64)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    mismatches = [
        text
        for text, actual_ids, expected_ids in zip(texts, encoded, expected)
        if actual_ids != expected_ids
    ]
    assert [hex(ord(text[1])) for text in mismatches] == []


def test_encode_and_decode_handle_edge_cases_and_preserve_columns(
    spark, tokenizer, library
):
    docs = edge_case_documents()
    result = ordered_rows(
        bpe.decode(
            bpe.encode(create_corpus_df(spark, docs, clashing=True), tokenizer),
            tokenizer,
        )
    )
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in docs]
    assert result == [
        (*doc, *CONFLICTING_COLUMNS, row, library.decode(row))
        for doc, row in zip(docs, ids)
    ]


def test_round_trip_adds_ids_and_digests_in_one_encoding_pass(
    spark, tokenizer, library
):
    docs = edge_case_documents()
    result_df = bpe.with_round_trip(
        create_corpus_df(spark, docs, clashing=True).withColumn("ids", F.lit("old")),
        tokenizer,
    )
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in docs]
    assert ordered_rows(result_df) == [
        (*doc, *CONFLICTING_COLUMNS, row, *token_digests(row, library.decode(row)))
        for doc, row in zip(docs, ids)
    ]
    assert physical_plan(result_df).count("bpe_round_trip(") == 1


def test_decode_skips_null_and_unknown_ids(tokenizer):
    ids = pa.array([[0], None, [None, 320, -4, 10**6, 321], []], pa.list_(pa.int32()))
    assert tokenizer.decode(ids[1:]).to_pylist() == ["", "a</w> b</w>", ""]


def test_sample_digests_match_huggingface(spark, sample, library):
    expected = []
    for doc_id, text in read_corpus_rows(sample, "documents"):
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, *token_digests(ids, decoded)))
    assert rows(queries.token_round_trip(spark, sample)) == sorted(expected)
