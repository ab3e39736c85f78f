"""Test license detection against an all-pairs comparison, reference SQL and handwritten notices."""

import re
from fractions import Fraction

import pytest

from earshot.llm import licenses, queries
from earshot.llm.license_templates import LicenseTemplate
from tests.compare import assert_results_equal, physical_plan, rows
from tests.llm.corpus import run_duckdb_query, create_corpus_df, edge_case_documents


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_pairs(spark, rng, threshold):
    def generate_words(max_words):
        return rng.choices(
            [f"w{n}" for n in range(25)],
            weights=range(25, 0, -1),
            k=rng.randint(1, max_words),
        )

    words_by_template = [generate_words(12) for _ in range(15)]
    blocks_by_doc = [
        [generate_words(30) for _ in range(rng.randint(1, 4))] for _ in range(60)
    ]
    expected = sorted(
        (doc_id, block_index, template_id, len(set(block_words) & set(template_words)))
        for doc_id, blocks in enumerate(blocks_by_doc)
        for block_index, block_words in enumerate(blocks)
        for template_id, template_words in enumerate(words_by_template)
        if Fraction(
            len(set(block_words) & set(template_words)), len(set(template_words))
        )
        >= Fraction(str(threshold))
    )
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, ".\n".join(map(" ".join, blocks)))
            for doc_id, blocks in enumerate(blocks_by_doc)
        ],
    )
    templates = [
        *[
            LicenseTemplate("any", " ".join(words).upper())
            for words in words_by_template
        ],
        LicenseTemplate("wordless", "..."),
    ]
    matches_df = licenses.match_templates(docs_df, templates, threshold)
    assert expected
    assert rows(matches_df.select("doc_id", "block", "template", "overlap")) == expected


def test_detects_licenses_by_name_and_template(spark):
    texts = [
        "An MIT-license; the mit\nLICENSE. Permit license. Apache License",
        "Redistribution and use in source and binary forms, with or without\nchange, are permitted provided that\n"
        "the following conditions are met.\nAll rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "This is under the GNU Lesser General Public License.",
        "All were there.\nTheir rights were known.\nSeats were reserved.",
    ]
    assert rows(
        licenses.scan_licenses(create_corpus_df(spark, list(enumerate(texts))))
    ) == [
        (0, 10, 3, 1, 8, "apache,mit", "apache,mit", 1.0),
        (1, 24, 0, None, None, "", "all-rights-reserved,bsd", 1.0),
        (2, 7, 0, None, None, "", "cc-by-nc", 1.0),
        (3, 9, 1, 6, 6, "gpl", "gpl,lgpl", 1.0),
        (4, 10, 0, None, None, "", "", 0.0),
    ]


def test_scan_returns_one_result_per_edge_case_row(spark, shuffled_joins):
    docs = [
        *edge_case_documents(),
        (None, "All rights reserved"),
        (7, "All rights reserved"),
    ]
    result = rows(licenses.scan_licenses(create_corpus_df(spark, docs, clashing=True)))
    assert len(result) == len(docs)
    assert [row[0] for row in result if row[6]] == [None, 7]
    assert (0, 0, 0, None, None, "", "", 0.0) in result


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(0x180)), " ", "퟿", "", "￿", "\U00010000", "\U0010ffff"]
    result_df = licenses.scan_licenses(
        create_corpus_df(spark, [(ord(char), f"a{char}b") for char in chars])
    )
    expected = [
        (ord(char), 2 if char.isascii() and not char.isalnum() else 1) for char in chars
    ]
    assert rows(result_df.select("doc_id", "n_words")) == expected
    assert "[^" not in licenses.WORD_PATTERN


def test_scan_tokenizes_once_without_shuffling_blocks(spark, monkeypatch):
    plans, original_staged = [], licenses.staged
    monkeypatch.setattr(
        licenses,
        "staged",
        lambda df: plans.append(physical_plan(df)) or original_staged(df),
    )
    result_df = licenses.scan_licenses(
        create_corpus_df(
            spark, [(1, "\n\nThe MIT.\nLicense.\r\n \n\nAll rights reserved")]
        )
    )
    assert rows(result_df) == [(1, 6, 1, 1, 1, "mit", "all-rights-reserved,mit", 1.0)]
    (staged_plan,) = plans
    assert "Exchange" not in staged_plan
    assert "regexp_extract_all" not in physical_plan(result_df)


def test_duplicate_rows_match_once_and_block_index_counts_empty_blocks(spark):
    notice = "\n\n...\nNothing.\nAll rights, all reserved"
    docs_df = create_corpus_df(
        spark, [(None, notice), (1, notice), (1, notice + "!"), (2, None), (3, "")] * 2
    )
    matches_df = licenses.match_templates(docs_df).select("doc_id", "block", "overlap")
    assert rows(matches_df) == [(None, 3, 3), (1, 3, 3), (1, 3, 3)]


def test_named_licenses_match_reference_sql(spark, sample):
    result_df = queries.license_scan(spark, sample)
    expected = run_duckdb_query(sample, "named_licenses")
    assert_results_equal(result_df.select(expected.column_names), expected)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))
