"""Test benchmark contamination detection on injected copies and paraphrases, and against brute-force search."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.llm import decontamination, latent, queries
from tests.compare import assert_results_equal, rows
from tests.llm.corpus import (
    VOCABULARY,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_corpus_rows,
)


def perturb_text(rng, text, fraction):
    words = text.split()
    for index in rng.sample(range(len(words)), int(fraction * len(words))):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def pad_with_random_text(rng, text):
    return f"{generate_text(rng, rng.randrange(150))} {text} {generate_text(rng, rng.randrange(150))}"


def pad_with_rare_words(rng, text):
    return " ".join(
        [
            *rng.sample(VOCABULARY, rng.randrange(20, 60)),
            text,
            *rng.sample(VOCABULARY, rng.randrange(20, 60)),
        ]
    )


def search(spark, texts, items):
    benchmark_df = create_corpus_df(spark, list(enumerate(items)), "benchmark")
    return decontamination.find_contamination(
        create_corpus_df(spark, list(enumerate(texts))), benchmark_df
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row, row = row, [0]
        for j, word_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if word_a == word_b else max(prev_row[j + 1], row[-1])
            )
    assert decontamination.lcs_length(a, b) == row[-1]


def test_randomized_svd_approximates_exact_svd_on_topic_corpus(spark, rng):
    topics = [rng.sample(VOCABULARY, 6) for _ in range(8)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=latent.STRIDE)) for _ in range(400)
    ]
    space = latent.fit_latent_space(
        create_corpus_df(spark, list(enumerate(texts))), rank=400
    )
    identity = latent.LatentSpace(
        space.weights,
        np.eye(latent.NUM_FEATURES, dtype=np.float32),
        space.singular_values,
    )
    matrix = identity.embed(latent.extract_terms(pa.array(texts))).vectors
    np.testing.assert_allclose(matrix @ space.basis @ space.basis.T, matrix, atol=0.02)
    np.testing.assert_allclose(
        space.singular_values[:8], np.linalg.svd(matrix, compute_uv=False)[:8], rtol=0.1
    )


def test_detects_copies_and_paraphrases_without_false_positives(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 8_000)
    items = [generate_text(rng, rng.randint(10, 90)) for _ in range(50)]
    injected_texts = [*items, *[item.upper().replace(" ", ", ") for item in items]]
    injected_texts += [perturb_text(rng, item, 0.2) for item in items * 2]
    texts = [
        *[pad_with_random_text(rng, text) for text in injected_texts],
        *[generate_text(rng, 400) for _ in range(300)],
    ]
    texts += [
        pad_with_random_text(rng, " ".join(reversed(item.split()))) for item in items
    ]
    matches_df = search(spark, texts, items)
    lcs_shares = {
        (doc_id, item_id): lcs_share
        for doc_id, item_id, lcs_share, *_ in rows(matches_df)
    }
    assert set(lcs_shares) <= {(doc_id, doc_id % 50) for doc_id in range(200)}
    assert all(lcs_shares.get((doc_id, doc_id % 50)) == 1 for doc_id in range(100))
    assert len(lcs_shares) >= 195


def test_detects_items_despite_duplicate_documents_and_repeated_words(spark, rng):
    items = [generate_text(rng, 15) for _ in range(20)]
    padded_items = [
        " ".join([*[VOCABULARY[-n]] * (20 + n), item, *[VOCABULARY[-n]] * 30])
        for n, item in enumerate(items)
    ]
    texts = [
        *padded_items,
        *[pad_with_random_text(rng, items[0])] * 200,
        *[generate_text(rng, 200) for _ in range(400)],
    ]
    matches_df = search(spark, texts, items)
    assert rows(matches_df.select("doc_id", "item_id")) == [
        (doc_id, doc_id if doc_id < 20 else 0) for doc_id in range(220)
    ]


def test_text_within_one_stride_is_embedded_once():
    space = latent.LatentSpace(
        np.ones(1 << latent.TERM_BITS, np.float32),
        np.eye(latent.NUM_FEATURES),
        np.ones(1),
    )
    assert space.embed(
        latent.extract_terms(pa.array(["word", "word " * (latent.STRIDE + 1)]))
    ).norms.tolist() == [1, 2]


def test_detects_every_occurrence_of_frequent_short_item(spark, rng):
    item = generate_text(rng, 15)
    texts = [
        pad_with_rare_words(rng, "" if doc_id % 3 else item) for doc_id in range(900)
    ]
    matches_df = search(spark, texts, [item])
    assert rows(matches_df.select("doc_id", "lcs_share")) == [
        (doc_id, 1.0) for doc_id in range(0, 900, 3)
    ]
    docs_df = create_corpus_df(spark, list(enumerate(texts)))
    benchmark_df = create_corpus_df(spark, [(0, item)], "benchmark")
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert rows(clean_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(900) if doc_id % 3
    ]


def test_detects_paraphrases_of_frequent_item_despite_low_term_weights(spark, rng):
    item = generate_text(rng, 15)
    texts = [
        pad_with_rare_words(rng, "" if doc_id % 3 else perturb_text(rng, item, 0.2))
        for doc_id in range(900)
    ]
    matched_ids = {doc_id for doc_id, *_ in rows(search(spark, texts, [item]))}
    assert matched_ids <= set(range(0, 900, 3))
    assert len(matched_ids) >= 285


def test_detects_exact_copies_regardless_of_cosine_threshold(spark, rng):
    prefix = generate_text(rng, 10)
    items = [
        *[" ".join(rng.sample(VOCABULARY, n)) for n in (3, 7, 8, 16, 17, 90)],
        prefix,
        f"{prefix} zorblat",
    ]
    copies = [
        f"{generate_text(rng, offset)} {item} Queen Vrell"
        for item in items
        for offset in range(2 * latent.STRIDE)
    ]
    docs_df = create_corpus_df(
        spark, list(enumerate([*copies, None, "", generate_text(rng, 100)]))
    )
    benchmark_df = create_corpus_df(
        spark, list(enumerate(items)), "benchmark"
    ).withColumn("gold", F.lit("Queen Vrell"))
    criteria = decontamination.MatchCriteria(min_cosine=np.inf)
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, criteria, answer_column="gold"
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(copies)
        for item_id, item in enumerate(items)
        if item in text
    ]
    assert (
        rows(matches_df.filter("lcs_share = 1").select("doc_id", "item_id")) == expected
    )


def test_partial_question_requires_answer_or_contiguous_excerpt(spark, rng):
    question = rng.sample(VOCABULARY, 30)
    prefix = " ".join(question[:18])
    gapped_prefix = " ".join([*question[:9], "zorblat", *question[9:18]])
    docs = [
        (1, f"{prefix} is Blue Whale."),
        (2, f"{prefix} is a grey whale."),
        (3, "blue whale"),
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *docs,
            (4, f"{gapped_prefix} is Blue Whale."),
            (5, f"{gapped_prefix} is a grey whale."),
        ],
    )
    benchmark_df = create_corpus_df(
        spark, [(9, " ".join(question))], "benchmark"
    ).withColumn("gold", F.lit("blue whale"))
    matches_df = decontamination.find_contamination(
        docs_df, benchmark_df, answer_column="gold"
    )
    assert rows(matches_df.drop("cosine")) == [
        (1, 9, 0.6, True),
        (2, 9, 0.6, False),
        (4, 9, 0.6, True),
    ]


def test_short_question_requires_full_match_and_answer(spark, rng):
    question = "Which zorblat rules northern Quexia?"
    injected_texts = [
        f"{question} Queen Vrell.",
        f"{question} Nobody knows.",
        "Which zorblat rules Quexia? Queen Vrell.",
    ]
    texts = [
        *[pad_with_random_text(rng, text) for text in injected_texts],
        *[generate_text(rng, 200) for _ in range(200)],
    ]
    benchmark_df = create_corpus_df(spark, [(9, question)], "benchmark").withColumn(
        "gold", F.lit("Queen Vrell")
    )
    matches_df = decontamination.find_contamination(
        create_corpus_df(spark, list(enumerate(texts))),
        benchmark_df,
        answer_column="gold",
    )
    assert rows(matches_df.drop("cosine")) == [(0, 9, 1.0, True)]


def test_detects_excerpts_of_long_item_but_not_short_phrases(spark, rng):
    words = generate_text(rng, 600).split()
    excerpts = [
        words[start : start + length]
        for length in (25, 12)
        for start in range(0, 570, 30)
    ]
    texts = [
        *[pad_with_random_text(rng, " ".join(excerpt)) for excerpt in excerpts],
        *[generate_text(rng, 300) for _ in range(300)],
    ]
    # Random padding can extend a 12-word phrase into a matching 13-gram by chance, which counts as an excerpt.
    ngrams = [
        " ".join(["", *words[start : start + 13], ""])
        for start in range(len(words) - 12)
    ]
    extended_ids = [
        doc_id
        for doc_id in range(19, 38)
        if any(ngram in f" {texts[doc_id]} " for ngram in ngrams)
    ]
    assert len(extended_ids) == 2
    matches_df = search(spark, texts, [" ".join(words)])
    assert rows(matches_df.select("doc_id")) == [
        (doc_id,) for doc_id in [*range(19), *extended_ids]
    ]


def test_truncated_copy_requires_at_least_13_words(spark, rng):
    items = [rng.sample(VOCABULARY, n) for n in (15, 19, 26, 35, 38, 47, 59)]
    truncated_items = [
        (item_id, item[:-1][start:end])
        for item_id, item in enumerate(items)
        for start, end in ((0, 13), (1, 14), (0, 24))
    ]
    excerpts = [
        *[words for _, words in truncated_items],
        *[item[:12] for item in items[1:]],
    ]
    texts = [pad_with_random_text(rng, " ".join(words)) for words in excerpts]
    matches_df = search(spark, texts, [" ".join(item) for item in items])
    assert rows(matches_df.select("doc_id", "item_id")) == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(truncated_items)
    ]


def test_rows_with_null_or_duplicate_ids_are_flagged_independently(
    spark, rng, shuffled_joins
):
    item = generate_text(rng, 30)
    clean_docs = edge_case_documents()
    contaminated_docs = [
        (None, item),
        (7, f"{generate_text(rng, 50_000)} {item}"),
        (8, item),
        (8, item),
    ]
    docs_df = create_corpus_df(spark, [*clean_docs, *contaminated_docs], clashing=True)
    benchmark_df = create_corpus_df(
        spark,
        [(None, item), (None, item), (2, None), (3, ""), (4, "One")],
        "benchmark",
        clashing=True,
    )
    space = latent.fit_latent_space(docs_df)
    flags = rows(decontamination.flag_contamination(docs_df, benchmark_df, space=space))
    assert [row for row in flags if row[1]] == [
        (doc_id, True, 1, 1.0) for doc_id in (None, 7, 8, 8)
    ]
    assert len(flags) == len(clean_docs) + 4
    assert_results_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df, space=space),
        create_corpus_df(spark, clean_docs, clashing=True),
    )


def test_sample_flags_match_brute_force_search(spark, data_root):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    data_dir = str(data_root / "sf0.01")
    items = [
        normalize_text(text) for _, text in read_corpus_rows(data_dir, "benchmark")
    ]
    expected = sorted(
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in read_corpus_rows(data_dir, "documents")
    )
    assert (
        rows(
            queries.benchmark_contamination(spark, data_dir).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
