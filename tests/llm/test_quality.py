"""Test text statistics against reference SQL and learned quality rules against the ground-truth rules."""

import re

import pytest
from pyspark.sql import functions as F

from earshot.llm import quality, queries
from earshot.llm.decision_list import Condition, DecisionList, learn_decision_list
from tests.compare import assert_results_equal, physical_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    run_duckdb_query,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    write_corpus,
)


def test_statistics_match_reference_sql_on_repetitive_and_edge_case_texts(
    spark, rng, tmp_path
):
    texts = [
        "".join(rng.choices(["a ", "b\n", "a\t", "é|#\x0b", "\n"], k=rng.randrange(70)))
        for _ in range(200)
    ]
    docs = list(
        enumerate([*texts, "a " * 20_000, *[text for _, text in edge_case_documents()]])
    )
    expected = run_duckdb_query(
        write_corpus(tmp_path, documents=docs), "text_statistics"
    )
    assert_results_equal(
        quality.assess_quality(create_corpus_df(spark, docs), DecisionList()).select(
            expected.column_names
        ),
        expected,
    )


def test_sample_quality_verdicts_need_no_python_udf_or_shuffle(spark, sample):
    result_df = queries.quality_verdicts(spark, sample)
    expected = run_duckdb_query(sample, "text_statistics")
    assert_results_equal(result_df.select(expected.column_names), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))


def test_sequential_covering_recovers_conjunctions_from_noisy_labels(spark):
    def generate_feature(name):
        return (F.pmod(F.xxhash64("id", F.lit(name)), F.lit(20)) - 5).alias(name)

    ground_truth = (F.col("a") > 11) | (F.col("b") > 7) & (F.col("c") <= 0)
    noise = F.pmod(F.xxhash64("id"), F.lit(40)) == 0
    train_df = (
        spark.range(3_000)
        .select("id", *map(generate_feature, "abcd"))
        .withColumn("label", ground_truth != noise)
    )
    model = learn_decision_list(train_df, list("abcd"), "label")
    assert sorted(
        sorted(condition.feature for condition in rule) for rule in model.rules
    ) == [["a"], ["b", "c"]]
    assert train_df.filter(model.first_match().isNotNull() != ground_truth).isEmpty()
    assert DecisionList.from_json(model.to_json()) == model


def test_returns_first_matching_rule_and_no_match_for_null(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 5.0),),
            (Condition("x", True, 1.0), Condition("x", False, 9.0)),
        )
    )
    result_df = spark.sql("SELECT * FROM VALUES (NULL), (1), (3), (7) AS t(x)").select(
        "x", rules.first_match()
    )
    assert rows(result_df) == [
        (None, None),
        (1, None),
        (3, "x > 1.0 AND x <= 9.0"),
        (7, "x > 5.0"),
    ]


def test_learned_rules_keep_only_clean_held_out_documents(spark, rng):
    # Simulate low-quality documents by corrupting clean text.
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs = [
        (n, transforms[n % 5](generate_text(rng, rng.randint(20, 200))))
        for n in range(300)
    ]
    labels = [
        *[(n, int(n % 5 < 3)) for n in range(150)],
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    rules = quality.learn_quality_rules(
        create_corpus_df(spark, docs, clashing=True),
        create_corpus_df(spark, labels, "labels"),
    )
    filtered_df = quality.filter_by_quality(create_corpus_df(spark, docs[150:]), rules)
    assert rows(filtered_df) == [doc for doc in docs[150:] if doc[0] % 5 < 3]


@pytest.mark.parametrize("labels", [[], [(5, 1), (7, 1)], [(5, 0), (7, 0)]])
def test_empty_or_single_class_labels_produce_no_rules(spark, labels):
    assert (
        quality.learn_quality_rules(
            create_corpus_df(spark, edge_case_documents()),
            create_corpus_df(spark, labels, "labels"),
        )
        == DecisionList()
    )


def test_filter_preserves_columns_and_computes_statistics_once(spark):
    docs = edge_case_documents()
    filtered_df = quality.filter_by_quality(
        create_corpus_df(spark, docs, clashing=True), DecisionList()
    )
    assert_results_equal(
        filtered_df,
        create_corpus_df(
            spark,
            [doc for doc in docs if len((doc[1] or "").split(" ")) >= 10],
            clashing=True,
        ),
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert physical_plan(filtered_df).count(quality.SYMBOL_PATTERN) == 1
