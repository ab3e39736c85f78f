"""Test URL rules against reference SQL, and their propagation to aliases on handwritten pages."""

import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from earshot.llm import queries, urls
from tests.compare import assert_results_equal, physical_plan, rows
from tests.llm.corpus import (
    run_duckdb_query,
    create_corpus_df,
    read_corpus_rows,
    write_corpus,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://A.Example.NET/en/x#y",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.com:80/de/",
    "http://É.example.com/de/?u=http://a.org/fr/",
    "http://" + "a." * 20_000 + "org/fr/\n",
]


def make_canonical_link_html(target):
    return f"<html><head><LINK href='{target}' rel=canonical></head>"


def test_url_parsing_and_rule_selection_match_reference_sql(spark, sample, tmp_path):
    pages = [
        *read_corpus_rows(sample, "pages"),
        *[(-n, url, None) for n, url in enumerate(EDGE_CASE_URLS, start=1)],
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    result = queries.url_verdicts(spark, data_dir)
    expected = run_duckdb_query(data_dir, "fitting_url_rules")
    assert_results_equal(result.select(expected.column_names), expected)
    rule_actions = {(host + path, action) for action, host, path in queries.URL_RULES}
    assert set(rows(result.select("rule", "verdict"))) == {
        *rule_actions,
        (None, "allow"),
    }
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result))


def test_blocks_propagate_transitively_unless_an_alias_is_allowed(
    spark, shuffled_joins
):
    link_html = make_canonical_link_html("http://bad.test/")
    pages = [
        (1, "http://a.test/1", make_canonical_link_html("/2")),
        (
            2,
            "https://a.test/2#top",
            '<meta content="0; URL=//b.test/x?p=1&amp;q=2" http-equiv="Refresh">',
        ),
        (3, "http://b.test/x?p=1&q=2", None),
        (4, "http://c.test/", f"<!-- {link_html} --><script>'{link_html}'</script>"),
        (5, "http://bad.test/both", make_canonical_link_html("http://good.test/")),
        (6, "http://d.test/", make_canonical_link_html("http://bad.test/both")),
        (7, "http://good.test/", ""),
        (8, None, make_canonical_link_html("http://bad.test/")),
        (9, "http://tie.test/", ""),
        (None, "http://a.test/1", ""),
        (None, "http://a.test/1", ""),
    ]
    rules = [("block", "BAD.test", "/"), ("allow", "good.test", None)]
    rules += [("block", "tie.test", "/"), ("allow", "tie.test", "/")]
    redirect = ("http://b.test/x?p=1&q=2", "http://www.bad.test/unfetched")
    redirects = spark.createDataFrame([redirect, (None, "x"), ("y", None)])
    verdicts = urls.apply_url_rules(
        create_corpus_df(spark, pages, "pages", clashing=True),
        urls.create_rule_table(spark, rules * 2),
        redirects,
    )
    assert rows(verdicts.select("page_id", "verdict", "reason")) == [
        *[(page_id, "block", "blocked alias") for page_id in (None, None, 1, 2, 3)],
        (4, "allow", "default"),
        (5, "block", "rule"),
        (6, "allow", "allowed alias"),
        (7, "allow", "rule"),
        (8, "allow", "default"),
        (9, "allow", "rule"),
    ]


def test_empty_rule_table_allows_all_urls(spark):
    verdicts = urls.apply_url_rules(
        create_corpus_df(spark, [(1, "http://a.net/", "")], "pages"),
        urls.create_rule_table(spark, []),
    )
    assert rows(verdicts.select("rule", "verdict")) == [(None, "allow")]


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.test/x/y/z.html?q=1", "http://a.test"]
    links = ["https://b.test/p", "//b.test/p", "/p?r=/..", "p", "./p/"]
    links += ["../p#f", "../../../p", "..", "?s=2", "p/./q/../r"]
    pairs = spark.createDataFrame(
        [(base, link) for base in bases for link in links], "base string, link string"
    )
    resolved = rows(pairs.select("*", urls.resolve_url(F.col("base"), F.col("link"))))
    assert resolved == [(base, link, urljoin(base, link)) for base, link, _ in resolved]
