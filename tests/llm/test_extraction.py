"""Test HTML block segmentation on handwritten markup and the block labeller on held-out pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import extraction, queries
from earshot.llm.html_blocks import extract_leaf_blocks
from earshot.llm.lstm import BiLSTM
from earshot.llm.page_layouts import generate_synthetic_pages
from tests.compare import ordered_rows, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    generate_text,
    read_corpus_rows,
)

# Synthetic page layouts. {0} to {3} are article content; {x} and {y} are boilerplate.
HTML_TEMPLATES = [
    """<header><h1>{y}</h1></header><nav><a href=/>{y}</a></nav><div class="cookie-notice">{x}</div><main><article>
    <h1>{0}</h1><p>{1}<div class="ad">{x}</div><p>{2}<p>{3}</article>
    <section id="comments"><h3>{y}</h3><p>{x}</p></section></main><aside><h3>{y}</h3><p>{x}</p></aside>
    <form><label>{y}</label><button>{y}</button></form><footer>{x}</footer>""",
    """<div id="siteHeader"><a href=/>{y}</a></div><div class="wrap"><div class="left-sidebar"><p>{x}</p></div>
    <div class="post"><h2>{0}</h2><div>{1}</div><div>{2}</div><blockquote>{3}</blockquote></div>
    <div class="comment"><b>{y}</b><p>{x}</p></div></div><div id="footer"><p>{x}</p></div>""",
    """<div class="k1"><a href=/>{y}</a> | <a href=/>{y}</a></div><div class="k2"><h1>{0}</h1><p>{1}</p><p>{2}</p>
    <p>{3}</p></div><div class="k3"><ul><li><a href=/>{y}</a><li><a href=/>{y}</a></ul></div>
    <div class="k4">&copy; All rights reserved.</div>""",
    """<table><tr><td class="menu"><a href=/>{y}</a><br><a href=/>{y}</a>
    <td class="content"><h1>{0}</h1><p>{1}<p>{2}<p>{3}<tr><td class="footer">{x}</table>""",
]


@pytest.fixture(scope="module")
def labeller():
    return extraction.get_default_labeller()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c&nbsp;&amp;lt;&#233;<P>d<br>e<br> <br/>f",
            ["ab c &lt;é", "d e", "f"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script ><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ('<p title="a>b" lang=it\'s>1 < 2 > 0</div> &#' + "9" * 5_000, ["1 < 2 > 0 �"]),
        (
            "<div hidden><p>a<p>b</div><p style='display: none'>c<p>d<template><p>e</template>",
            ["d"],
        ),
        (
            "<p>a <svg><path/><text>x</text></svg>b<span hidden>y<b>z</b></span> c<svg/> d",
            ["a b c d"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>e<!-- open", ["a", "b", "c", "d", "e"]),
        (
            "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a href='" * 20_000,
            ["deep"],
        ),
    ],
    ids=range(7),
)
def test_splits_html_into_visible_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page, {})] == blocks


def test_backpropagation_matches_finite_differences():
    np_rng = np.random.default_rng(0)
    network = BiLSTM(
        *(array.astype(np.float64) for array in BiLSTM.random(3, 2, seed=0))
    )
    features = 9 * np_rng.standard_normal((8, 3))
    offsets = np.array([0, 2, 2, 7, 8])
    labels = np_rng.integers(0, 2, 8)

    def compute_loss():
        logits = network.log_odds(features @ network.embedding, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(
        network, network.gradients(features, offsets, labels)
    ):
        for index in np.ndindex(parameter.shape):
            baseline_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_labeller_accuracy_on_held_out_layouts(labeller):
    pages = list(generate_synthetic_pages(400, seed=7))
    texts = labeller.main_texts(pa.array([page.html for page in pages])).to_pylist()
    assert sum(text == page.main_text for text, page in zip(texts, pages)) > 0.9 * len(
        pages
    )


@pytest.mark.parametrize(
    "layout", HTML_TEMPLATES, ids=["semantic", "named", "opaque", "table"]
)
def test_removes_boilerplate_from_handwritten_layouts(labeller, rng, layout):
    articles = [
        [
            generate_text(rng, 6),
            *[generate_text(rng, rng.randint(8, 120)) for _ in range(3)],
        ]
        for _ in range(50)
    ]
    pages = [
        layout.format(*article, x=generate_text(rng, 25), y=generate_text(rng, 2))
        for article in articles
    ]
    assert labeller.main_texts(pa.array(pages)).to_pylist() == list(
        map("\n".join, articles)
    )


def test_labeller_learns_site_specific_layout(spark, rng):
    pairs = [(generate_text(rng, 20), generate_text(rng, 20)) for _ in range(300)]
    pages = [
        (f"<article>{boilerplate}</article><footer>{main_text}</footer>", main_text)
        for main_text, boilerplate in pairs
    ]
    train_df = spark.createDataFrame(
        [*pages[9:], (None, "")], "html string, main_text string"
    )
    model = extraction.train_labeller(train_df)
    assert model.main_texts(pa.array([page for page, _ in pages[:9]])).to_pylist() == [
        text for _, text in pages[:9]
    ]


def test_extracts_edge_case_pages_without_truncation_and_preserves_columns(
    spark, labeller, rng
):
    paragraphs = [generate_text(rng, 40) for _ in range(5_000)]
    pages = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<nav><a href=/>Home</a></nav><p class="),
    ]
    pages.append(
        (
            3,
            "u",
            f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Imprint",
        )
    )
    result_df = extraction.extract_main_text(
        create_corpus_df(spark, pages, "pages", clashing=True), labeller
    )
    expected_texts = ["", "", "", "", "\n".join(paragraphs)]
    assert ordered_rows(result_df) == [
        (*page, *CONFLICTING_COLUMNS, text) for page, text in zip(pages, expected_texts)
    ]


def test_extracts_sample_articles_exactly(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url, markup in read_corpus_rows(data_dir, "pages"):
        paragraphs = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].split(
            "<p>"
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", p)).split())
                    for p in paragraphs
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_texts(spark, data_dir)) == sorted(expected)
