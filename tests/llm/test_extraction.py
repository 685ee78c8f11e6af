"""Tests for main-text extraction, using gradient checks and held-out pages. The pages defined here are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.extraction import (
    labels_from_markup,
    extract_main_text,
    fit_block_labeller,
)
from tallyloom.llm.jobs import page_main_texts
from tallyloom.llm.lstm import BidirectionalLSTM
from tallyloom.llm.page_blocks import extract_leaf_blocks
from tallyloom.sources.tables import read_table
from tests.llm.support import generate_text
from tests.support import assert_rows_equal, get_input_data_dir, write_table

# In these layouts, [n] is a placeholder for n words of article text and {n} for n words of boilerplate.
SEMANTIC_LAYOUT = """<header><h1>{2}</h1><nav><a href=/>{1}</a> <a href=/>{1}</a></nav></header>
<div id=cookieNotice><p>{25}</div>
<main><article><header><h1>[7]</h1></header><p>[60]<p>[2]<div class="ad-slot">{12}</div>
<h2>[3]</h2><ul><li>[9]<li>[4]</ul>
<form><p>{10}</p><button>{1}</button></form><blockquote>[20]</blockquote>
<section class=comments><article><p>{70}</article>
</section></article></main><aside><p>{50}</aside><footer><p>{20}</footer>"""
NAMED_CLASS_LAYOUT = """<div class="navbar"><ul><li><a href=/>{1}</a><li><a href=/>{2}</a></ul></div><div class="row has-sidebar">
<div class="post-body"><h1>[6]</h1><p>[80]</p><p>[5]</p><p>[40]</p></div>
<div id="comments"><div><b>{1}</b><p>{45}</p></div>
</div><div class="sidebar"><h3>{2}</h3><p>{30}</p></div></div><div class="site-footer">{15}</div>"""
OPAQUE_CLASS_LAYOUT = """<div class=a1><a href=/>{1}</a> | <a href=/>{1}</a> | <a href=/>{2}</a></div>
<div class=b7><div class=c2>
<h1>[8]</h1><p>[70]</p><p>[25]</p><h2>[4]</h2><p>[90]</p><p>[12]</p></div><div class=d4><h3>{1}</h3><div><div>{2}</div>
<p>{30}</p></div><div><div>{2}</div><p>{50}</p></div></div></div>
<div class=e5><h4>{2}</h4><ul><li><a href=/>{6}</a></li>
<li><a href=/>{5}</a></li></ul></div><div class=f6>&copy; {10}</div>"""

SIDEBAR_WRAPPER_LAYOUT = """<nav><a href=/>{1}</a></nav><div class="layout sidebar-right"><div class=post><h1>[6]</h1><p>[50]<p>[30]
</div><div class=sidebar><p>{30}</p></div></div><footer>{9}</footer>"""
NAMED_ANCHOR_LAYOUT = """<div id=topnav><a href=/>{1}</a> <a href=/>{1}</a></div><div id=maincontent><a name=top><h1>[6]</h1>
<p>[50]<p>[40]<div id=commentlist><p>{30}<p>{60}</div></div><div>&copy; {8}</div>"""
TABLE_LAYOUT = """<table><tr><td><a href=/>{1}</a><br><a href=/>{1}</a><td><b>[6]</b><br>[50]<br><br>[70]
<tr><td>&copy; {8}</table>"""
AUTHOR_BIO_LAYOUT = """<header><a href=/>{1}</a></header><main><h1>[7]</h1><p>[60]</p><p>[45]</p><div><h3>{2}</h3>
<div><b>{1}</b><p>{30}</p></div><div><b>{2}</b><p>{50}</p></div></div></main><footer>{9}</footer>"""

ARTICLE_LAYOUT = "<nav><a href=/>{1}</a></nav><article><h1>[6]</h1><p>[50]</p>%s<p>[50]</p></article><footer>{9}</footer>"
ARTICLE_PARTS = [
    '<section id="related-work"><h2>[2]</h2><p>[80]</p><p>[70]</p></section>',
    '<section id="binary-search"><h2>[2]</h2><p>[80]</p></section>',
    '<h2 id="social-impact">[2]</h2>',
    '<table><tr class="header"><th>[1]</th><th>[2]</th></tr><tr><td>[2]</td><td>[1]</td></tr></table>',
    '<p>[30] <span class="ad">{8}</span> [20]</p>',
    "<p>[30] <span hidden>{8}</span> [20]</p>",
    '<div id="related-posts"><p>{30}</p></div>',
    '<div id="acme-related"><ul><li><a href=/>{6}</a><li><a href=/>{5}</a><li><a href=/>{7}</a></ul></div>',
]


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(
        read_table(spark, get_input_data_dir("sf0.01"), "pages").where(
            "page_id % 2 = 0"
        )
    )


def test_blocks_contain_only_decoded_text():
    page = """<!DOCTYPE html><title>No</title><style>p{}</style><script>var t="</p>no";</script><!-- no --><![no]>
    <p>One&nbsp; &amp;\n t<b>w</b>o<br>three</i><P>&#x1F600; a < b &amp</div>
    <noscript><p>no</noscript><td>end<a href="""
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "One & two three",
        "😀 a < b &",
        "end",
    ]


def test_labels_from_markup_leaves_ambiguous_blocks_unlabelled():
    page = "<p>a<main><p>b<article><header><h1>c</h1>d</header>e<div class=share-bar>f</div></article></main>"
    assert np.array_equal(
        labels_from_markup(extract_leaf_blocks(page)),
        [0, np.nan, 1, 0, 1, 0],
        equal_nan=True,
    )
    assert np.isnan(labels_from_markup(extract_leaf_blocks("<nav>a</nav><p>b"))).all()
    form_wrapped_page = (
        "<form id=page><nav>a</nav><div class=story>b<form>c</form></div>d</form>"
    )
    assert labels_from_markup(extract_leaf_blocks(form_wrapped_page)).tolist() == [
        0,
        1,
        0,
        0,
    ]


def test_boilerplate_class_on_article_wrapper_is_ignored():
    page = "<div class='post comments-open'><h1>Title</h1><p>The story<div class=comments>A longer reply</div></div>x"
    assert labels_from_markup(extract_leaf_blocks(page)).tolist() == [1, 1, 0, 0]
    site_header_page = "<div class=header><h1>Name of the site</h1>And its long motto</div><article>Brief</article>"
    assert labels_from_markup(extract_leaf_blocks(site_header_page)).tolist() == [
        0,
        0,
        1,
    ]


def test_list_items_and_table_cells_close_implicitly():
    page = """<article><ul><li class=ad>a<ul><li>b</ul><li>c</ul>
    <table><tr><td class=menu>d<td>e<tr class=ad><td>f<tr><th>g"""
    assert labels_from_markup(extract_leaf_blocks(page)).tolist() == [
        0,
        0,
        1,
        0,
        1,
        0,
        1,
    ]


def test_anchor_without_href_is_not_counted_as_link():
    assert [
        block.link_share
        for block in extract_leaf_blocks("<a name=top><p>a<p><a href=/>b</a>")
    ] == [0, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    model = BidirectionalLSTM(4, 3, rng, np.float64)
    features = rng.normal(0, 3, (9, 4))
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1, 0])

    def compute_loss():
        probs = model.probabilities(model.embed(features), lengths)
        return -np.nansum(
            labels * np.log(probs) + (1 - labels) * np.log(1 - probs)
        ) / len(labels)

    for name, gradient in model.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            model.weights[name][index] -= 1e-7


def test_probabilities_match_sequential_forward_pass():
    rng = np.random.default_rng(2)
    model = BidirectionalLSTM(4, 3, rng, np.float64)
    pages = [rng.normal(size=(n, 3)) for n in (2, 6, 1)]
    gate_weights, gate_biases, output_weights = (
        model.weights[name] for name in ("gates", "gate_bias", "output")
    )

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def compute_final_state(direction, blocks):
        hidden = cell = np.zeros(3)
        for block in blocks:
            input_gate, forget_gate, output_gate, candidate = np.split(
                np.append(block, hidden) @ gate_weights[direction]
                + gate_biases[direction, 0],
                4,
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
        return hidden

    block_positions = [(page, i) for page in pages for i in range(len(page))]
    states = [
        [
            compute_final_state(0, page[: i + 1]),
            compute_final_state(1, page[i:][::-1]),
            page[i],
        ]
        for page, i in block_positions
    ]
    expected = sigmoid((np.array(states) * output_weights).sum(axis=(1, 2)))
    assert model.probabilities(np.vstack(pages), np.array([2, 6, 1])) == pytest.approx(
        expected
    )


def test_block_prediction_uses_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(1)
    model = BidirectionalLSTM(4, 3, rng, np.float64)
    embeddings = rng.normal(size=(8, 3))
    lengths = np.array([5, 3])
    base_prob = model.probabilities(embeddings, lengths)[2]
    changed = [
        model.probabilities(embeddings + np.eye(8)[:, [row]], lengths)[2] != base_prob
        for row in range(8)
    ]
    assert changed == [True] * 5 + [False] * 3


def test_extracts_exact_article_text_from_held_out_pages(spark, labeller):
    pages_df = read_table(spark, get_input_data_dir("sf0.01"), "pages").where(
        "page_id % 2 = 1"
    )
    for page in extract_main_text(pages_df, labeller).collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


@pytest.mark.parametrize(
    "layout, least_share",
    [
        (SEMANTIC_LAYOUT, 1),
        (NAMED_CLASS_LAYOUT, 1),
        (OPAQUE_CLASS_LAYOUT, 0.9),
        (SIDEBAR_WRAPPER_LAYOUT, 1),
        (NAMED_ANCHOR_LAYOUT, 1),
        (TABLE_LAYOUT, 0.9),
        (AUTHOR_BIO_LAYOUT, 0.9),
    ],
    ids=["tags", "names", "bare", "wrapped", "anchored", "cells", "signed"],
)
def test_handwritten_layouts_meet_minimum_exact_match_rate(
    table, labeller, layout, least_share
):
    assert compute_exact_match_rate(table, labeller, layout) >= least_share


@pytest.mark.parametrize("part", ARTICLE_PARTS)
def test_keeps_content_with_misleading_attributes_and_drops_inline_boilerplate(
    table, labeller, part
):
    assert compute_exact_match_rate(table, labeller, ARTICLE_LAYOUT % part) == 1


def compute_exact_match_rate(table, labeller, layout):
    rng, rows = random.Random(0), []
    for _ in range(40):
        rendered = re.sub(
            r"(?<=[\[{])\d+",
            lambda match: generate_text(rng, int(match[0]), "bb")
            + "." * (int(match[0]) > 9),
            layout,
        )
        rows.append(
            (
                re.sub(r"[\[\]{}]", "", rendered),
                " ".join(re.findall(r"\[(.*?)]", rendered)),
            )
        )
    extracted_df = extract_main_text(
        table(rows, "html string, article string"), labeller
    )
    return extracted_df.where(F.col("text") == F.col("article")).count() / len(rows)


def test_handles_null_large_and_deeply_nested_pages(table, labeller):
    paragraph = generate_text(random.Random(1), 30) + "."
    large_page = f"<nav><a href=/>Home</a></nav><article>{f'<p>{paragraph}</p>' * 6000}</article><footer>End</footer>"
    expected = [(None, None, ""), (1, "", ""), (1, "", ""), (2, "<div>" * 20_000, "")]
    expected.append((3, large_page, " ".join([paragraph] * 6000)))
    pages_df = table(
        [(*row[:2], "clashes") for row in expected],
        "page_id bigint, html string, text string",
    )
    assert_rows_equal(extract_main_text(pages_df, labeller), expected)


def test_page_main_texts_job_handles_empty_input(spark, tmp_path):
    result_df = page_main_texts(
        spark,
        write_table(tmp_path, "pages", "page_id bigint, url string, html string", []),
    )
    assert (
        result_df.columns == ["page_id", "url", "text", "n_chars"]
        and result_df.isEmpty()
    )
