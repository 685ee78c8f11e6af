"""Tests for CSS selectors and the jobs that parse stored pages. The inline HTML is synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.markup import decode_entities
from tallyloom.functions.selectors import select_elements
from tallyloom.plans import articles, episodes
from tallyloom.sources.tables import StagedTable
from tests.support import assert_rows_equal, run_sql, write_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_HTML = """<DIV Class="ad wide" id=top>A<div class=adverts>B<br>C</div><!-- <div class=ad> -->D</div><script><p></script>
<ul lang='fr-CA'><li title="a>b">1&amp</li><li><i>2</li></b><li>\t3 </li></ul><p class=AD>open"""


def test_selectors_follow_css_semantics(spark, tmp_path):
    expected = {
        "div.ad": ["abcd"],
        "DIV": ["abcd", "bc"],
        "#top > * br": [""],
        ".AD": ["open"],
        "ul[lang|=fr] > li:first-child, i": ["1&", "2"],
        '[TITLE="a>b"] + li': ["2"],
        "li[title] ~ li": ["2", "3"],
        "li:nth-child(3)": ["3"],
        "[class^=ad][class$='ts'][class*=ver]": ["bc"],
        "ul > i": [],
    }
    data_dir = write_table(
        tmp_path, "pages", PAGES_SCHEMA, [(1, None, SAMPLE_HTML), (2, None, None)]
    )
    rows = [
        (1, i, *match)
        for i, texts in enumerate(expected.values(), 1)
        for match in enumerate(texts, 1)
    ]
    assert_rows_equal(
        articles.page_elements_select(spark, data_dir, list(expected)), rows
    )


def test_attribute_values_match_after_entity_decoding(table):
    page = "<a title='caf&eacute; &amp; &#x41;'>1</a><a title='café & &#65'>2</a><a title=amp>3</a><img title>4"
    expected = {
        "[title='café & A']": [0, 2],
        "[title*=amp]": [4],
        "[title='']": [6],
        "[title^='']": [],
        "p a": [],
    }
    (results,) = select_elements(
        table([(page,)], "html string"), "html", list(expected)
    ).first()
    assert [[match.first for match in matches] for matches in results] == list(
        expected.values()
    )
    assert results[2] == [(6, 7, "<img title>")]


@pytest.mark.parametrize("selector", ["", "a >", "> a", "a:hover", "a[", "a,,b"])
def test_malformed_selectors_are_rejected(table, selector):
    with pytest.raises(ValueError):
        select_elements(table([], "html string"), "html", [selector])


def test_default_selectors_match_regex_reference(spark, rough):
    patterns = [
        '<div class="ad">(.*?)</div>',
        '<html lang="fr">.*?<h1>(.*?)</h1>',
        '<a href="/d[^"]*">(.*?)</a>',
    ]
    expected = [
        (
            page_id,
            selector_no,
            match_no,
            re.sub(r"\s", " ", html.unescape(text)).strip().lower(),
        )
        for page_id, page in run_sql(
            rough, "SELECT page_id, html FROM pages WHERE html IS NOT NULL"
        )[1]
        for selector_no, pattern in enumerate(patterns, 1)
        for match_no, text in enumerate(re.findall(pattern, page, re.DOTALL), 1)
    ]
    assert_rows_equal(articles.page_elements_select(spark, rough), expected)


def test_entity_decoding_matches_html5(table):
    rng, fragments = random.Random(0), [
        "&amp;",
        "&lt;",
        "&nbsp;",
        "&#39;",
        "lt;",
        "amp;",
        "&",
        "&eacute;",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=3)) for _ in range(300)]
    decoded_df = table(zip([*texts, None]), "text string").select(
        "text", decode_entities(F.col("text"))
    )
    assert_rows_equal(
        decoded_df, [*zip(texts, map(html.unescape, texts)), (None, None)]
    )


def test_tags_are_extracted_from_all_nav_elements(spark, tmp_path):
    page = (
        "<nav><li>A<nav><li>B</nav><li>C</li></nav><ul><li>no</ul><nav><li>D<li>a</nav>"
    )
    tags_df = articles.page_tags(
        spark, write_table(tmp_path, "pages", PAGES_SCHEMA, [(1, None, page)])
    )
    assert_rows_equal(tags_df, [(1, tag, 1) for tag in "abcd"])


def test_episodes_require_code_and_detail_page_and_are_staged_once(spark, tmp_path):
    listing = """<a class="card new" href="../show/1"><i class="title">S9E9 &amp; É</i> S3E16</a>
    <p class=card><a href=/show/2>Special</a><i class=title>S1E1</i></p><p class=card><a href=/show/3>S1E2</a></p>"""
    details = """<ul class=menu><li>x</ul>
    <ul class='a facts'><li>B</li><li> b </li><li></li><li>&lt;</li></ul><ol class=facts>"""
    pages = [
        ("http://a.org/list/1", listing),
        ("http://a.org/show/1", details),
        ("http://a.org/show/2", details),
    ]
    for rows in (pages, []):
        write_table(tmp_path, "pages", "url string, html string", rows)
        catalog_df = episodes.stage_episodes(
            spark, f"{tmp_path}/pages.parquet", f"{tmp_path}/out"
        )
        assert_rows_equal(
            catalog_df, [("http://a.org/show/1", "S9E9 & É", 3, 16, ["<", "b"], [])]
        )
    assert_rows_equal(
        StagedTable(spark, f"{tmp_path}/out/indicators").read().drop("link"),
        [("tags", "<"), ("tags", "b")],
    )
