"""Test article, link and table extraction from HTML. Malformed pages are synthetic."""

from collections import Counter
from datetime import date
from html.parser import HTMLParser
from urllib.parse import urljoin

from tallyloom.functions.urls import resolve_url
from tallyloom.operators.text.pages import extract_links
from tallyloom.plans import articles, markets
from tests.support import assert_rows_equal, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"


class ReferencePageParser(HTMLParser):
    """Extract the expected text and links with the standard library HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.inside = set()
        self.texts = {}
        self.links = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside.add(tag)
        self.texts.setdefault(tag, "")
        if tag == "a":
            self.links.append(["nav" in self.inside, "", dict(attrs)["href"]])

    def handle_endtag(self, tag):
        self.inside.discard(tag)

    def handle_data(self, data):
        for tag in self.inside:
            self.texts[tag] += data
        if "a" in self.inside:
            self.links[-1][1] += data

    def text(self, tag):
        return (
            "".join(" " if char.isspace() else char for char in self.texts[tag])
            .strip()
            .lower()
        )


def parse_stored_pages(data_dir):
    _, rows = run_sql(
        data_dir, "FROM pages WHERE html IS NOT NULL ORDER BY page_id DESC"
    )
    return [(page_id, url, ReferencePageParser(html)) for page_id, url, html in rows]


def test_articles_match_reference_parser(spark, rough):
    articles_by_title = {
        page.text("title"): (page_id, url, *map(page.text, ("title", "h1", "article")))
        for page_id, url, page in parse_stored_pages(rough)
    }
    assert_rows_equal(
        articles.articles_stage(spark, rough),
        [row for title, row in articles_by_title.items() if title],
    )


def test_links_match_reference_parser(spark, rough):
    expected = [
        (
            page_id,
            link_no,
            in_menu,
            text.strip().lower(),
            href,
            url and urljoin(url, "/") + href.removeprefix("/"),
        )
        for page_id, url, page in parse_stored_pages(rough)
        for link_no, (in_menu, text, href) in enumerate(page.links, 1)
    ]
    assert_rows_equal(articles.page_links(spark, rough), expected)


def test_extracts_tags_from_menu_entries(spark, rough):
    tags = {
        (page_id, text.strip().lower())
        for page_id, _, page in parse_stored_pages(rough)
        for _, text, _ in page.links
    }
    page_counts = Counter(tag for _, tag in tags)
    assert_rows_equal(
        articles.page_tags(spark, rough),
        [(page_id, tag, page_counts[tag]) for page_id, tag in tags if tag],
    )


def test_extracts_articles_from_malformed_html(table):
    pages = [
        (
            3,
            "u3",
            "<!-- <title>no</title> --><TITLE lang='a>b'> A&amp;B\n</TITLE><article><h1>Top</H1>1 < 2<p>x&lt;i&gt;",
        ),
        (5, "u5", "<title>a&#38;b</title>"),
        (
            6,
            None,
            "<script>'<title>no</title>'</script><title>Only</title><h10>not a headline</h10>",
        ),
        (7, "u7", "<title> </title><h1>untitled</h1>"),
        (8, "u8", None),
    ]
    expected = [(3, "u3", "a&b", "top", "top1 < 2x<i>"), (6, None, "only", None, None)]
    assert_rows_equal(articles.extract_articles(table(pages, PAGES_SCHEMA)), expected)


def test_long_page_is_not_truncated(table):
    html = "<title>t</title><article>" + "<p class='x'>word " * 50_000 + "end</article>"
    assert (
        articles.extract_articles(table([(1, "u", html)], PAGES_SCHEMA)).first().content
        == "word " * 50_000 + "end"
    )


def test_extracts_links_from_malformed_html(table):
    html = (
        "<NAV><nav><a title='href=no' HREF=../a>One</a></nav>"
        "<a data-href='no' href='?x=1&copy=2&amp;y'> <b>Two</b> </NAV>"
        '<a name="anchor">none</a><abbr href="no">none</abbr><!-- <a href="no"> --><a href="">Three<a href="mailto:x">4'
    )
    pages_df = table(
        [(1, "http://h/d/e?q#f", html), (2, None, "<a href=/x>")], PAGES_SCHEMA
    )
    assert_rows_equal(
        extract_links(pages_df, ["page_id"], "url", "html"),
        [
            (1, 1, True, "one", "../a", "http://h/a"),
            (1, 2, True, "two", "?x=1&copy=2&y", "http://h/d/e?x=1&copy=2&y"),
            (1, 3, False, "three", "", "http://h/d/e?q"),
            (1, 4, False, "4", "mailto:x", "mailto:x"),
            (2, 1, False, "", "/x", None),
        ],
    )


def test_resolve_url_matches_urljoin_on_rfc_3986_examples(table):
    hrefs = "g:h g ./g g/ /g //g ?y g?y #s g?y#s ;x . ./ .. ../g ../.. ../../../g /./g /../g g. ..g g/./h g/../h g?y/../x"
    cases = [
        (base_url, href)
        for base_url in ("http://a/b/c/d;p?q", "http://a")
        for href in hrefs.split()
    ]
    resolved_df = table(cases, "page string, href string").select(
        "*", resolve_url("page", "href")
    )
    assert_rows_equal(
        resolved_df,
        [(base_url, href, urljoin(base_url, href)) for base_url, href in cases],
    )


def test_html_tables_are_selected_by_position(table):
    html = (
        "<table><tr><td>menu</td></tr></table><!-- <table></table> -->"
        "<TABLE><thead><tr><th>Date<th>Rate</thead><tr><td> <b>2020-03-02</b>&nbsp;<td>1.5<tr><td>soon<td>2</TABLE>"
        "<table><tr><th>Date</th></tr><tr><td>2021-01-04</td><td>-0.25</td></tr></table><table><tr><td>x</table>"
    )
    assert_rows_equal(
        markets.extract_rate_moves(
            table([("f", html), ("g", None)], "file_name string, html string")
        ),
        [
            ("f", "rise", 1, date(2020, 3, 2), 1.5),
            ("f", "rise", 2, None, 2.0),
            ("f", "cut", 1, date(2021, 1, 4), -0.25),
        ],
    )
