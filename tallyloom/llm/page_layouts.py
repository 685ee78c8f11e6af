"""Generates synthetic training pages for the block classifier: corpus text in random layouts with known main text.

Crawled markup only provides labels for pages that explicitly mark their regions. These layouts add examples of menus,
sidebars, notices and comments whose tags and class names carry no signal.
"""

import html
import random
import string
from collections.abc import Callable, Sequence
from functools import partial

from tallyloom.llm.page_blocks import BOILERPLATE_WORDS, Block, extract_leaf_blocks

# Maps each page component to its semantic tag and typical class names.
_MARKUP = {
    "main": ("main", ["main", "content", "main-content", "container"]),
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content", "main"],
    ),
    "header": ("header", ["header", "masthead", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "breadcrumbs", "share"]),
    "sidebar": ("aside", ["sidebar", "related", "widget"]),
    "footer": ("footer", ["footer", "site-footer"]),
    "notice": ("div", ["cookie-banner", "notice", "consent", "alert"]),
    "advert": ("div", ["ad", "advert", "promo", "sponsored"]),
    "comments": ("section", ["comments", "discussion", "replies"]),
    "comment": ("div", ["comment", "reply", "item"]),
}
# Typical boilerplate phrases, made up for these layouts.
_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 20%!"],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "About the author",
    ],
    "comments": ["Comments", "3 comments", "Leave a reply"],
    "form": ["Subscribe to our newsletter", "Search", "Email", "Sign in"],
    "footer": ["All rights reserved.", "Privacy policy | Terms of use | Contact"],
}
# Class names that look like boilerplate but belong to the wrapper around all columns.
_WRAPPER_NAMES = [
    "sidebar-right",
    "content-sidebar-wrap",
    "menu-closed",
    "sticky-header",
    "ads-enabled",
]
_STYLES = ("semantic", "named", "bare")
# A private-use character that marks main text until the page has been split into blocks.
_MAIN_TEXT_MARK = "\U000f0000"


class _RandomLayout:
    """Builds one random page, using the same markup style for most of its components."""

    def __init__(self, rng: random.Random, paragraphs: Sequence[list[str]]):
        self._dice = rng
        self._paragraphs = paragraphs
        self._style = rng.choices(_STYLES, [1, 1, 2])[0]
        self._paragraph_tag = "p" if rng.random() < 0.75 else "div"
        self._is_table = rng.random() < 0.2
        self._consistency = rng.choice([0.9, 0.6, 0.3])
        # Sparse pages have few components besides the article. Flat pages omit the wrapper around unnamed components.
        self._fullness, self._is_flat = rng.choice([1, 1, 0.4]), rng.random() < (
            0.6 if self._is_table else 0.1
        )

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._dice.random() < probability else ""

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._dice.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._dice.choice(self._paragraphs)
        count = round(min_words * (max_words / min_words) ** self._dice.random())
        return html.escape(
            " ".join(words[-count:] if self._dice.random() < 0.7 else words[:count])
        )

    def _phrase(self, kind: str, max_words: int) -> str:
        return self._maybe(
            0.5, lambda: self._dice.choice(_PHRASES[kind])
        ) or self._words(1, max_words)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _line(self, text: str, tags: str = "p div span") -> str:
        tag = self._dice.choice(tags.split())
        return f"<{tag}>{text}</{tag}> "

    def _suspect_id(self) -> str:
        """Return an ambiguous id attribute like "related-work", which could mark boilerplate or be a heading slug."""
        return f' id="{self._dice.choice(sorted(BOILERPLATE_WORDS))}-subject"'

    def _rule(self) -> str:
        return "<p></p>" if self._is_table else "<hr>"

    def _box(self, kind: str, inner_html: str, is_declared: bool = False) -> str:
        style = (
            self._style
            if self._dice.random() < self._consistency
            else self._dice.choice(_STYLES)
        )
        if is_declared and style == "bare":
            style = self._dice.choice(["semantic", "named"])
        if (
            style == "bare"
            and self._is_flat
            and kind in ("main", "article", "header", "menu", "footer")
        ):
            return f"{self._rule()}{inner_html}{self._rule()}"
        tag = _MARKUP[kind][0] if style == "semantic" else "div"
        class_name = self._dice.choice(_MARKUP[kind][1])
        if style == "bare" or tag not in ("div", "section"):
            class_name = self._maybe(
                0.6, lambda: "".join(self._dice.choices(string.ascii_lowercase, k=5))
            )
        if style == "bare":
            tag = self._dice.choices(
                ["div", "section", "td"], [5, 2, 20 * self._is_table]
            )[0]
        inner_html = self._maybe(0.15, lambda: f"<div>{inner_html}</div>") or inner_html
        return f'<{tag} class="{class_name}"{self._maybe(0.05, self._suspect_id)}>{inner_html}</{tag}>'

    def _links(self, max_words: int = 2) -> str:
        links = [self._link(max_words) for _ in range(self._dice.randint(2, 8))]
        if self._dice.random() < 0.6:
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self._dice.choice(["", "| "]).join(links)

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _header(self) -> str:
        site_name = self._line(
            self._maybe(0.5, self._link) or self._words(1, 4), "h1 h2 div div span"
        )
        tagline = self._maybe(0.4, lambda: self._line(self._words(3, 14)))
        return self._box("header", site_name + tagline + self._maybe(0.6, self._menu))

    def _notice(self, is_declared: bool = False) -> str:
        action = self._dice.choice(["<button>Accept</button>", self._link(), ""])
        return self._box(
            "notice", self._line(self._phrase("notice", 60)) + action, is_declared
        )

    def _advert(self) -> str:
        label = self._maybe(0.3, lambda: self._line(self._phrase("advert", 2)))
        ad_text = self._maybe(0.5, lambda: self._link(16)) or self._words(4, 24)
        return self._box("advert", label + self._line(ad_text, "span span p"))

    def _form(self) -> str:
        prompt = self._line(self._phrase("form", 30), "p label h3 div")
        return f"<form>{prompt}<input><button>{self._maybe(0.7, lambda: self._words(1, 2))}</button></form>"

    def _sidebar(self, is_declared: bool = False) -> str:
        def render_teaser() -> str:
            return self._line(
                self._line(self._link(8), "h4 div span")
                + self._line(self._words(8, 40)),
                "div article",
            )

        def render_panel() -> str:
            prose = self._several(
                1, 2, lambda: self._line(self._words(8, 90), "p p div span")
            )
            content = self._dice.choice(
                [
                    self._links(9),
                    self._several(1, 4, render_teaser),
                    prose,
                    self._links() + prose,
                ]
            )
            return (
                self._maybe(
                    0.65, lambda: self._line(self._phrase("sidebar", 3), "h2 h3 h4 div")
                )
                + content
            )

        return self._box("sidebar", self._several(1, 2, render_panel), is_declared)

    def _comments(self, is_declared: bool = False, is_signed: bool = False) -> str:
        author_tag = self._dice.choice(["div", "b", "span", "h4", "p", "dt"])
        text_tag = (
            "dd"
            if author_tag == "dt"
            else self._dice.choice(["p", "p", "p", "div", "blockquote"])
        )
        comment_tag = self._dice.choice([None, None, "li", "article"])
        has_author, author_is_link, has_reply = (
            self._dice.random() < probability for probability in (0.8, 0.3, 0.3)
        )
        has_author |= is_signed

        def render_comment() -> str:
            author = self._line(
                self._link() if author_is_link else self._words(1, 5), author_tag
            )
            inner_html = (
                author * has_author
                + self._line(self._words(5, 140), text_tag)
                + self._link(1) * has_reply
            )
            if author_tag == "dt":
                return inner_html
            return (
                self._line(inner_html, comment_tag)
                if comment_tag
                else self._box("comment", inner_html)
            )

        heading = self._maybe(
            0.7, lambda: self._line(self._phrase("comments", 3), "h2 h3 h4")
        )
        list_tags = (
            "dl" if author_tag == "dt" else "ul ol" if comment_tag == "li" else "span"
        )
        thread = self._line(self._several(1, 6, render_comment), list_tags)
        if not is_signed and self._dice.random() < 0.15:
            thread = self._several(
                1, 6, lambda: self._line(self._words(5, 140), text_tag)
            )
        return self._box(
            "comments", heading + thread + self._maybe(0.3, self._form), is_declared
        )

    def _footer(self, is_declared: bool = False) -> str:
        legal_text = self._maybe(0.6, lambda: "&copy; ") + self._phrase("footer", 40)
        line = self._line(legal_text, "p p div div span span span address center")
        return self._box(
            "footer",
            self._maybe(0.4, self._links) + line + self._maybe(0.2, self._links),
            is_declared,
        )

    def _main_text(self, min_words: int, max_words: int, tags: str) -> str:
        link = self._maybe(0.15 * (max_words > 50), self._link)
        attribute = self._dice.choice(["hidden", "class=ad"])
        inline_noise = self._maybe(
            0.03, lambda: f"<span {attribute}>{self._words(1, 20)}</span>"
        )
        return self._line(
            f"{_MAIN_TEXT_MARK}{self._words(min_words, max_words)} {link}{inline_noise}",
            tags,
        )

    def _unbroken_text(self) -> str:
        """Render a whole article as one block, which may sit directly inside its container or table cell."""
        return f"<p></p>{self._main_text(40, 900, 'div span span')}<p></p>"

    def _passage(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._main_text(1, 5, 'td td th'))}</tr>"

        def render_definition() -> str:
            return self._main_text(1, 4, "dt") + self._main_text(4, 40, "dd")

        renderer_weights = {
            lambda: self._main_text(15, 300, self._paragraph_tag): 24,
            lambda: self._main_text(1, 15, self._paragraph_tag): 5,
            lambda: "<hr>" + self._main_text(15, 300, self._paragraph_tag): 0.5,
            lambda: self._main_text(1, 10, "h2 h3 h4")
            + self._main_text(15, 200, self._paragraph_tag): 4,
            lambda: self._line(
                self._several(1, 5, lambda: self._main_text(2, 60, "li")), "ul ol"
            ): 2,
            lambda: self._line(
                self._main_text(5, 100, "p span"),
                "blockquote blockquote pre div figure",
            ): 3,
            lambda: f"<table>{self._several(1, 3, render_row)}</table>": 1,
            lambda: f"<dl>{self._several(1, 2, render_definition)}</dl>": 1,
            lambda: f"<figure>{self._main_text(3, 30, 'figcaption')}</figure>": 0.5,
        }
        return self._dice.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def _lookalike(self) -> str:
        """Render a hard negative: boilerplate that differs from an article only in its tag or class name."""
        passages = self._several(1, 5, self._passage).replace(_MAIN_TEXT_MARK, "")
        return self._box(
            self._dice.choice(["comments", "sidebar", "advert", "notice"]),
            passages,
            is_declared=True,
        )

    def _article(self) -> str:
        """Render an article. Embedded boilerplate prose gets explicit markup or a byline so it is distinguishable."""
        asides = [
            partial(render, is_declared=True)
            for render in (self._sidebar, self._notice)
        ]
        endings = [
            partial(render, is_declared=True)
            for render in (self._comments, self._footer)
        ]
        endings += [partial(self._comments, is_signed=True)] * 3
        has_sections = self._dice.random() < 0.3
        wrap_passages = self._dice.random() < 0.15

        def render_passage() -> str:
            return (
                self._line(self._passage(), "div") if wrap_passages else self._passage()
            )

        def render_section() -> str:
            subheading = self._maybe(
                0.7 * has_sections, lambda: self._main_text(1, 8, "h2 h2 h3")
            )
            passages = subheading + self._several(
                1, 3 if has_sections else 5, render_passage
            )
            render_boilerplate = self._dice.choice(
                [self._advert, self._advert, self._form, self._menu, *asides]
            )
            section_with_id = self._maybe(
                0.12, lambda: f"<section{self._suspect_id()}>{passages}</section>"
            )
            section_html = section_with_id or (
                self._line(passages, "section div") if has_sections else passages
            )
            return section_html + self._maybe(0.25, render_boilerplate)

        headline_tags = "h1 h1 h1 h2" if self._paragraph_tag == "p" else "h1 h2 div div"
        headline = self._maybe(0.9, lambda: self._main_text(2, 14, headline_tags))
        if headline.startswith("<h") and self._style == "semantic":
            headline = self._line(headline, "header span span")
        ending = self._maybe(0.4, self._dice.choice(endings))
        render_brief = self._dice.choice(
            [self._passage, self._unbroken_text, lambda: self._main_text(3, 20, "p")]
        )
        body = (
            headline
            + (
                self._maybe(0.3, render_brief)
                or self._several(1, 5 if has_sections else 3, render_section)
            )
            + ending
        )
        if self._is_table and self._dice.random() < 0.4:
            return self._unbroken_text()
        return self._maybe(0.75, lambda: self._box("article", body)) or body

    def page(self) -> str:
        def sample_parts(*options: tuple[float, Callable[[], str]]) -> str:
            shuffled = self._dice.sample(options, len(options))
            return "".join(
                self._maybe(probability ** (1 / self._fullness), render)
                for probability, render in shuffled
            )

        after = sample_parts(
            (0.5, self._comments),
            (0.2, self._sidebar),
            (0.2, self._menu),
            (0.15, self._form),
        )
        middle = (
            sample_parts((0.2, self._menu), (0.1, self._advert))
            + self._article()
            + after
        )
        middle += sample_parts((0.15, self._lookalike))
        middle = self._maybe(0.5, lambda: self._box("main", middle)) or middle
        columns = [
            sample_parts((0.25, self._sidebar)),
            middle,
            sample_parts((0.45, self._sidebar)),
        ]
        top = sample_parts(
            (0.7, self._header),
            (0.7, self._menu),
            (0.35, self._notice),
            (0.3, self._advert),
        )
        bottom = sample_parts(
            (0.2, self._advert),
            (0.15, self._form),
            (0.9, self._footer),
            (0.2, self._notice),
        )
        if self._is_table:
            cells = [
                column or self._maybe(0.5, lambda: self._words(2, 30))
                for column in columns
            ]
            row = f"<tr><td>{'<td>'.join(cells)}"
            layouts = [
                f"<table><tr><td>{top}{row}<tr><td>{bottom}</table>",
                f"{top}<table>{row}</table>{bottom}",
            ]
            return self._dice.choice(layouts)
        body = "".join(columns)
        if "<h1" in middle and self._dice.random() < 0.08:
            body = f'<div class="{self._dice.choice(_WRAPPER_NAMES)}">{body}</div>'
        return self._line(
            top + body + bottom,
            "div span span form" if "<main" in middle else "div span",
        )


def generate_random_page(
    rng: random.Random, paragraphs: Sequence[list[str]]
) -> tuple[list[Block], list[bool]]:
    """Generate a page from ``paragraphs``, given as word lists, and return its blocks and their main-text labels."""
    marked = extract_leaf_blocks(_RandomLayout(rng, paragraphs).page())
    blocks = [
        block._replace(
            text=block.text.replace(_MAIN_TEXT_MARK, "", 1).strip() or block.text
        )
        for block in marked
    ]
    return blocks, [_MAIN_TEXT_MARK in block.text for block in marked]
