"""Splits an HTML page into leaf text blocks and extracts tag path, word and structural features for each block."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from tallyloom.functions.markup import VOID_ELEMENTS

# Elements with no readable text, and elements that delimit a block.
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe select textarea audio video canvas".split()
)
_BLOCK_LEVEL_TAGS = """address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
_TAG_IDS = {tag: index for index, tag in enumerate(_BLOCK_LEVEL_TAGS)}
_HEADLINE_TAGS = ("h1", "h2")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PARTS = frozenset("caption thead tfoot tr th td".split())
_TABLE_PART_WORDS = ("header", "footer", "hdr", "foot")
# Maps a start tag to the open items it implicitly closes in the same list or table, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_LIST_AND_ITEM_TAGS = frozenset([*_IMPLIED_END_TAGS, "ul", "ol", "menu", "dl", "table"])

# Tags, and keywords in classes, ids and roles, that indicate the purpose of a page region.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert alert aside banner breadcrumb breadcrumbs colophon comment complementary consent contentinfo cookie
    copyright disclaimer discussion feedback foot footer ftr gdpr hdr header legal login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo rail recommended related replies reply responses search share
    sharing side sidebar signup social sponsor sponsored subscribe thread toolbar topbar trending widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())
ADVERT_WORDS = frozenset("ad ads advert promo sponsor sponsored".split())
# Words for a container's position or shape. They accompany boilerplate keywords and do not indicate a topic.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons col column container form inner left links list outer page panel posts
    primary right secondary section site slot stories top wrap wrapper""".split()
)
UNDECLARED, IN_MAIN, IN_STORY, IN_ARTICLE, IN_FURNITURE = range(5)

_NAME_BUCKETS = 58
_WORD_BUCKETS = 128
_N_MEASURES = 29
_OWN_TAG_BITS = len(_BLOCK_LEVEL_TAGS)
_NAME_BITS = 2 * len(_BLOCK_LEVEL_TAGS)
_HEADLINE_BIT = 1 << (_OWN_TAG_BITS + _TAG_IDS["h1"])
_TITLE_AND_CELL_BITS = sum(
    1 << (_OWN_TAG_BITS + _TAG_IDS[tag]) for tag in "h1 h2 h3 td th".split()
)
_MAX_SIGNATURE_WORDS = 5
_PATH_BYTES = -(-(_NAME_BITS + _NAME_BUCKETS) // 8)
N_FEATURES = 8 * _PATH_BYTES + _WORD_BUCKETS + _N_MEASURES

# Classes such as "has-sidebar" or "tag-social" describe the page rather than the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
# Keywords that often appear inside compound names, such as "commentlist", "topnav" or "maincontent".
_COMPOUND_PART = re.compile(
    r"^ad(?=box|slot)|advert|banner|comment(?!ar)|content$|cookie|footer|menu|nav$|sidebar"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``path`` is a bitmask of the enclosing tags and hashed names, and ``region`` is the page region implied by the
    markup. ``climb`` and ``descent`` count the DOM levels traversed up and then down from the previous block, and
    ``follows_rule`` is true if an ``<hr>`` separates the two. ``nesting`` is 1 for siblings of the last headline,
    higher in containers nested under the headline's parent, and 0 outside that parent.

    A family is a group of sibling blocks. ``family_share`` is the group's fraction of the page's non-link,
    non-boilerplate text. ``n_alike`` counts the groups containing a block with the same path, which is high for
    comments and teasers. ``is_signed`` is true if the block's container starts with a byline: a few words that are
    not a title, such as a comment's author. ``is_suspect`` is true under an id that could refer to either boilerplate
    or a topic, which only the text and context can resolve.
    """

    text: str
    path: int
    region: int
    link_share: float
    climb: int
    descent: int
    follows_rule: bool
    nesting: int
    is_suspect: bool
    family_share: float = 0.0
    family_size: int = 1
    n_alike: int = 1
    is_signed: bool = False


@dataclass(frozen=True, eq=False)
class _Furniture:
    """An element marked as boilerplate, nested in ``depth - 1`` others. Depth 0 means outside all boilerplate.

    ``is_doubtful`` is set for forms and for elements matched only by name, because layouts put names like
    "sidebar-right" on the wrapper around the whole page.
    """

    outer: "_Furniture | None" = None
    depth: int = 0
    is_doubtful: bool = False


class _Element(NamedTuple):
    """An open element. ``container`` is the most specific type of content container that encloses it.

    ``family`` is a token identifying its sibling group, and ``children`` is the token for its children. ``item`` is
    the tag of the innermost list, table, or list or table item. ``is_insert`` marks inline hidden text or ads.
    """

    tag: str
    path: int = 0
    own_tag: int = 0
    container: int = UNDECLARED
    furniture: _Furniture = _Furniture()
    in_story_header: bool = False
    depth: int = 0
    family: object = None
    children: object = None
    item: str = ""
    is_link: bool = False
    is_suspect: bool = False
    is_insert: bool = False


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """Tokenize an element's class, id, role and itemprop, plus its tag if it is a custom (hyphenated) element."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    names += f" {tag}" if "-" in tag else ""
    words = [
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))
    ]
    return [part for word in words for part in _COMPOUND_PART.findall(word) or [word]]


def _may_be_heading_slug(parent: _Element, tag: str, element_id: str | None) -> bool:
    """Return whether an id contains a boilerplate keyword but could be a heading slug, such as "binary-search"."""
    words = set(_extract_name_words("", {"id": element_id})) if element_id else set()
    is_section = tag == "section" or parent.container != UNDECLARED
    topic_words = words - BOILERPLATE_WORDS - LAYOUT_WORDS - ARTICLE_WORDS - MAIN_WORDS
    return bool(
        words & BOILERPLATE_WORDS
        and (tag in _HEADING_TAGS or is_section and topic_words)
    )


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    words, is_hidden, has_ambiguous_id = [], False, False
    if (attributes or "-" in tag) and tag not in ("html", "body"):
        has_ambiguous_id = _may_be_heading_slug(parent, tag, attributes.get("id"))
        words = _extract_name_words(
            tag, attributes | {"id": None} if has_ambiguous_id else attributes
        )
        if tag in _TABLE_PARTS and parent.container != UNDECLARED:
            words = [word for word in words if word not in _TABLE_PART_WORDS]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )

    container = parent.container
    boilerplate = parent.furniture
    in_article_header = parent.in_story_header
    has_article_word = not ARTICLE_WORDS.isdisjoint(words)
    is_main = tag == "main" or attributes.get("role") == "main"
    if is_main and not is_hidden:
        container = IN_MAIN
        boilerplate = _Furniture()
        in_article_header = False
    elif (
        is_hidden or tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    ):
        is_uncertain = not is_hidden and (tag == "form" or tag not in BOILERPLATE_TAGS)
        boilerplate = _Furniture(boilerplate, boilerplate.depth + 1, is_uncertain)
        in_article_header = (
            "header" in (tag, *words)
            and (container != UNDECLARED or has_article_word)
            and not is_hidden
        )
    elif tag in _HEADLINE_TAGS and in_article_header:
        boilerplate = boilerplate.outer
        in_article_header = False
    if not is_main and (
        tag == "article" or has_article_word or not MAIN_WORDS.isdisjoint(words)
    ):
        container = max(
            container,
            (
                IN_ARTICLE
                if tag == "article"
                else IN_STORY if has_article_word else IN_MAIN
            ),
        )

    path = parent.path
    own_tag = parent.own_tag
    depth = parent.depth
    for word in words:
        path |= 1 << (_NAME_BITS + zlib.crc32(word.encode()) % _NAME_BUCKETS)
    if tag in _TAG_IDS:
        path = path | 1 << _TAG_IDS[tag]
        own_tag = 1 << (_OWN_TAG_BITS + _TAG_IDS[tag])
        depth = depth + 1
    group_ids = (
        (parent.children, object())
        if tag in _TAG_IDS
        else (parent.family, parent.children)
    )
    item = tag if tag in _LIST_AND_ITEM_TAGS else parent.item
    is_link = "href" in attributes if tag == "a" else parent.is_link
    is_insert = tag not in _TAG_IDS and bool(
        parent.is_insert or is_hidden or ADVERT_WORDS.intersection(words)
    )
    flags = is_link, has_ambiguous_id or parent.is_suspect, is_insert
    return _Element(
        tag,
        path,
        own_tag,
        container,
        boilerplate,
        in_article_header,
        depth,
        *group_ids,
        item,
        *flags,
    )


class _BlockParser(HTMLParser):
    """Tracks a stack of open elements. An end tag also closes nested elements, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[Block, _Element]] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._n_unread = 0
        self._pieces, self._follows_rule = [], False
        self._last_depth = self._least_depth = self._headline_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TAG_IDS and not self._n_unread:
            self.end_block()
            self.handle_endtag("p")
            while self._open[-1].item in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].item)
            self._follows_rule |= tag == "hr"
        if tag == "br" and not self._n_unread:
            self._pieces.append((" ", self._open[-1]))
        if tag not in VOID_ELEMENTS:
            self._open.append(_make_child_element(self._open[-1], tag, dict(attrs)))
            self._n_open[tag] += 1
            self._n_unread += tag in _SKIPPED_TAGS

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            self._n_unread -= closed.tag in _SKIPPED_TAGS
            if closed.tag in _TAG_IDS and not self._n_unread:
                self.end_block()
                self._least_depth = min(self._least_depth, self._open[-1].depth)
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._n_unread:
            self._pieces.append((data, self._open[-1]))

    def end_block(self) -> None:
        """Flush the buffered text as a block, followed by a separate block for any inline hidden text or ads."""
        for is_insert in sorted({element.is_insert for _, element in self._pieces}):
            self._add_leaf(
                [
                    (data, element)
                    for data, element in self._pieces
                    if element.is_insert == is_insert
                ]
            )
        self._pieces = []

    def _add_leaf(self, fragments: list[tuple[str, _Element]]) -> None:
        if non_blank := [
            (data, element) for data, element in fragments if data.strip()
        ]:
            text = " ".join("".join(data for data, _ in fragments).split())
            parent = min(
                (element for _, element in non_blank),
                key=lambda element: element.furniture.depth,
            )
            link_chars = sum(
                len(data) for data, element in non_blank if element.is_link
            )
            path = parent.path | parent.own_tag
            link_density = min(link_chars / len(text), 1)
            transition = (
                self._last_depth - self._least_depth,
                parent.depth - self._least_depth,
                self._follows_rule,
            )
            if self._least_depth < self._headline_depth - 1:
                self._headline_depth = 0
            if parent.own_tag == _HEADLINE_BIT:
                self._headline_depth = parent.depth - bool(
                    parent.path >> _TAG_IDS["header"] & 1
                )
            nesting = (
                parent.depth - self._headline_depth + 1 if self._headline_depth else 0
            )
            leaf = Block(
                text,
                path,
                parent.container,
                link_density,
                *transition,
                nesting,
                parent.is_suspect,
            )
            self.blocks.append((leaf, parent))
            self._last_depth = self._least_depth = parent.depth
            self._follows_rule = False


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas Python's parser raises on an unknown one.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    # Any input left in the parser's buffer is either text or a truncated tag or comment. Only flush text.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return _add_page_context(parser.blocks)


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_article_wrapper(
    parsed_blocks: list[tuple[Block, _Element]],
) -> _Furniture | None:
    """Return the element, if any, that was tentatively marked as boilerplate but actually wraps the article.

    It must contain a headline and far more text than lies outside boilerplate. If there is no text outside
    boilerplate, a content container can take the place of the headline.
    """
    sizes = Counter()
    with_headline = set()
    with_content = set()
    for block, element in parsed_blocks:
        boilerplate = element.furniture if element.furniture.depth else None
        sizes[boilerplate] += _count_non_link_chars(block)
        if element.own_tag == _HEADLINE_BIT:
            with_headline.add(boilerplate)
        if (
            element.container >= IN_STORY
            or element.container == IN_MAIN
            and boilerplate
        ):
            with_content.add(boilerplate)
    if None in with_content:
        return None
    eligible = with_headline if None in sizes else with_headline | with_content
    wrappers = [
        node
        for node in sizes
        if node in eligible
        and node
        and node.is_doubtful
        and sizes[node] > 2 * sizes[None]
    ]
    return max(
        wrappers,
        key=lambda node: (node in with_headline and node in with_content, sizes[node]),
        default=None,
    )


def _find_containers_with_byline(
    parsed_blocks: list[tuple[Block, _Element]],
) -> set[object]:
    """Return the tokens of multi-block containers whose first block could be an author name."""
    starts_with_name, sizes = {}, Counter()
    for block, element in parsed_blocks:
        is_name = (
            block.text.count(" ") < _MAX_SIGNATURE_WORDS
            and not element.own_tag & _TITLE_AND_CELL_BITS
        )
        for group_id in {element.family, element.children} - {None}:
            starts_with_name.setdefault(group_id, is_name)
            sizes[group_id] += 1
    return {
        group_id
        for group_id, has_byline in starts_with_name.items()
        if has_byline and sizes[group_id] > 1
    }


def _add_page_context(parsed_blocks: list[tuple[Block, _Element]]) -> list[Block]:
    """Populate the block fields that depend on the whole page."""
    wrapper = _find_article_wrapper(parsed_blocks)
    bylined = _find_containers_with_byline(parsed_blocks)
    chars = Counter()
    boilerplate_mask = [
        element.furniture.depth > 0 and element.furniture is not wrapper
        for _, element in parsed_blocks
    ]
    for (block, element), is_boilerplate in zip(parsed_blocks, boilerplate_mask):
        chars[element.family] += 0 if is_boilerplate else _count_non_link_chars(block)
    total = chars.total() or 1
    sizes = Counter(element.family for _, element in parsed_blocks)
    path_counts = Counter(
        key
        for key, _ in {
            ((block.path, element.depth), element.family)
            for block, element in parsed_blocks
        }
    )
    return [
        block._replace(
            region=IN_FURNITURE if is_boilerplate else block.region,
            family_share=chars[element.family] / total,
            family_size=sizes[element.family],
            n_alike=path_counts[block.path, element.depth],
            is_signed=element.family in bylined or element.children in bylined,
        )
        for (block, element), is_boilerplate in zip(parsed_blocks, boilerplate_mask)
    ]


def describe(blocks: Sequence[Block]) -> np.ndarray:
    """Return ``N_FEATURES`` values per block: path bits, a normalized hashed bag of words, and structural features."""
    paths = np.frombuffer(
        b"".join(block.path.to_bytes(_PATH_BYTES, "little") for block in blocks),
        np.uint8,
    )
    hashes = [
        np.fromiter(map(zlib.crc32, block.text.encode().lower().split()), np.int64)
        for block in blocks
    ]
    n_words = np.array([len(block_hashes) for block_hashes in hashes])
    indices = (
        np.repeat(np.arange(len(blocks)), n_words) * _WORD_BUCKETS
        + np.concatenate(hashes) % _WORD_BUCKETS
    )
    word_freqs = (
        np.bincount(indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
            len(blocks), -1
        )
        / n_words[:, None]
    )

    (
        texts,
        _,
        regions,
        link_density,
        climb,
        descent,
        follows_rule,
        nesting,
        ambiguous_id,
        *page_context,
    ) = zip(*blocks)
    text_share, group_size, n_similar, has_byline = page_context
    features = [
        np.log1p(np.minimum(n_words, 400)) / 3,
        n_words <= 3,
        n_words >= 40,
        link_density,
    ]
    features += [
        [text[-1] in ".!?" for text in texts],
        [3 * ("©" in text) for text in texts],
    ]
    features += [
        np.greater(levels, threshold)
        for levels in (climb, descent)
        for threshold in range(3)
    ]
    features += [2 * np.greater(nesting, threshold) for threshold in range(3)] + [
        3 * np.sqrt(text_share)
    ]
    features += [
        np.greater(count, threshold)
        for count in (group_size, n_similar)
        for threshold in (1, 3)
    ]
    features += [
        2 * np.greater(text_share, 0.5),
        2 * np.array(follows_rule),
        3 * np.array(has_byline),
        np.array(ambiguous_id),
    ]
    # The region summarizes a whole path, so it is weighted as heavily as several path bits.
    features += [6 * np.equal(regions, region) for region in range(IN_FURNITURE + 1)]
    columns = [
        np.unpackbits(paths).reshape(len(blocks), -1),
        np.sqrt(word_freqs) / 2,
        np.array(features).T,
    ]
    return np.concatenate(columns, axis=1, dtype=np.float32)
