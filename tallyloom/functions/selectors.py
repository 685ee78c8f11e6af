"""Select elements from stored HTML pages using CSS selectors.

Spark tokenizes each page into tags and tests their names and attributes. Regular expressions cannot resolve nesting,
so when every step of some selector has a candidate, only the page's tag names and candidate positions are sent to a UDF
that builds the element tree. Spark then extracts each match's markup, which the functions in ``markup`` convert to text
and values.
"""

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from html.entities import html5
from operator import and_, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.markup import (
    TAG_REST,
    VOID_ELEMENTS,
    attribute,
    opening_tag_pattern,
    strip_invisible_markup,
)

_TAG = rf"</?[A-Za-z][^\s/>]*+{TAG_REST}"
_TAG_AND_TEXT = rf"{_TAG}(?:[^<]++|(?!{_TAG})<)*+"
_VOID_AND_TEXT = rf"(?is)\A({opening_tag_pattern('|'.join(sorted(VOID_ELEMENTS)))}).*"
_ENTITY = r"&#?\w+;"
_VALUE = r"""(?:"([^"]*)"|'([^']*)'|([^\s>\]]*))"""
_CONDITION = re.compile(
    rf"([.#])([\w-]+)|\[\s*([\w:-]+)\s*(?:([~|^$*]?=)\s*{_VALUE}\s*)?\]|:nth-child\((\d+)\)"
)
_COMPOUND = re.compile(
    rf"(\s*[>+~,]\s*|\s+)(?=\S)([\w-]+|\*)?((?:{_CONDITION.pattern})*)"
)
# For each attribute operator, the regex prefix and suffix placed around the expected value.
_ATTRIBUTE_OPERATORS = {
    "": ("", ""),
    "=": (r"\A", r"\z"),
    "~=": (r"(?:\A|\s)", r"(?:\s|\z)"),
    "|=": (r"\A", r"(?:-|\z)"),
    "^=": (r"\A", ""),
    "$=": (rf"(?s)\A(?>{_ENTITY}|.)*?", r"\z"),
    "*=": (rf"(?s)\A(?>{_ENTITY}|.)*?", ""),
}


def _char_or_entity_pattern(character: str) -> str:
    """Return a regex matching the literal character or any of its HTML entities."""
    entity_names = sorted(
        (name for name in html5 if html5[name] == character), reverse=True
    )
    code_point = ord(character)
    entities = "|".join(
        [
            *entity_names,
            rf"#0*{code_point}(?!\d);?",
            rf"(?i:#x0*{code_point:x})(?!\p{{XDigit}});?",
        ]
    )
    return rf"(?>&(?:{entities})|(?!{_ENTITY})\x{{{code_point:x}}})"


def _matches_attribute_value(value: Column, op: str, expected: str) -> Column:
    if (
        op in ("^=", "$=", "*=")
        and not expected
        or op == "~="
        and expected.split() != [expected]
    ):
        return F.lit(False)
    return value.rlike(
        "".join(map(_char_or_entity_pattern, expected)).join(_ATTRIBUTE_OPERATORS[op])
    )


class _SelectorStep(NamedTuple):
    """A compound selector and the combinator that relates it to the previous step."""

    combinator: str
    tag: str
    conditions: list[tuple[str, str, str]]
    places: list[int]

    def candidates(self, tags: Column) -> Column:
        """Return the positions of the tags that match this step's tag name and attribute conditions."""
        name_pattern = r"\A<[^/]" if self.tag == "*" else rf"(?i)\A<{self.tag}[\s/>]"

        def get_position_if_matched(tag: Column, position: Column) -> Column:
            predicates = [
                _matches_attribute_value(attribute(tag, attr), op, expected)
                for attr, op, expected in self.conditions
            ]
            return F.when(reduce(and_, predicates, tag.rlike(name_pattern)), position)

        return F.array_compact(F.transform(tags, get_position_if_matched))


def _parse_selector(selector: str) -> list[list[_SelectorStep]]:
    """Parse a selector into one chain of steps per comma-separated alternative."""
    chains = []
    remaining = "," + selector.strip().replace(":first-child", ":nth-child(1)")
    while remaining:
        compound = _COMPOUND.match(remaining)
        if not compound or not (compound[2] or compound[3]):
            raise ValueError(
                f"The selector {selector!r} is malformed or not supported."
            )
        step = _SelectorStep(compound[1].strip(), compound[2] or "*", [], [])
        remaining = remaining[compound.end() :]
        for prefix, identifier, attr, op, *values, child_index in _CONDITION.findall(
            compound[3]
        ):
            if child_index:
                step.places.append(int(child_index))
            else:
                shorthands = {
                    ".": ("class", "~=", identifier),
                    "#": ("id", "=", identifier),
                }
                step.conditions.append(
                    (attr, op, "".join(values)) if attr else shorthands[prefix]
                )
        chains = (
            [*chains, [step]]
            if step.combinator == ","
            else [*chains[:-1], [*chains[-1], step]]
        )
    return chains


class _ElementTree:
    """A page's element hierarchy, stored as arrays indexed by opening tag position.

    ``parent`` holds the parent's position, ``place`` the 1-based sibling index and ``stop`` the exclusive end position.
    """

    def __init__(self, tag_names: list[str]):
        self.parent, self.place, self.stop = np.full(
            (3, len(tag_names)), len(tag_names)
        )
        stack = [len(tag_names)]
        n_open = Counter()
        n_children = Counter()
        for position, name in enumerate(tag_names):
            if name.startswith("/"):
                remaining = max(n_open[name[1:]] - 1, 0)
                while n_open[name[1:]] > remaining:
                    self.stop[stack[-1]] = position
                    n_open[tag_names[stack.pop()]] -= 1
                continue
            n_children[stack[-1]] += 1
            self.parent[position], self.place[position] = (
                stack[-1],
                n_children[stack[-1]],
            )
            if name in VOID_ELEMENTS:
                self.stop[position] = position + 1
            else:
                stack.append(position)
                n_open[name] += 1

    def matches(
        self, chain: list[_SelectorStep], candidates: list[list[int]]
    ) -> np.ndarray:
        matched = None
        for step, positions in zip(
            chain, (np.array(positions, int) for positions in candidates)
        ):
            positions = positions[
                (self.place[positions, None] == step.places).all(axis=1)
            ]
            matched = (
                positions
                if matched is None
                else positions[self._stand(positions, step.combinator, matched)]
            )
        return matched

    def _stand(
        self, elements: np.ndarray, combinator: str, prev_matches: np.ndarray
    ) -> np.ndarray:
        if combinator == ">":
            return np.isin(self.parent[elements], prev_matches)
        if combinator == "+":
            sibling_keys = self.parent * (len(self.parent) + 1) + self.place
            return np.isin(sibling_keys[elements] - 1, sibling_keys[prev_matches])
        if combinator == "~":
            first_matched_child = np.full(len(self.parent) + 1, len(self.parent))
            np.minimum.at(first_matched_child, self.parent[prev_matches], prev_matches)
            return first_matched_child[self.parent[elements]] < elements
        return (
            np.maximum.accumulate(np.append(0, self.stop[prev_matches]))[
                np.searchsorted(prev_matches, elements)
            ]
            > elements
        )


def select_elements(
    pages: DataFrame, html_col: str, selectors: Sequence[str]
) -> DataFrame:
    """Replace ``html_col`` with a ``found`` column holding each selector's matches in document order.

    Each match's ``markup`` runs from its opening tag to the end of its content. ``first`` and ``stop`` are the start
    and exclusive end tag positions of that span, and can be used to determine whether one match is nested in another.

    Supports tag names, ``*``, classes, ids, all attribute operators, ``:first-child``, ``:nth-child(3)``, the four
    combinators and selector lists; anything else raises ``ValueError``. An element ends at its matching closing tag or,
    if unclosed, where its parent or the page ends. Comments, scripts and styles are ignored, and a null page has no
    matches.
    """
    n_selectors = len(selectors)
    tags = F.col("_tags")
    candidates = F.col("_candidates")
    chains = [
        (selector_index, chain)
        for selector_index, selector in enumerate(selectors)
        for chain in _parse_selector(selector)
    ]

    def find_spans(
        names: list[str], positions: list[list[list[int]]]
    ) -> list[list[tuple]]:
        tree = _ElementTree(names)
        matches = [set() for _ in range(n_selectors)]
        for (selector_index, chain), tag_positions in zip(chains, positions):
            matches[selector_index].update(tree.matches(chain, tag_positions))
        return [
            [(start, tree.stop[start]) for start in sorted(tag_positions)]
            for tag_positions in matches
        ]

    @F.arrow_udf("array<array<struct<first: int, stop: int>>>")
    def resolve_matches(outlines: pa.Array) -> pa.Array:
        page_spans = [
            find_spans(**outline) if outline else [[]] * n_selectors
            for outline in outlines.to_pylist()
        ]
        return pa.array(
            page_spans,
            pa.list_(pa.list_(pa.struct({"first": pa.int32(), "stop": pa.int32()}))),
        )

    def with_markup(span: Column) -> Column:
        markup = F.array_join(
            F.slice(tags, span["first"] + 1, span["stop"] - span["first"]), ""
        )
        return span.withField("markup", F.regexp_replace(markup, _VOID_AND_TEXT, "$1"))

    tag_names = F.transform(
        tags, lambda tag: F.lower(F.regexp_extract(tag, r"\A<(/?[^\s/>]+)", 1))
    )
    may_match = reduce(
        or_,
        [
            F.forall(candidates[i], lambda step_candidates: F.size(step_candidates) > 0)
            for i in range(len(chains))
        ],
    )
    candidates_per_step = F.array(
        *[F.array(*[step.candidates(tags) for step in chain]) for _, chain in chains]
    )
    return (
        pages.withColumn(
            "_tags",
            evaluate_once(
                F.regexp_extract_all(
                    strip_invisible_markup(html_col), F.lit(_TAG_AND_TEXT), 0
                )
            ),
        )
        .withColumn("_candidates", evaluate_once(candidates_per_step))
        .withColumn(
            "_outline",
            evaluate_once(
                F.when(
                    may_match,
                    F.struct(tag_names.alias("names"), candidates.alias("positions")),
                )
            ),
        )
        .withColumn(
            "found",
            F.transform(
                resolve_matches("_outline"),
                lambda spans: F.transform(spans, with_markup),
            ),
        )
        .drop(html_col, "_tags", "_candidates", "_outline")
    )
