"""Regex-based extraction of elements, attributes and text from stored HTML.

An element extends from its opening tag to the next closing tag with the same name, or to the end of the
input, so unclosed inner tags are tolerated. Tag names are case-insensitive.
"""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.functions.columns import ColumnLike, as_column

# HTML elements that have no content and no closing tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches everything after the tag name through the closing ``>``. Quoted values may contain angle brackets.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
# These entities cover nearly all inputs. ``&amp;`` must come last to avoid double decoding.
_COMMON_ENTITIES = ("&lt;", "&gt;", "&quot;", "&#39;", "&nbsp;", "&amp;")
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""


def opening_tag_pattern(tag_name: str) -> str:
    """Return a regex matching an opening tag. ``tag_name`` may itself be a regex."""
    return rf"<(?:{tag_name})(?=[\s/>]){TAG_REST}"


def closing_tag_pattern(tag_name: str) -> str:
    """Return a regex matching a closing tag."""
    return rf"</(?:{tag_name})\s*>"


def strip_invisible_markup(page: ColumnLike) -> Column:
    """Remove comments, scripts and styles from a page."""
    hidden_patterns = [
        rf"{opening_tag_pattern(name)}.*?(?:{closing_tag_pattern(name)}|\z)"
        for name in ("script", "style")
    ]
    return F.regexp_replace(
        page, "(?is)" + "|".join([r"<!--.*?(?:-->|\z)", *hidden_patterns]), ""
    )


def extract_first_element(markup: ColumnLike, tag_name: str) -> Column:
    """Return the inner HTML of the first ``tag_name`` element, or null if there is none."""
    pattern = rf"(?is){opening_tag_pattern(tag_name)}(.*?)(?:{closing_tag_pattern(tag_name)}|\z).*"
    return F.get(F.regexp_extract_all(markup, F.lit(pattern), 1), 0)


def extract_all_elements(markup: ColumnLike, tag_name: str) -> Column:
    """Return the inner HTML of each ``tag_name`` element. As with table cells, an unclosed one ends at the next."""
    pattern = rf"(?is){opening_tag_pattern(tag_name)}(.*?)(?={closing_tag_pattern(tag_name)}|{opening_tag_pattern(tag_name)}|\z)"
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def attribute(element: ColumnLike, name: str) -> Column:
    """Return the raw value of an attribute on the opening tag of ``element``, or null if it is absent."""
    skip_pattern = rf"[\s/]++|[^\s/=>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    target_pattern = (
        rf"""{name}(?=[\s/=>])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
    )
    pattern = (
        rf"(?is)\A<[^\s/>]++(?:(?!{name}[\s/=>])(?:{skip_pattern}))*+{target_pattern}.*"
    )
    return F.when(
        as_column(element).rlike(pattern), F.regexp_replace(element, pattern, "$1$2$3")
    )


@F.arrow_udf(StringType())
def decode_entities(texts: pa.Array) -> pa.Array:
    """Decode named and numeric HTML entities. Only strings with uncommon entities fall back to row-by-row decoding."""
    decoded = texts
    n_uncommon = pc.count_substring(texts, "&")
    for entity in _COMMON_ENTITIES:
        n_uncommon = pc.subtract(n_uncommon, pc.count_substring(texts, entity))
        decoded = pc.replace_substring(decoded, entity, html.unescape(entity))
    needs_fallback = pc.greater(n_uncommon, 0).fill_null(False)
    fallback_decoded = pa.array(
        map(html.unescape, texts.filter(needs_fallback).to_pylist()), texts.type
    )
    return pc.replace_with_mask(decoded, needs_fallback, fallback_decoded)


def html_to_text(markup: ColumnLike) -> Column:
    """Convert HTML to plain text: strip tags without inserting separators, then decode entities."""
    return decode_entities(F.regexp_replace(markup, rf"<[A-Za-z/!?]{TAG_REST}", ""))


def decode_attribute(value: ColumnLike) -> Column:
    """Decode entities in an attribute value. As in browsers, ``&copy`` in ``?a=1&copy=2`` is left unchanged."""
    return decode_entities(
        F.regexp_replace(
            value, r"&(?!(?:amp|lt|gt|quot)\b(?!=))(?=[A-Za-z0-9]++(?!;))", "&amp;"
        )
    )
