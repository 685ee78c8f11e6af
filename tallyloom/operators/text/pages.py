"""Extract links, menu entries and table cells from stored HTML pages, without shuffling the pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.markup import (
    extract_all_elements,
    attribute,
    closing_tag_pattern,
    decode_attribute,
    opening_tag_pattern,
    html_to_text,
    strip_invisible_markup,
)
from tallyloom.functions.strings import strip
from tallyloom.functions.urls import resolve_url

_LINK_PATTERN = rf"(?is){opening_tag_pattern('a')}.*?(?={closing_tag_pattern('a')}|{opening_tag_pattern('a')}|\z)"
_NAV_BOUNDARY_PATTERN = r"(?i)(?=</?nav[\s/>])"


def _menu_depths(sections: Column) -> Column:
    """Return the ``nav`` nesting depth of each section of a page split before every opening and closing ``nav`` tag."""

    def append_depth(depths: Column, section: Column) -> Column:
        delta = section.rlike(r"(?i)\A<nav[\s/>]").cast("int") - section.rlike(
            r"(?i)\A</nav[\s/>]"
        ).cast("int")
        return F.array_append(
            depths, F.greatest(F.element_at(depths, -1) + delta, F.lit(0))
        )

    return F.slice(
        F.aggregate(sections, F.array(F.lit(0)), append_depth), 2, F.size(sections)
    )


def _links(sections: Column) -> Column:
    def extract_section_links(section: Column, depth: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(section, F.lit(_LINK_PATTERN), 0),
            lambda a: F.struct(
                (depth > 0).alias("in_menu"),
                a.alias("element"),
                attribute(a, "href").alias("href"),
            ),
        )

    links = F.flatten(
        F.zip_with(sections, _menu_depths(sections), extract_section_links)
    )
    return F.filter(links, lambda link: link["href"].isNotNull())


def extract_menu_entries(pages: DataFrame, keys: Sequence[str], html: str) -> DataFrame:
    """Return one row per list item inside a ``nav`` element, with its text as ``entry``."""
    menu_sections = F.filter("_sections", lambda _, i: F.col("_depths")[i] > 0)
    return (
        pages.select(
            *keys,
            F.split(strip_invisible_markup(html), _NAV_BOUNDARY_PATTERN).alias(
                "_sections"
            ),
        )
        .withColumn("_depths", evaluate_once(_menu_depths(F.col("_sections"))))
        .select(*keys, F.explode(menu_sections).alias("_section"))
        .select(
            *keys, F.explode(extract_all_elements("_section", "li")).alias("_entry")
        )
        .select(*keys, html_to_text("_entry").alias("entry"))
    )


def extract_links(
    pages: DataFrame, keys: Sequence[str], url: str, html: str
) -> DataFrame:
    """Return one row per link with an href, in page order: ``link_no, in_menu, link_text, href, link_url``."""
    return (
        pages.select(
            *keys,
            url,
            F.split(strip_invisible_markup(html), _NAV_BOUNDARY_PATTERN).alias(
                "_sections"
            ),
        )
        .select(
            *keys, url, F.posexplode(_links(F.col("_sections"))).alias("_at", "_link")
        )
        .withColumn("href", decode_attribute("_link.href"))
        .select(
            *keys,
            (F.col("_at") + 1).alias("link_no"),
            "_link.in_menu",
            F.lower(strip(html_to_text("_link.element"))).alias("link_text"),
            "href",
            resolve_url(url, "href").alias("link_url"),
        )
    )


def extract_table_rows(
    pages: DataFrame,
    keys: Sequence[str],
    html: str,
    table_numbers: Sequence[int],
    columns: Sequence[str],
) -> DataFrame:
    """Return the data rows of the selected tables on each page: ``table_no, row_no`` (both 1-based) and cell text.

    Rows that contain only header cells are skipped.
    """
    data_rows = F.filter(
        extract_all_elements("_table", "tr"),
        lambda row: row.rlike("(?i)" + opening_tag_pattern("td")),
    )
    cells = [
        strip(html_to_text(F.get("_cells", i))).alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        pages.select(
            *keys,
            F.posexplode(
                extract_all_elements(strip_invisible_markup(html), "table")
            ).alias("_at", "_table"),
        )
        .withColumn("table_no", F.col("_at") + 1)
        .where(F.col("table_no").isin(*table_numbers))
        .select(*keys, "table_no", F.posexplode(data_rows).alias("_at", "_row"))
        .withColumn("_cells", extract_all_elements("_row", "td|th"))
        .select(*keys, "table_no", (F.col("_at") + 1).alias("row_no"), *cells)
    )
