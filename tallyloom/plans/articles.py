"""Extraction of articles, links, tags and CSS-selected elements from stored web pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import as_table, spread
from tallyloom.functions.columns import ColumnLike, evaluate_once
from tallyloom.functions.markup import (
    extract_first_element,
    html_to_text,
    strip_invisible_markup,
)
from tallyloom.functions.selectors import select_elements
from tallyloom.functions.strings import strip
from tallyloom.operators.cleaning import keep_first
from tallyloom.operators.text.pages import extract_links, extract_menu_entries
from tallyloom.sources.tables import JobOutputs, read_table

# Maps each article body column to the HTML element it is extracted from.
BODY_ELEMENTS = {"headline": "h1", "content": "article"}
# Match ads, headlines of French articles, and navigation links whose href starts with /d.
SELECTORS = ("div.ad", 'html[lang="fr"] article > h1', 'nav a[href^="/d"]')


def _extract_normalized_text(markup: ColumnLike) -> Column:
    return F.lower(
        F.trim(F.regexp_replace(html_to_text(markup), r"(?U)[\s&&[^ ]]", " "))
    )


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the lowercased title, headline and body, deduplicating by title before decoding the other columns."""
    body_cols = [
        extract_first_element("markup", element).alias(name)
        for name, element in BODY_ELEMENTS.items()
    ]
    title = _extract_normalized_text(extract_first_element("markup", "title")).alias(
        "title"
    )
    articles = pages.withColumn("markup", strip_invisible_markup("html")).select(
        "page_id", "url", title, *body_cols
    )
    titled_articles = articles.withColumn("title", evaluate_once(F.col("title"))).where(
        F.col("title") != ""
    )
    return keep_first(titled_articles, ["title"], "page_id").withColumns(
        {name: _extract_normalized_text(name) for name in BODY_ELEMENTS}
    )


def articles_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract articles from the stored pages and stage them if not already staged."""
    articles = extract_articles(spread(read_table(spark, data_dir, "pages")))
    return JobOutputs(spark, output_dir, "articles_stage").save_once(
        "articles", articles
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the anchor text and absolute URL of each link in the stored pages."""
    return extract_links(
        spread(read_table(spark, data_dir, "pages")), ["page_id"], "url", "html"
    )


def page_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's distinct menu entries as lowercase tags, with the page count per tag."""
    entries = extract_menu_entries(
        spread(read_table(spark, data_dir, "pages")), ["page_id"], "html"
    )
    normalized_entries = entries.select(
        "page_id", evaluate_once(F.lower(strip("entry"))).alias("tag")
    )
    tags = as_table(normalized_entries.where(F.col("tag") != "").distinct())
    counts = as_table(tags.groupBy("tag").agg(F.count("*").alias("n_pages")))
    return tags.join(counts, "tag").select("page_id", "tag", "n_pages")


def page_elements_select(
    spark: SparkSession, data_dir: str, selectors: Sequence[str] = SELECTORS
) -> DataFrame:
    """Return the lowercased text of every element matching a CSS selector, numbered per page and selector."""
    pages = select_elements(
        spread(read_table(spark, data_dir, "pages")), "html", selectors
    )
    return (
        pages.select("page_id", F.posexplode("found").alias("selector_no", "matches"))
        .select(
            "page_id",
            "selector_no",
            F.posexplode("matches.markup").alias("match_no", "element_text"),
        )
        .withColumns({name: F.col(name) + 1 for name in ("selector_no", "match_no")})
        .withColumn("element_text", _extract_normalized_text("element_text"))
    )
