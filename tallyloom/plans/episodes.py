"""Build an episode catalog from stored HTML listing and detail pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.functions.markup import attribute, decode_attribute, html_to_text
from tallyloom.functions.selectors import select_elements
from tallyloom.functions.strings import season_episode, strip
from tallyloom.functions.urls import resolve_url
from tallyloom.sources.tables import JobOutputs

SELECTORS = {
    "cards": ".card",
    "links": ".card[href], .card [href]",
    "titles": ".card.title, .card .title",
    "lists": ".facts",
    "entries": "li.facts, .facts li",
}
# Output column names for the lists on a detail page, in document order.
LIST_NAMES = ("tags", "cast_entries")


def _matches_within(matches_col: str, container_col: str) -> Column:
    """Return the markup of the matched elements inside the container element, including the container if matched."""
    first = F.col(container_col)["first"]
    last = F.col(container_col)["stop"] - 1
    return F.filter(matches_col, lambda element: element["first"].between(first, last))[
        "markup"
    ]


def _parse_episode_cards(elements: DataFrame) -> DataFrame:
    """Parse ``link, title, season, episode`` from each card that has a season code outside its title."""
    link, title = (
        F.coalesce(F.get(_matches_within(matches_col, "card"), 0), F.lit(""))
        for matches_col in ("links", "titles")
    )
    parsed = elements.withColumn("card", F.explode("cards")).select(
        "url",
        decode_attribute(attribute(link, "href")).alias("href"),
        strip(html_to_text(title)).alias("title"),
        season_episode(html_to_text(F.replace("card.markup", title, F.lit(" ")))).alias(
            "code"
        ),
    )
    return as_table(
        parsed.select(resolve_url("url", "href").alias("link"), "title", "code.*")
    ).dropna(subset="season")


def _details(elements: DataFrame) -> DataFrame:
    """Return each detail page's ``link`` and the entries of each list, lowercased, deduplicated and sorted."""

    def collect_entries(list_no: int) -> Column:
        entry = F.lower(strip("entry"))
        return F.sort_array(
            F.collect_set(F.when((F.col("list_no") == list_no) & (entry != ""), entry))
        )

    return (
        elements.select(
            "url", "entries", F.posexplode("lists").alias("list_no", "list")
        )
        .select(
            "url",
            "list_no",
            F.explode_outer(_matches_within("entries", "list")).alias("entry"),
        )
        .withColumn("entry", html_to_text("entry"))
        .groupBy(F.col("url").alias("link"))
        .agg(
            *[
                collect_entries(list_no).alias(name)
                for list_no, name in enumerate(LIST_NAMES)
            ]
        )
    )


def stage_episodes(
    spark: SparkSession, pages_path: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the episode catalog from a Parquet table of pages (url, html), unless it is already staged.

    An episode is a card that has a season code and links to a detail page. Besides ``catalog``, the job writes
    ``indicators`` with one row per episode, list and entry: the nonzero cells of a sparse feature matrix.
    """
    matches = select_elements(
        spark.read.parquet(pages_path), "html", list(SELECTORS.values())
    )
    elements = as_table(
        matches.select(
            "url", *[F.col("found")[i].alias(name) for i, name in enumerate(SELECTORS)]
        )
    )
    outputs = JobOutputs(spark, output_dir, "episode_catalog")
    catalog = outputs.save_once(
        "catalog", _parse_episode_cards(elements).join(_details(elements), "link")
    )
    lists = catalog.unpivot("link", list(LIST_NAMES), "list", "entries")
    outputs.save(
        "indicators", lists.select("link", "list", F.explode("entries").alias("entry"))
    )
    return catalog
