"""TV drama jobs: cost estimates, keyword features and co-star network analysis."""

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import as_table, run_concurrently, materialize
from tallyloom.functions.numbers import (
    finite_or_null,
    is_finite,
    round_for_determinism,
    whole_number,
    zero_below,
)
from tallyloom.functions.strings import split_comma_separated
from tallyloom.operators.graphs.eigenvector import distributed_eigenvector_centrality
from tallyloom.operators.graphs.neighborhoods import closeness, estimate_mean_distances
from tallyloom.operators.graphs.paths import sampled_betweenness
from tallyloom.operators.graphs.structure import local_measures
from tallyloom.operators.joins import co_membership_pairs, sum_array_lookups
from tallyloom.operators.models.features import (
    assign_quadrants,
    assign_quantile_tiers,
    explode_tags,
)
from tallyloom.operators.ordering import fill_gaps, with_row_number
from tallyloom.operators.vectors.singular_axes import singular_axes
from tallyloom.sources.tables import JobOutputs, read_table, small_table

# Upper quantile of each popularity tier; the last tier extends to the top of POPULARITY_RANGE.
TIER_UPPER_QUANTILES = {"Low": 0.5, "Medium": 0.75, "High": None}
POPULARITY_RANGE = (0.0, 100.0)
# Estimated salary per popularity point. People without a tier default to the highest rate.
SALARY_PER_POINT = {"Low": 30_000_000, "Medium": 100_000_000, "High": 150_000_000}
SUCCESS_RATING = 7.7
BLOCKED_KEYWORDS = ("miniseries", "home country", "remake")
THEME_ENERGY = 0.8
THEME_KEYWORDS = 10
THEME_TOLERANCE = 1e-7
EIGENVECTOR_ITERATIONS = 100
EIGENVECTOR_TOLERANCE = 1e-9
BETWEENNESS_ERRORS = {"error": 0.02, "total_error": 0.1}
SEED = 7


def estimate_salaries(dramas: DataFrame) -> DataFrame:
    """Return each person's maximum ``popularity``, their ``tier`` and the ``salary`` estimated from both."""
    records = dramas.select(F.inline("people")).where(
        F.col("person_id").isNotNull() & is_finite("popularity")
    )
    people = materialize(
        records.groupBy("person_id").agg(F.max("popularity").alias("popularity"))
    )
    rates = [
        F.when(F.col("tier") == tier, rate) for tier, rate in SALARY_PER_POINT.items()
    ]
    salary = F.col("popularity") * F.coalesce(
        *rates, F.lit(max(SALARY_PER_POINT.values()))
    )
    return assign_quantile_tiers(
        people, "popularity", TIER_UPPER_QUANTILES, *POPULARITY_RANGE
    ).withColumn("salary", salary)


def build_modelling_table(dramas: DataFrame) -> DataFrame:
    """Materialize ``production_cost, popularity, target, quadrant`` for every drama that has keywords."""
    tagged = dramas.where(F.col("keywords").isNotNull())
    salary_lookup = estimate_salaries(dramas).select(
        F.col("person_id").cast("string").alias("entry"),
        F.col("salary").alias("amount"),
    )
    payrolls = sum_array_lookups(
        tagged.withColumn("cast", split_comma_separated("cast_ids")),
        "drama_id",
        "cast",
        salary_lookup,
    )
    metric_cols = {
        "production_cost": finite_or_null(F.col("total") * F.col("number_of_episodes")),
        "popularity": finite_or_null("popularity"),
        "average_rating": finite_or_null("average_rating"),
    }
    metrics = (
        tagged.join(payrolls, "drama_id")
        .withColumns(metric_cols)
        .select("drama_id", *metric_cols)
    )
    target = F.when(F.col("average_rating") > SUCCESS_RATING, 1).otherwise(0)
    imputed = (
        fill_gaps(metrics, "drama_id", list(metric_cols))
        .withColumn("target", target)
        .drop("average_rating")
    )
    return materialize(
        assign_quadrants(materialize(imputed), "production_cost", "popularity")
    )


def explode_keywords(dramas: DataFrame) -> DataFrame:
    """Return distinct ``drama_id, keyword`` rows, excluding blocked keywords."""
    return explode_tags(
        dramas, "drama_id", "keywords", BLOCKED_KEYWORDS
    ).withColumnRenamed("tag", "keyword")


def cast_salary_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign people to popularity tiers by exact percentiles and estimate their salaries."""
    return estimate_salaries(read_table(spark, data_dir, "dramas"))


def drama_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the modelling table (cost, imputed values, success label, quadrant) and write its class counts."""
    table = build_modelling_table(read_table(spark, data_dir, "dramas"))
    counts = (
        table.unpivot([], ["target", "quadrant"], "attribute", "value")
        .groupBy("attribute", "value")
        .count()
    )
    JobOutputs(spark, output_dir, "drama_prepare").save("class_counts", counts)
    return table


def drama_keyword_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the keyword lists as a sparse indicator matrix with an indexed vocabulary."""
    keywords = explode_keywords(read_table(spark, data_dir, "dramas"))
    vocabulary = with_row_number(
        keywords.select("keyword").distinct(), ["keyword"], "keyword_no", start=0
    )
    return keywords.join(vocabulary, "keyword").select(
        "drama_id", "keyword", F.col("keyword_no").cast("int")
    )


def keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVD components that capture 80% of the keyword matrix's energy, each with its top ten keywords."""
    indicators = explode_keywords(read_table(spark, data_dir, "dramas")).withColumn(
        "weight", F.lit(1.0)
    )
    svd = singular_axes(
        indicators, "drama_id", "keyword", THEME_ENERGY, tolerance=THEME_TOLERANCE
    )
    component_stats = zip(
        itertools.count(1), np.sqrt(svd.energies), svd.shares, svd.shares.cumsum()
    )
    schema = "component int, singular_value double, energy_share double, cumulative_share double"
    by_component = svd.strongest(THEME_KEYWORDS).groupBy("component")
    themes = by_component.agg(
        F.sort_array(F.collect_list(F.struct("rank", "keyword", "loading"))).alias(
            "top"
        )
    )
    loadings = F.transform(
        "top.loading", lambda loading: loading * F.signum(F.col("top.loading")[0])
    )
    theme_keywords = themes.select(
        "component",
        F.col("top.keyword").alias("top_keywords"),
        loadings.alias("loadings"),
    )
    return small_table(spark, component_stats, schema).join(theme_keywords, "component")


def _read_cast_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    person_ids = F.array_distinct(
        F.array_compact(F.transform(split_comma_separated("cast_ids"), whole_number))
    )
    return read_table(spark, data_dir, "dramas").select(
        "drama_id", F.explode(person_ids).alias("node")
    )


def _build_costar_graph(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the nodes and edges of a single graph that links people who appear in the same drama."""
    roles = _read_cast_roles(spark, data_dir)
    graph_id = F.lit(0).alias("graph")
    nodes = roles.select(graph_id, "node")
    edges = co_membership_pairs(roles, ["drama_id"], "node").select(graph_id, "a", "b")
    return run_concurrently(
        spark,
        [lambda: materialize(nodes.distinct()), lambda: as_table(edges.distinct())],
    )


def costar_centralities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree, triangle count, clustering coefficient and eigenvector centrality in the co-star network."""
    nodes, edges = _build_costar_graph(spark, data_dir)
    centrality = distributed_eigenvector_centrality(
        edges, EIGENVECTOR_ITERATIONS, EIGENVECTOR_TOLERANCE
    )
    local_metrics = materialize(local_measures(edges))
    # Connected nodes at least double their score each iteration, so isolated nodes go to 0 unless there are no edges.
    isolated_score = (
        F.pow(F.lit(nodes.count()), -0.5) if edges.isEmpty() else F.lit(0.0)
    )
    eigenvector = zero_below(F.coalesce("eigenvector", isolated_score), 1e-9).alias(
        "eigenvector"
    )
    metrics = nodes.join(
        local_metrics.join(centrality, ["graph", "node"]), ["graph", "node"], "left"
    )
    return metrics.select(
        F.col("node").alias("person_id"),
        "degree",
        "triangles",
        "clustering",
        eigenvector,
    ).fillna(0)


def costar_betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness in the co-star network, sampling enough random searches to meet the error bounds.

    The graph grows with the input, so it is always traversed with joins and never packed into a single row.
    """
    nodes, edges = _build_costar_graph(spark, data_dir)
    estimates = sampled_betweenness(
        edges, nodes.count(), seed=SEED, max_packed=0, **BETWEENNESS_ERRORS
    )
    return (
        nodes.join(estimates, "node", "left")
        .fillna(0)
        .select(F.col("node").alias("person_id"), "betweenness")
    )


def costar_closeness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's closeness and the co-star network's mean path length from neighbourhood sketches."""
    metrics = closeness(
        estimate_mean_distances(
            _read_cast_roles(spark, data_dir).withColumnRenamed("drama_id", "group"),
            seed=SEED,
        )
    )
    return metrics.withColumn(
        "avg_path_length", round_for_determinism("avg_path_length")
    ).withColumnRenamed("node", "person_id")
