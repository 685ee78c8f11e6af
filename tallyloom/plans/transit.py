"""Transit networks: graph loading, centrality, shortest paths and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import run_concurrently, materialize
from tallyloom.functions.numbers import ratio_or_zero
from tallyloom.operators.graphs.communities import detect_communities
from tallyloom.operators.graphs.directed import directed_reachability
from tallyloom.operators.graphs.eigenvector import eigenvector_centrality
from tallyloom.operators.graphs.paths import (
    edge_betweenness,
    hop_distances,
    path_totals,
)
from tallyloom.operators.graphs.structure import (
    degrees,
    ego_edges,
    local_measures,
    with_ends,
)
from tallyloom.operators.joins import co_membership_pairs
from tallyloom.sources import schemas
from tallyloom.sources.files import read_csv, read_node_link
from tallyloom.sources.tables import read_table

EIGENVECTOR_ITERATIONS = 100
DEGREE_BINS = 6
COMMUNITY_LEVELS = 2

_OUTPUT_COLUMN_NAMES = {
    "graph": "network_id",
    "node": "station",
    "a": "station_a",
    "b": "station_b",
}


def load_edge_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load simple graphs from semicolon-delimited edge lists. Duplicate edges keep the last row's transit line."""
    links = read_csv(spark, source_dir, schemas.TRANSIT_LINKS, sep=";", multiline=True)
    return (
        with_ends(links, "start_station", "stop_station")
        .groupBy("network_id", "a", "b")
        .agg(
            *[F.max_by(name, "row_no").alias(name) for name in ("line_no", "color")],
            F.count("*").alias("n_rows"),
        )
        .withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
    )


def load_node_link_graphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load node-link files named ``<network_id>.json`` as an edge table with each endpoint's name and value."""
    return read_node_link(spark, source_dir).select(
        F.substring_index("file_name", ".", 1).try_cast("bigint").alias("network_id"),
        *[
            F.col(end)[field].alias(f"{end}_{field}")
            for field in ("name", "value")
            for end in ("source", "target")
        ],
        F.col("value").alias("link_value"),
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    links = with_ends(
        read_table(spark, data_dir, "transit_links"), "start_station", "stop_station"
    )
    return materialize(
        links.select(F.col("network_id").alias("graph"), "a", "b").distinct()
    )


def _compute_station_metrics(edges: DataFrame) -> DataFrame:
    return local_measures(edges).join(
        path_totals(edges, degrees(edges)), ["graph", "node"]
    )


def transit_centralities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's degree, closeness, betweenness and eigenvector centrality and clustering coefficient."""
    edges = _edges(spark, data_dir)
    station_metrics, eigenvector_scores = run_concurrently(
        spark,
        [
            lambda: _compute_station_metrics(edges),
            lambda: eigenvector_centrality(edges, EIGENVECTOR_ITERATIONS),
        ],
    )
    graph_sizes = (
        degrees(edges).groupBy("graph").agg((F.count("*") - 1.0).alias("others"))
    )
    n_other_nodes = F.col("others")
    return (
        station_metrics.join(eigenvector_scores, ["graph", "node"])
        .join(graph_sizes, "graph")
        .select(
            "graph",
            "node",
            F.col("degree").cast("int"),
            (F.col("degree") / n_other_nodes).alias("degree_centrality"),
            ((F.col("reach") - 1) ** 2 / (n_other_nodes * F.col("distance_sum"))).alias(
                "closeness"
            ),
            ratio_or_zero("dependency", n_other_nodes * (n_other_nodes - 1)).alias(
                "betweenness"
            ),
            "eigenvector",
            "clustering",
        )
        .withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
    )


def transit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per network with its size, degree statistics, mean path length and mean clustering."""
    edges = _edges(spark, data_dir)
    degree = F.col("degree")
    min_degree = F.col("min_degree")
    max_degree = F.col("max_degree")
    degree_ranges = (
        degrees(edges)
        .groupBy("graph")
        .agg(F.min(degree).alias("min_degree"), F.max(degree).alias("max_degree"))
    )
    scaled_degree = ratio_or_zero(
        DEGREE_BINS * (degree - min_degree), max_degree - min_degree
    )
    degree_bin = F.least(F.floor(scaled_degree), F.lit(DEGREE_BINS - 1))
    return (
        _compute_station_metrics(edges)
        .join(degree_ranges, "graph")
        .groupBy(F.col("graph").alias("network_id"))
        .agg(
            F.count("*").alias("n_nodes"),
            (F.sum(degree) / 2).cast("bigint").alias("n_edges"),
            # `reach` is the size of a station's connected component, so 1 / reach sums to 1 per component.
            F.round(F.sum(1 / F.col("reach"))).cast("bigint").alias("n_components"),
            (F.avg(degree) / 2).alias("edges_per_node"),
            F.min(degree).cast("int").alias("min_degree"),
            F.max(degree).cast("int").alias("max_degree"),
            F.avg(degree).alias("avg_degree"),
            F.array(*[F.count_if(degree_bin == i) for i in range(DEGREE_BINS)]).alias(
                "degree_histogram"
            ),
            (F.sum("distance_sum") / F.sum(F.col("reach") - 1)).alias(
                "avg_path_length"
            ),
            F.avg("clustering").alias("avg_clustering"),
        )
    )


def transit_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances between all connected pairs of stations in each network."""
    return hop_distances(_edges(spark, data_dir)).withColumnsRenamed(
        _OUTPUT_COLUMN_NAMES
    )


def transit_ego(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ego network: all edges among the station and its neighbours."""
    return ego_edges(_edges(spark, data_dir)).withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def transit_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge betweenness (shortest paths per link) to find the links whose closure would disrupt most."""
    return (
        edge_betweenness(_edges(spark, data_dir))
        .drop("component")
        .withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
    )


def transit_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two levels of communities per network by removing the highest-betweenness edges (Girvan-Newman)."""
    return detect_communities(
        _edges(spark, data_dir), COMMUNITY_LEVELS
    ).withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def transit_directed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's in/out-degree, upstream/downstream reachability and strongly connected component."""
    links = read_table(spark, data_dir, "transit_links").select(
        "network_id", "start_station", "stop_station"
    )
    reachability = directed_reachability(
        materialize(links.toDF("graph", "a", "b").where("a != b").distinct())
    )
    degree_casts = {
        name: F.col(name).cast("int") for name in ("in_degree", "out_degree")
    }
    return reachability.withColumns(degree_casts).withColumnsRenamed(
        _OUTPUT_COLUMN_NAMES
    )


def transit_line_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each network's bipartite line-station graph onto lines, counting shared stations per pair."""
    endpoints = F.stack(
        F.lit(2), "start_station", F.lit(True), "stop_station", F.lit(False)
    ).alias("station", "is_start")
    station_lines = (
        read_table(spark, data_dir, "transit_links")
        .select("network_id", "color", endpoints)
        .dropna()
        .groupBy("network_id", "station", "color")
        .agg(F.max("is_start").alias("is_start"))
        .select("network_id", "station", F.struct("color", "is_start").alias("line"))
    )
    return (
        co_membership_pairs(station_lines, ["network_id", "station"], "line")
        .groupBy(
            "network_id",
            F.col("a.color").alias("color_a"),
            F.col("b.color").alias("color_b"),
        )
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("count_if(a.is_start AND b.is_start)").alias("n_shared_starts"),
        )
    )
