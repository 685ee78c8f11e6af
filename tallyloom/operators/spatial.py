"""Point-in-polygon join on a planar grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table
from tallyloom.functions.numbers import is_finite

# Approximate maximum number of grid cells that a polygon spans along each axis.
GRID_CELLS_PER_SIDE = 8


def _is_valid_polygon(rings: Column) -> Column:
    """Check that the polygon has at least one ring and that every ring is closed and has finite coordinates."""

    def is_valid_ring(ring: Column) -> Column:
        all_finite = F.forall(
            ring, lambda point: is_finite(point["x"]) & is_finite(point["y"])
        )
        return all_finite & (
            F.try_element_at(ring, F.lit(1)) == F.try_element_at(ring, F.lit(-1))
        )

    return (F.size(rings) > 0) & F.forall(rings, is_valid_ring)


def _edges(ring: Column) -> Column:
    """Return a ring's edges, each oriented from lower endpoint ``a`` to upper ``b`` regardless of winding order."""

    def orient_upward(p: Column, q: Column) -> Column:
        is_upward = p["y"] <= q["y"]
        return F.struct(
            F.when(is_upward, p).otherwise(q).alias("a"),
            F.when(is_upward, q).otherwise(p).alias("b"),
        )

    return F.zip_with(
        F.slice(ring, 1, F.size(ring) - 1),
        F.slice(ring, 2, F.size(ring) - 1),
        orient_upward,
    )


def _cell(coordinate: Column) -> Column:
    return F.floor(coordinate / F.col("_size"))


def _build_grid_index(
    polygons: DataFrame, attribute_cols: Sequence[str], boundary_col: str
) -> DataFrame:
    """Return one row per polygon and grid cell of its bounding box, with the edges that intersect that grid row."""
    vertices = F.flatten(boundary_col)
    bound_funcs = {"min": F.array_min, "max": F.array_max}
    bbox = {
        f"_{bound}_{axis}": func(vertices[axis])
        for axis in "xy"
        for bound, func in bound_funcs.items()
    }
    extent = F.greatest(
        F.col("_max_x") - F.col("_min_x"), F.col("_max_y") - F.col("_min_y")
    )
    row_edges = F.filter(
        "_edges",
        lambda edge: F.col("_row").between(
            _cell(edge["a"]["y"]), _cell(edge["b"]["y"])
        ),
    )
    return (
        polygons.where(_is_valid_polygon(F.col(boundary_col)))
        .withColumns({**bbox, "_edges": F.flatten(F.transform(boundary_col, _edges))})
        .where(extent > 0)
        .withColumn(
            "_size", F.pow(F.lit(2), F.ceil(F.log2(extent / GRID_CELLS_PER_SIDE)))
        )
        .withColumn(
            "_row",
            F.explode(F.sequence(_cell(F.col("_min_y")), _cell(F.col("_max_y")))),
        )
        .withColumn("_edges", row_edges)
        .withColumn(
            "_column",
            F.explode(F.sequence(_cell(F.col("_min_x")), _cell(F.col("_max_x")))),
        )
        .select(*attribute_cols, "_size", "_row", "_column", "_edges")
    )


def _is_inside(x: Column, y: Column) -> Column:
    """Test containment by casting a ray to the right (even-odd rule). Points on an edge or vertex are outside."""

    def cross_product(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        return (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])

    def intersects_ray(edge: Column) -> Column:
        return (edge["a"]["y"] <= y) & (y < edge["b"]["y"]) & (cross_product(edge) > 0)

    def is_on_edge(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        in_x_range = x.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"]))
        return y.between(a["y"], b["y"]) & in_x_range & (cross_product(edge) == 0)

    return (F.size(F.filter("_edges", intersects_ray)) % 2 == 1) & ~F.exists(
        "_edges", is_on_edge
    )


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, boundary_col: str = "boundary"
) -> DataFrame:
    """Join each point (``x, y``) to the polygons that strictly contain it.

    A boundary is a list of closed rings in the same planar coordinates as the points; additional rings are holes or
    disjoint parts. Each polygon is indexed on a grid whose cell size is a power of two scaled to its extent, so large
    and small polygons use a similar number of cells. Each point is looked up once per distinct cell size.
    """
    attribute_cols = [name for name in polygons.columns if name != boundary_col]
    grid_index = as_table(_build_grid_index(polygons, attribute_cols, boundary_col))
    x, y = F.col("x"), F.col("y")
    return (
        points.where(is_finite(x) & is_finite(y))
        .withColumn("_sizes", grid_index.agg(F.collect_set("_size")).scalar())
        .withColumn("_size", F.explode("_sizes"))
        .withColumns({"_row": _cell(y), "_column": _cell(x)})
        .join(grid_index, ["_size", "_row", "_column"])
        .where(_is_inside(x, y))
        .select(*points.columns, *attribute_cols)
    )
