"""Random forests trained with MLlib and converted to NumPy arrays so that they can be truncated and explained."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import new_checkpoint_path
from tallyloom.operators.batches import to_matrix
from tallyloom.sources.tables import small_table

ROWS_PER_PARTITION = 50_000


def prepare_mllib_input(
    examples: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    n_features: int,
    n_classes: int,
) -> DataFrame:
    """Convert ``vector`` and ``label`` to the ``features`` and ``label`` columns that MLlib expects.

    MLlib's sampling depends on partitioning and row order, so both are made deterministic. Setting the feature
    and class counts in the column metadata avoids the Spark jobs that would otherwise compute them.
    """
    partitioned_df = examples.repartition(
        n_rows // ROWS_PER_PARTITION + 1, *keys
    ).sortWithinPartitions(*keys)
    return partitioned_df.select(
        array_to_vector("vector").alias(
            "features", metadata={"ml_attr": {"num_attrs": n_features}}
        ),
        F.col("label")
        .cast("double")
        .alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        ),
    )


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. A row goes left if its ``feature`` is at most the ``threshold``.

    ``value`` is the fraction of a node's training rows in the target class. Leaves have ``left`` set to -1.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to a single-row DataFrame for saving."""
        index_fields = "roots array<bigint>, left array<bigint>, right array<bigint>, feature array<int>"
        return small_table(
            spark,
            [astuple(self)],
            f"{index_fields}, threshold array<double>, value array<double>, depth int",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Forest":
        """Deserialize a forest from the output of ``as_table``."""
        *arrays, depth = df.first()
        return cls(*map(np.array, arrays), depth)

    def cut(self, n_trees: int, max_depth: int) -> "Forest":
        """Truncate the forest to at most ``n_trees`` trees and ``max_depth`` levels.

        Trees are grown independently and top-down, so the result is a valid fit without retraining.
        """
        return replace(
            self, roots=self.roots[:n_trees], depth=min(max_depth, self.depth)
        )

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return the target class probability for each row of ``points``."""
        nodes = np.tile(self.roots, (len(points), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(points, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(
                self.left[nodes] < 0,
                nodes,
                np.where(goes_left, self.left[nodes], self.right[nodes]),
            )
        return self.value[nodes].mean(axis=1)

    def probability(self, vector_col: str = "vector") -> Column:
        """Return a column that applies ``predict`` to ``vector_col``."""

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_matrix(vectors)))

        return predict(vector_col)

    def leaves(self) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
        """Yield each leaf's contribution to the probability and the (low, high] range of each feature on its path."""
        stack = [(root, self.depth, {}) for root in self.roots]
        while stack:
            node, remaining_depth, ranges = stack.pop()
            if self.left[node] < 0 or not remaining_depth:
                yield self.value[node] / len(self.roots), ranges
                continue
            feature = self.feature[node]
            threshold = self.threshold[node]
            low, high = ranges.get(feature, (-np.inf, np.inf))
            stack.append(
                (
                    self.left[node],
                    remaining_depth - 1,
                    {**ranges, feature: (low, min(high, threshold))},
                )
            )
            stack.append(
                (
                    self.right[node],
                    remaining_depth - 1,
                    {**ranges, feature: (max(low, threshold), high)},
                )
            )


def fit_forest(
    train_df: DataFrame, classifier: RandomForestClassifier, label: int
) -> Forest:
    """Train on the output of ``prepare_mllib_input`` and return a forest that predicts the probability of ``label``.

    PySpark only exposes the tree nodes through the saved model, so it is written out and read back. Caching node
    IDs avoids traversing each tree from the root at every level and produces the same trees.
    """
    spark = train_df.sparkSession
    model_path = new_checkpoint_path(spark, "forest")
    classifier.fit(
        train_df, {classifier.cacheNodeIds: True, classifier.checkpointInterval: -1}
    ).save(model_path)
    node_schema = (
        "treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int, "
        "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
    )
    nodes = (
        spark.read.schema(node_schema)
        .parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
    )
    nodes = nodes.withColumns(
        {
            "feature": F.col("split.featureIndex"),
            "threshold": F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)),
        }
    )
    table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    columns = {
        name: table[name].to_numpy()
        for name in table.drop_columns(["split", "impurityStats"]).column_names
    }
    roots = np.flatnonzero(columns["id"] == 0)
    class_counts = to_matrix(table["impurityStats"])
    offsets = roots[columns["treeID"]]
    left, right = (
        np.where(columns[side] < 0, -1, offsets + columns[side])
        for side in ("leftChild", "rightChild")
    )
    value = class_counts[:, label] / np.maximum(class_counts.sum(axis=1), 1)
    return Forest(
        roots,
        left,
        right,
        columns["feature"],
        columns["threshold"],
        value,
        classifier.getMaxDepth(),
    )
