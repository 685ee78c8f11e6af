"""Catalog tables laid out for bucketed joins and partition-level updates.

Every write goes to a new directory, and the catalog location is updated once the files are complete. Readers therefore
never see a partially written partition, an update can read from the table it modifies, and no file is ever deleted.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.execution import as_table, estimate_scan_task_count

log = logging.getLogger(__name__)

MAX_BUCKETS = 1 << 16
# Right-side rows for hot keys are broadcast up to this limit; above it, Spark shuffles and splits those keys.
MAX_BROADCAST_ROWS = 10_000

_SCAN_TASKS_PER_BUCKET = 2
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec: within each ``partition`` value, rows are hashed into ``n_buckets`` and sorted by ``key``."""

    key: str
    n_buckets: int
    partition: str | None = None


def choose_bucket_count(df: DataFrame) -> int:
    """Return a power-of-two bucket count sized for the larger side of a join. Use the same count for both sides."""
    return min(
        1 << (estimate_scan_task_count(df) // _SCAN_TASKS_PER_BUCKET - 1).bit_length(),
        MAX_BUCKETS,
    )


def _text(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


class NamedTable:
    """A bucketed Parquet table registered as ``name`` or ``database.name``. Concurrent writers are not supported.

    The catalog entry outlives the session only if the catalog is backed by a metastore.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._sql_name = ".".join(map(_quote_identifier, name.split(".")))

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._sql_name)

    def read(self) -> DataFrame:
        """Read the table. The partition column comes last."""
        return self.spark.table(self._sql_name)

    def layout(self) -> BucketLayout:
        """Return the bucket layout recorded in the catalog."""
        columns = self.spark.catalog.listColumns(self._sql_name)
        bucket_cols = [column.name for column in columns if column.isBucket]
        partition_cols = [column.name for column in columns if column.isPartition]
        if len(bucket_cols) != 1 or len(partition_cols) > 1:
            raise ValueError(
                f"The table {self.name} needs one bucket key and at most one partition column"
            )
        return BucketLayout(
            bucket_cols[0], int(self._details()["Num Buckets"]), *partition_cols
        )

    def replace(self, df: DataFrame, layout: BucketLayout, base_dir: str) -> None:
        """Overwrite the table with ``df``, writing the data files under ``base_dir``."""
        if table_exists := self.exists():
            self._own_folder()
        with self._written(df, layout, f"{base_dir}/{uuid.uuid4().hex}") as temp_table:
            if table_exists:
                self.spark.sql(f"DROP TABLE {self._sql_name}")
            self.spark.sql(
                f"ALTER TABLE {temp_table._sql_name} RENAME TO {self._sql_name}"
            )

    def create(self, df: DataFrame, layout: BucketLayout, base_dir: str) -> None:
        """Create the table from ``df`` if it does not exist."""
        if self.exists():
            log.warning("The table %s exists already and was left as it is.", self.name)
        else:
            self.replace(df, layout, base_dir)

    def replace_partitions(self, batch_df: DataFrame) -> list[str]:
        """Overwrite the partitions present in ``batch_df`` and return their partition values as strings.

        Other partitions are neither read nor written. Rows with a null partition value are skipped.
        Partitions are committed one at a time; after a failure, reapply the batch to complete the overwrite.
        """
        layout = self._partitioned_layout()
        return self._swap_in(
            batch_df.where(F.col(layout.partition).isNotNull()), layout
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` on ``keys``, rewriting only the affected partitions."""
        layout = self._partitioned_layout()
        updates_df = as_table(updates_df)
        matched_df = self.read().join(updates_df, list(keys), "left_semi")
        retained_df = self.read().join(updates_df, list(keys), "left_anti")
        self._rewrite(
            matched_df.unionByName(updates_df),
            retained_df.unionByName(updates_df),
            layout,
        )

    def delete(self, condition: Column) -> None:
        """Delete rows where ``condition`` is true, rewriting only the affected partitions."""
        retained_df = self.read().where(~condition.eqNullSafe(True))
        self._rewrite(
            self.read().where(condition), retained_df, self._partitioned_layout()
        )

    def join(
        self,
        other: "NamedTable",
        how: str = "inner",
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Run an inner, left, semi or anti join on the bucket key. Identically bucketed tables need no shuffle.

        Each bucket is processed by one task and cannot be split. Hot keys, which have more rows than an average bucket,
        are therefore joined separately, in as many tasks as they need. There are always fewer hot keys than buckets.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"Unsupported join {how!r}")
        layout = self.layout()
        left = self.read()
        right = other.read()
        key_skew_df = left.groupBy(layout.key).agg(
            (F.count("*") > left.count() / layout.n_buckets).alias("_is_hot")
        )
        if not (hot_keys := [key for key, _ in key_skew_df.where("_is_hot").collect()]):
            return left.join(right, layout.key, how)
        is_hot = F.coalesce(
            F.col(layout.key).isin(hot_keys),
            F.isnull(layout.key) & F.lit(None in hot_keys),
        )
        hot_right_df = as_table(right.where(is_hot).dropna(subset=layout.key))
        if hot_right_df.count() <= max_broadcast_rows:
            hot_joined_df = left.where(is_hot).join(
                F.broadcast(hot_right_df), layout.key, how
            )
        else:
            hot_joined_df = as_table(left.where(is_hot)).join(
                hot_right_df, layout.key, how
            )
        return left.where(~is_hot).join(right, layout.key, how).union(hot_joined_df)

    def _details(self) -> dict[str, str]:
        return {
            name: value
            for name, value, _ in self.spark.sql(
                f"DESCRIBE EXTENDED {self._sql_name}"
            ).collect()
        }

    def _own_folder(self) -> str:
        details = self._details()
        if details.get("Type") != "EXTERNAL":
            raise ValueError(
                f"{self.name} is a view or a managed table, whose files Spark would delete"
            )
        return details["Location"]

    def _partitioned_layout(self) -> BucketLayout:
        if not (layout := self.layout()).partition:
            raise ValueError(
                f"The table {self.name} has no partitions; replace it as a whole"
            )
        return layout

    @contextmanager
    def _written(
        self, df: DataFrame, layout: BucketLayout, output_dir: str
    ) -> Iterator["NamedTable"]:
        """Write ``df`` to ``output_dir`` and yield it as a temporary table, since bucketing needs ``saveAsTable``."""
        temp_table = NamedTable(self.spark, f"{self.name}_{uuid.uuid4().hex}")
        partition_cols = [layout.partition] if layout.partition else []
        # Rebalancing produces one file per partition and bucket, or several if a hot key skews the bucket.
        bucketed = df.withColumn(
            "_bucket", F.pmod(F.hash(layout.key), layout.n_buckets)
        )
        writer = (
            bucketed.hint("rebalance", *partition_cols, "_bucket")
            .drop("_bucket")
            .write.partitionBy(*partition_cols)
        )
        writer.bucketBy(layout.n_buckets, layout.key).sortBy(layout.key)
        try:
            writer.saveAsTable(temp_table._sql_name, "parquet", path=output_dir)
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table._sql_name}")

    def _swap_in(self, df: DataFrame, layout: BucketLayout) -> list[str | None]:
        output_dir = f"{self._own_folder()}-{uuid.uuid4().hex}"
        values = []
        typed_df = df.select(
            *[
                df[_quote_identifier(field.name)].cast(field.dataType)
                for field in self.read().schema
            ]
        )
        with self._written(typed_df, layout, output_dir) as temp_table:
            partition_dirs = [
                name
                for (name,) in self.spark.sql(
                    f"SHOW PARTITIONS {temp_table._sql_name}"
                ).collect()
            ]
        for partition_dir in partition_dirs:
            value = unquote(partition_dir.partition("=")[2])
            values.append(None if value == _NULL_PARTITION else value)
            partition_spec = self._partition(layout, values[-1])
            location = _text(f"{output_dir}/{partition_dir}")
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {partition_spec} LOCATION {location}"
            )
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} {partition_spec} SET LOCATION {location}"
            )
        return values

    def _rewrite(
        self, changed_df: DataFrame, result_df: DataFrame, layout: BucketLayout
    ) -> None:
        """Overwrite the partitions in ``changed_df`` with their rows from ``result_df``, dropping any left empty."""
        partition_col = F.col(layout.partition).cast("string")
        affected_values = [
            value for (value,) in changed_df.select(partition_col).distinct().collect()
        ]
        is_affected = F.coalesce(
            partition_col.isin(affected_values),
            partition_col.isNull() & F.lit(None in affected_values),
        )
        for empty_partition in set(affected_values) - set(
            self._swap_in(result_df.where(is_affected), layout)
        ):
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} DROP IF EXISTS {self._partition(layout, empty_partition)}"
            )

    @staticmethod
    def _partition(layout: BucketLayout, value: str | None) -> str:
        return f"PARTITION ({_quote_identifier(layout.partition)} = {_text(value)})"
