"""Input table readers and staged Parquet tables for job output."""

import logging
import re
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.execution import as_table, run_concurrently, new_checkpoint_path
from tallyloom.sources.files import read_csv, write_csv

log = logging.getLogger(__name__)

_VERSION_DIR_PATTERN = re.compile(r"(\d{8})-(full|added|changed)")
_COMMIT_MARKER = "_COMPLETE"
_RETIRED_FILES = "_RETIRED"
# Semicolons inside quoted text or comments do not terminate a SQL statement.
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
_TRAILING_SEMICOLON_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?:[\s;]|{_COMMENT_PATTERN})*\Z",
    re.DOTALL,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def query_tables(spark: SparkSession, staging_dir: str, statement: str) -> DataFrame:
    """Run a SQL query against the tables staged under ``staging_dir``, referenced by directory name.

    The names are scoped to this query, so the session's views and tables are unaffected.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    entries = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    names = [entry.getPath().getName() for entry in entries]
    query_tokens = set(re.findall(r"\w+", statement.lower()))
    staged = {
        name: StagedTable(spark, f"{staging_dir}/{name}")
        for name in names
        if name.lower() in query_tokens
    }
    tables = {name: table.read() for name, table in staged.items() if table.exists()}
    if not tables:
        raise ValueError(
            f"The statement names none of the tables staged at {staging_dir}"
        )
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{staged_{name}}})" for name in tables
    )
    query = (
        _TRAILING_SEMICOLON_PATTERN.sub(r"\1", statement)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)",
        **{f"staged_{name}": df for name, df in tables.items()},
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from parameters or small model results, with a size known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _file_name_filter(names: Iterable[str]) -> Column:
    """Build a filter that prunes files at listing time. Spark-generated file names are unique and need no escaping."""
    return F.expr(
        "_metadata.file_name IN ({})".format(", ".join(f"'{name}'" for name in names))
    )


class StagedTable:
    """A versioned Parquet table with atomic writes that can be overwritten while it is being read.

    Each write goes to a new version directory and becomes visible once its commit marker exists. The current
    snapshot is the last committed full write plus later committed appends and changes, excluding files retired by
    a change. Files are never deleted, so a failure at any point leaves either the old or the new snapshot intact.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. A missing table is empty if a schema is set."""
        version_dirs = self._current_folders()
        if version_dirs:
            df = self._read_files(version_dirs)
            retired = self._retired_files(version_dirs)
            return df.where(~_file_name_filter(retired)) if retired else df
        if self.schema is None:
            raise FileNotFoundError(f"No table has been staged at {self.path}")
        return small_table(self.spark, [], self.schema)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._write(rows, "full", partition_by)
        return self.read()

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return the current snapshot."""
        if not self.exists():
            return self.replace(rows)
        log.warning("The table at %s exists already and was left as it is.", self.path)
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""
        self._write(rows, "added")

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` on ``keys``. This rewrites the whole table, so it is intended for summary tables."""
        self._write(
            self.read().join(rows, list(keys), "left_anti").unionByName(rows), "full"
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Atomically delete the rows that match ``keys_df`` on all of its columns. Null keys never match.

        Scans the key columns of the whole table, but rewrites only the files that contain a matching row.
        """
        if not self.exists():
            return
        df = self.read()
        keys_df = as_table(keys_df.distinct())
        file_keys_df = df.select(
            *keys_df.columns,
            F.substring_index("_metadata.file_path", "/", -2).alias("_file"),
        )
        matched_paths = (
            file_keys_df.join(keys_df, keys_df.columns, "left_semi")
            .select("_file")
            .distinct()
            .collect()
        )
        if not matched_paths:
            return
        parent_dirs, affected_files = zip(
            *(path.split("/") for (path,) in matched_paths)
        )
        if not all(map(_VERSION_DIR_PATTERN.fullmatch, parent_dirs)):
            raise ValueError(
                f"The table at {self.path} is partitioned; replace it as a whole"
            )
        retained_df = df.where(_file_name_filter(affected_files)).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self._write(retained_df.select(df.columns), "changed", retired=affected_files)

    def _read_files(self, version_dirs: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(*version_dirs)

    def _write_files(
        self, rows: DataFrame, version_dir: str, partition_by: Sequence[str]
    ) -> None:
        rows.write.partitionBy(*partition_by).parquet(version_dir)

    def _write_names(self) -> list[str]:
        root = self._hadoop_path(self.path)
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        return sorted(
            filter(
                _VERSION_DIR_PATTERN.fullmatch,
                (entry.getPath().getName() for entry in entries),
            )
        )

    def _current_folders(self) -> list[str]:
        version_dirs = []
        for name in reversed(self._write_names()):
            if self._files.exists(
                self._hadoop_path(f"{self.path}/{name}/{_COMMIT_MARKER}")
            ):
                version_dirs.append(f"{self.path}/{name}")
                if name.endswith("full"):
                    break
        return version_dirs

    def _retired_files(self, version_dirs: list[str]) -> list[str]:
        names = []
        for version_dir in (
            version_dir
            for version_dir in version_dirs
            if version_dir.endswith("changed")
        ):
            with closing(
                self._files.open(self._hadoop_path(f"{version_dir}/{_RETIRED_FILES}"))
            ) as stream:
                names += stream.readAllBytes().decode().split()
        return names

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        partition_by: Sequence[str] = (),
        retired: Sequence[str] = (),
    ) -> None:
        latest_version = max(
            (int(name.partition("-")[0]) for name in self._write_names()), default=0
        )
        version_dir = f"{self.path}/{latest_version + 1:08d}-{kind}"
        self._write_files(rows, version_dir, partition_by)
        if retired:
            with closing(
                self._files.create(self._hadoop_path(f"{version_dir}/{_RETIRED_FILES}"))
            ) as stream:
                stream.write("\n".join(retired).encode())
        self._files.create(self._hadoop_path(f"{version_dir}/{_COMMIT_MARKER}")).close()


class StagedCsvTable(StagedTable):
    """A staged table stored as CSV files with headers, for exports. Reading requires an explicit schema."""

    def _read_files(self, version_dirs: list[str]) -> DataFrame:
        return read_csv(self.spark, version_dirs, self.schema, multiline=True)

    def _write_files(
        self, rows: DataFrame, version_dir: str, partition_by: Sequence[str]
    ) -> None:
        write_csv(rows, version_dir)


class JobOutputs:
    """The output directory for a job's staged tables and reports."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.folder = output_dir or new_checkpoint_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` and return the new snapshot."""
        return StagedTable(self.spark, self.path(name), rows.schema).replace(rows)

    def report(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Overwrite the table ``name`` with a small model summary, written as a single file."""
        self.save(name, small_table(self.spark, rows, schema).coalesce(1))

    def save_once(self, name: str, rows: DataFrame) -> DataFrame:
        """Create the table ``name`` if it does not exist, and return the current snapshot."""
        return StagedTable(self.spark, self.path(name), rows.schema).create(rows)

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables concurrently and return their new snapshots."""
        return run_concurrently(
            self.spark, [partial(self.save, name, df) for name, df in tables.items()]
        )
