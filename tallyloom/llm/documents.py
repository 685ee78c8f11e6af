"""Shared helpers for the corpus operators: document keys and materialization of intermediate results."""

from weakref import WeakSet

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import as_table, session_setting
from tallyloom.functions.columns import ColumnLike, as_column

DOC_KEYS = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version bigint"

_MAX_LONG = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Spark only closes a batch after it exceeds this limit, so the limit is set slightly below 1 MB.
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "960k"

_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def null_to_max_long(number: ColumnLike) -> Column:
    """Cast to bigint and replace null with the maximum bigint value."""
    return F.coalesce(as_column(number).cast("bigint"), F.lit(_MAX_LONG))


def null_to_empty(text: ColumnLike) -> Column:
    """Cast to string and replace null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct and add the ``DOC_KEYS`` columns used as join keys for results.

    ``doc`` is the ``doc_id`` with nulls sorted last. ``version`` is a hash of the text that distinguishes rows with
    the same id. Nesting prevents name collisions between the caller's columns and intermediate columns.
    """
    version = F.xxhash64(null_to_empty("text"))
    return docs.select(
        null_to_max_long("doc_id").alias("doc"),
        version.alias("version"),
        F.struct("*").alias("row"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEYS`` columns and ``text``, replacing null text with the empty string."""
    return with_doc_keys(docs).select(
        *DOC_KEYS, null_to_empty("row.text").alias("text")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory and let Spark clean up its upstream shuffle files.

    This limits an operator's disk usage to that of its largest step rather than the sum of all steps. During the
    write, Arrow batches are capped at about 1 MB because a Python worker retains the memory of its largest batch. A
    DataFrame returned by this function is not written again.
    """
    if df in _materialized_dfs:
        return df
    with session_setting(df.sparkSession, *_SHUFFLE_CLEANUP_CONF), session_setting(
        df.sparkSession, *_ARROW_BATCH_SIZE_CONF
    ):
        _materialized_dfs.add(table := as_table(df))
    return table
