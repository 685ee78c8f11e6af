"""Text and binary file I/O. Readers use explicit schemas and detect compression from the file extension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import evaluate_once
from tallyloom.sources import schemas

# By default Spark reads both an empty field and "" as null. With a custom null marker, an empty field
# stays null and "" is read as an empty string. The marker itself is never written.
_UNUSED_NULL_MARKER = "\x00\uffff\x00"


def write_csv(df: DataFrame, path: str, sep: str = ",", **options: object) -> None:
    """Write CSV files with headers to a new directory. All values round-trip exactly through ``read_csv``."""
    df.write.options(
        header=True,
        sep=sep,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **options,
    ).csv(path)


def csv_dialect(sep: str) -> dict[str, str]:
    """Return the Spark CSV options for parsing the output of ``write_csv``."""
    return {"sep": sep, "escape": '"', "nullValue": _UNUSED_NULL_MARKER}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    sep: str = ",",
    multiline: bool = False,
    **options: object,
) -> DataFrame:
    """Read CSV files with headers. Malformed values become null and their rows are kept.

    Set ``multiline`` if values may span lines. Spark then cannot split the files, so each is read by a single task;
    ``read_split_csv`` does not have this limitation.
    """
    reader = spark.read.schema(schema).options(
        header=True, multiLine=multiline, **csv_dialect(sep)
    )
    return reader.options(**options).csv(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files, keeping only the fields in ``schema``."""
    return spark.read.schema(schema).json(path)


def read_aligned_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless, whitespace-delimited text. Blank lines are skipped."""
    lines = spark.read.text(path).select(
        evaluate_once(F.regexp_extract_all("value", F.lit(r"\S+"), 0)).alias("cells")
    )
    fields = enumerate(StructType.fromDDL(schema))
    return lines.where(F.size("cells") > 0).select(
        [
            F.get("cells", index).try_cast(field.dataType).alias(field.name)
            for index, field in fields
        ]
    )


def read_whole_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file into a single ``file_name, text`` row."""
    return spark.read.text(path, wholetext=True).select(
        file_name().alias("file_name"), F.col("value").alias("text")
    )


def read_labelled_files(
    spark: SparkSession, input_dir: str, extensions: Sequence[str], label_pattern: str
) -> DataFrame:
    """Recursively read files matching ``extensions``, returning one ``file_name, label, content`` row per file.

    The label is extracted from the file name using the first capture group of ``label_pattern``.
    """
    path_glob = "*{" + ",".join(extensions) + "}"
    df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=path_glob, recursiveFileLookup=True)
        .load(input_dir)
    )
    label = F.regexp_extract(file_name(), label_pattern, 1)
    return df.select(file_name().alias("file_name"), label.alias("label"), "content")


def read_node_link(spark: SparkSession, path: str) -> DataFrame:
    """Read node-link JSON graphs, one per file, whose links reference nodes by index.

    Returns ``file_name``, the ``source`` and ``target`` node structs and the link's ``value``. Indices are
    resolved within each document to avoid a shuffle; an out-of-range index resolves to null.
    """
    graphs = spark.read.schema(schemas.NODE_LINK).json(path, multiLine=True)

    def resolve_endpoints(link: Column) -> Column:
        endpoints = [
            F.get("nodes", link[field].try_cast("int")).alias(field)
            for field in ("source", "target")
        ]
        return F.struct(*endpoints, link["value"].alias("value"))

    return graphs.select(
        file_name().alias("file_name"),
        F.inline(F.transform("links", resolve_endpoints)),
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI, preserving literal plus signs."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def _input_path_segment(index_from_end: int) -> Column:
    """Return one decoded segment of the input file's path, which Spark reports as a URI."""
    return percent_decode(
        F.substring_index(
            F.substring_index("_metadata.file_path", "/", -index_from_end), "/", 1
        )
    )


def file_name() -> Column:
    """Return the name of each row's input file."""
    return _input_path_segment(1)


def input_folder_name() -> Column:
    """Return the parent directory name of each row's input file."""
    return _input_path_segment(2)
