"""Trimming, casing, splitting and normalising text."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyloom.functions.columns import ColumnLike, as_column


def strip(text: ColumnLike) -> Column:
    """Remove outer white space of every kind; ``trim`` removes spaces only."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def match_key(name: ColumnLike) -> Column:
    """The form in which names are compared: without case and outer white space."""
    return F.lower(strip(name))


def capitalize(text: ColumnLike) -> Column:
    """First character in upper case, all others in lower case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def title_case(text: ColumnLike) -> Column:
    """Capitalize every run of letters, so ``mary-ann o'neil`` becomes ``Mary-Ann O'Neil``."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(runs, capitalize), "")


def person_match_key(name: ColumnLike) -> Column:
    """A ``match_key`` that a name keeps when it is put in title case, which changes a leading dotless i or sharp s."""
    is_ascii = F.length(name) == F.octet_length(name)
    return match_key(F.when(is_ascii, as_column(name)).otherwise(title_case(name)))


def split_comma_separated(text: ColumnLike) -> Column:
    """The entries of a comma-separated list, without their outer spaces."""
    return F.transform(F.split(text, ","), lambda entry: F.trim(entry))


def path_piece(url: ColumnLike, position: int) -> Column:
    """The n-th ``/``-separated piece, counting empty ones; null if it is missing or empty."""
    return F.nullif(F.split_part(url, F.lit("/"), F.lit(position)), F.lit(""))


def season_episode(code: ColumnLike) -> Column:
    """The ``season`` and ``episode`` numbers in text such as ``S3E7``."""
    pattern = r"(?i)S(\d+)\s*E(\d+)"
    season, episode = (
        F.regexp_extract(code, pattern, group).try_cast("int") for group in (1, 2)
    )
    return F.struct(season.alias("season"), episode.alias("episode"))


def like_any(text: ColumnLike, patterns: Sequence[str]) -> Column:
    """Whether the whole text matches one of several SQL ``LIKE`` patterns."""
    return reduce(or_, [as_column(text).like(pattern) for pattern in patterns])


@F.arrow_udf(StringType())
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def strip_accents(text: ColumnLike) -> Column:
    """Decompose canonically and drop the non-spacing marks."""
    return F.regexp_replace(_normalize_nfd(text), r"\p{Mn}+", "")


def normalize_sentence(text: ColumnLike) -> Column:
    """Reduce lower-case text to ``a-z`` and ``.!?``, with a space before each mark and for anything else."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(text, r"[.!?]", " $0"), r"[^a-z.!?]+", " ")
    )
