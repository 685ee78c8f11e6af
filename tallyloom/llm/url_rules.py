"""URL allowlists and blocklists, applied through a Bloom filter cascade using only DataFrame functions.

A URL's lookup keys are the rules that could match it: every host suffix combined with every path prefix, limited to
the shapes (host label count and path length) present in the rule list. The keys of all URLs form the cascade's
universe, so every lookup is exact and the pages are never joined or shuffled.
"""

import json
import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.bloom_cascade import BloomCascade
from tallyloom.llm.documents import null_to_empty, materialize

ALLOW, BLOCK = "allow", "block"
# Keeps each cascade under 10 MB.
RULES_PER_CASCADE = 1_000_000

_RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"
_RULE_SHAPES_SCHEMA = "array<struct<n_labels: int, path_length: int>>"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: ColumnLike) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: ColumnLike) -> tuple[Column, Column]:
    """Extract a URL's host (with A-Z lowercased) and path. Both are empty if the URL is null or has no ``://``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    """
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(0, 1, 1, 1).select(F.inline(rows.cast(_RULES_SCHEMA)))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = null_to_empty("path")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    return rules.where(is_valid).select(
        F.concat("verdict", host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_rules(host: Column, path: Column, shapes: list[Row]) -> Column:
    """Generate all rules of the given shapes that would match a URL, as structs where higher precedence sorts last."""

    def build_candidates(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", host, F.lit("."), -shape["n_labels"]
        )
        rule = F.concat(domain, F.left(path, shape["path_length"])).alias("rule")
        precedence = F.length(rule).alias("length"), F.length(domain).alias(
            "host_length"
        )
        return F.array(
            *[
                F.struct(*precedence, F.lit(verdict).alias("verdict"), rule)
                for verdict in (ALLOW, BLOCK)
            ]
        )

    shapes_col = F.from_json(
        F.lit(json.dumps([shape.asDict() for shape in shapes])), _RULE_SHAPES_SCHEMA
    )
    return F.flatten(
        F.transform(
            F.filter(shapes_col, lambda shape: shape["path_length"] <= F.length(path)),
            build_candidates,
        )
    )


def _rule_key(rule: Column) -> Column:
    return F.concat(rule["verdict"], rule["rule"])


def _best_matching_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the highest-precedence rule matching each URL's ``host`` and ``path``, or null if none matches."""
    shapes = rules.select("n_labels", "path_length").distinct().collect()
    candidates = _candidate_rules(F.col("host"), F.col("path"), shapes)
    cascade = BloomCascade.build(
        rules, urls.select(F.explode(F.transform(candidates, _rule_key)).alias("key"))
    )
    return F.array_max(
        F.filter(candidates, lambda rule: cascade.contains(_rule_key(rule)))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule`` and the ``verdict``.

    ``rules`` has verdict, host and path columns. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest matching rule takes precedence, then the one with the longer host, then ``block``.
    If no rule matches (e.g. for a null URL), the rule is null and the verdict is ``default``.

    A null rule path is treated as empty. Rules with no host, an unknown verdict or a non-empty path without a leading
    slash are ignored, and duplicate rules count once. Duplicate pages are preserved, existing columns with the four
    output names are overwritten, and either input may be empty. Lists with more than ``rules_per_cascade`` rules are
    applied in multiple passes.
    """
    host, path = parse_host_and_path("url")
    urls = pages.select(
        F.struct("*").alias("row"),
        host.alias("host"),
        path.alias("path"),
        F.lit(None).alias("best"),
    )
    rules = _prepare_rules(rules)
    n_passes = max(math.ceil(rules.count() / rules_per_cascade), 1)
    for pass_index in range(n_passes):
        urls = materialize(urls) if pass_index else urls
        pass_rules = rules.where(F.pmod(F.hash("key"), n_passes) == pass_index)
        urls = urls.withColumn(
            "best", F.greatest("best", _best_matching_rule(urls, pass_rules))
        )
    verdict = F.coalesce("best.verdict", F.lit(default))
    row = F.col("row")
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": verdict,
    }
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return urls.select(row.alias("row")).select("row.*")
