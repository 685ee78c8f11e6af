"""Resolution of relative URLs against a base URL (RFC 3986, section 5)."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike

_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


class _UrlParts(NamedTuple):
    """URL components, including their delimiters. Missing components are empty strings."""

    scheme: Column
    host: Column
    path: Column
    query: Column
    fragment: Column


def _split(url: ColumnLike) -> _UrlParts:
    return _UrlParts(
        *[F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)]
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def resolve_url(base_url: ColumnLike, href: ColumnLike) -> Column:
    """Resolve ``href`` to an absolute URL. Returns null if it is relative and ``base_url`` lacks a scheme or host."""
    base, link = _split(base_url), _split(href)
    is_absolute = link.scheme != ""
    uses_link_host = is_absolute | (link.host != "")
    uses_base_path = ~uses_link_host & (link.path == "")
    base_dir = F.when(base.path == "", "/").otherwise(
        F.regexp_extract(base.path, "(?s).*/", 0)
    )
    path = F.when(uses_link_host | link.path.startswith("/"), link.path).otherwise(
        F.concat(base_dir, link.path)
    )
    resolved = F.concat(
        F.when(is_absolute, link.scheme).otherwise(base.scheme),
        F.when(uses_link_host, link.host).otherwise(base.host),
        F.when(uses_base_path, base.path).otherwise(_remove_dot_segments(path)),
        F.when(uses_base_path & (link.query == ""), base.query).otherwise(link.query),
        link.fragment,
    )
    return F.when(
        is_absolute | ((base.scheme != "") & (F.length(base.host) > len("//"))),
        resolved,
    )
