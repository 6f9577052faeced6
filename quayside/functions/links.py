"""Column expressions for web page URLs and input file URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    url_decode,
    when,
)


def resolve_link(link: Column, base_url: str) -> Column:
    """Resolve a link against ``base_url`` (scheme and host, no path) according to RFC 3986.

    Links that specify their own host are not normalized.
    """
    scheme = base_url.split(":", 1)[0]
    path = _remove_dot_segments(regexp_extract(link, "^/?([^?#]*)", 1))
    query_and_fragment = regexp_replace(link, "^[^?#]*", "")
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(f"{scheme}:"), link))
        .when(link == query_and_fragment, concat(lit(base_url), link))
        .otherwise(concat(lit(f"{base_url.rstrip('/')}/"), path, query_and_fragment))
    )


def relative_path(uri: Column, base_dir: str) -> Column:
    """Decode a percent-encoded file URI and return its path relative to the fully qualified ``base_dir``."""
    decoded = when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
    # A local file URI may start with either ``file:/`` or ``file:///``.
    return substr(
        replace(decoded, lit(":///"), lit(":/")), lit(len(base_dir.rstrip("/")) + 2)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = split(regexp_replace(path, r"(^|/)(\.\.?)\z", "$1$2/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
