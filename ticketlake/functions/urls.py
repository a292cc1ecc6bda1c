"""Extract URL components. Unlike ``parse_url``, these functions need no scheme and accept malformed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from ticketlake.functions.columns import ColumnOrName, as_column

# Schemes that are stripped before a URL is parsed.
WEB_SCHEMES = ("http://", "https://")
HOST_SCHEMES = ("android-app://", *WEB_SCHEMES)


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    stripped = as_column(url)
    for scheme in schemes:
        stripped = replace(stripped, lit(scheme))
    return stripped


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, including the port if present."""
    return regexp_extract(_strip_schemes(url, HOST_SCHEMES), r"\A[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first ``/`` and the query string. For a bare host, return the host."""
    stripped = _strip_schemes(url, WEB_SCHEMES)
    return when(
        stripped.rlike("[/?]"), regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded value after the first ``name=``, even within a longer name; null if absent or empty."""
    after_name = split_part(as_column(url), lit(f"{name}="), lit(2))
    return nullif(substring_index(after_name, "&", 1), lit(""))
