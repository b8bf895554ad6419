"""Extract URL components. Crawled URLs are often malformed, so these functions never raise on bad input."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Optional scheme and user info, host without "www.", optional port, then the path and query string.
_URL_PATTERN = r"(?i)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL or bare hostname, or null if there is none."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def extract_path(url: Column | str) -> Column:
    """Return the path and query string of a URL."""
    return regexp_extract(url, _URL_PATTERN, 2)
