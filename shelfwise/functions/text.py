"""String helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
USTRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, USTRIP_PATTERN, "")


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def url_host(url: Column) -> Column:
    """Lower-case host of a URL (no user info, no port); NULL if there is none.

    Taken by pattern rather than ``parse_url`` so that URLs holding raw
    spaces, as requested with unescaped keywords, still yield their host.
    """
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1)
    return F.lower(blank_to_null(host))


def url_site(url: Column) -> Column:
    """Scheme and host of a URL, as written (``https://www.amazon.de``)."""
    return blank_to_null(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1))


def first_number_text(col: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern``'s group, NULL when there is none."""
    found = F.regexp_extract(col, pattern, group)
    return F.when(col.isNotNull() & col.rlike(pattern), found)
