"""Product ids from Amazon search and best-seller pages, in native regex.

Search results are the ``data-asin`` values of result ``div``s, read with the
pattern ``<div .*? data-asin="(.*?)".*?>(.*?)</div>`` (dot matches newline):
empty values are advert slots, repeats are kept, order is document order.
Best-seller pages list ``data-asin="XXXXXXXXXX"`` ids, of which the first
fifty count.  No Python runs here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEARCH_RESULT = r'(?s)<div .*? data-asin="(.*?)".*?>(.*?)</div>'
BESTSELLER_ASIN = r'data-asin="([A-Z0-9]{10})"'
_MARKER = 'data-asin="'


def _locate(substr: str, text: Column, start: Column) -> Column:
    return F.call_function("locate", F.lit(substr), text, start)


def bounded_search_html(html: Column) -> Column:
    """The page cut after the last place a search-result match can end.

    A match needs a later ``data-asin="``, so nothing after the first
    ``</div>`` that follows the last such attribute (past its closing quote
    and tag end) can be part of one; cutting there keeps the result and
    stops the pattern from rescanning a long page tail once per ``<div``.
    A page without the attribute becomes empty.
    """
    n = F.length(html)
    rpos = F.instr(F.reverse(html), _MARKER[::-1])
    start = n + F.lit(2) - rpos - F.lit(len(_MARKER))
    quote = _locate('"', html, start + F.lit(len(_MARKER)))
    close = _locate(">", html, quote + F.lit(1))
    end = _locate("</div>", html, close + F.lit(1))
    found = (quote > 0) & (close > 0) & (end > 0)
    return (
        F.when(html.isNull(), F.lit(None))
        .when(rpos == 0, F.lit(""))
        .when(found, F.substring(html, F.lit(1), end + F.lit(5)))
        .otherwise(html)
    )


def search_slots(html: Column) -> Column:
    """Every search-result match's ``data-asin`` value in order, adverts ('') included."""
    return F.regexp_extract_all(bounded_search_html(html), F.lit(SEARCH_RESULT), 1)


def search_hits(html: Column) -> Column:
    """Search-result product ids in order, adverts removed, repeats kept."""
    return F.filter(search_slots(html), lambda x: x != "")


def bestseller_asins(html: Column, limit: int | None = 50) -> Column:
    """Best-seller ids in document order, the first ``limit`` of them (repeats count)."""
    ids = F.regexp_extract_all(html, F.lit(BESTSELLER_ASIN), 1)
    return F.slice(ids, 1, limit) if limit else ids
