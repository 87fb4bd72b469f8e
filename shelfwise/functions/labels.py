"""Missing-value labels of the marketplace reports.

Spreadsheet-facing reports print a fixed label where a value could not be
read, and yes/no labels for flags.  Inside the engine missing values are
NULL and flags are booleans; :func:`to_labels` renders a report for people
and :func:`from_labels` reads such a report back into typed columns.

Counts whose missing value the reports print as ``0`` (Allegro rating and
review counts, purchases) are not labelled: a missing count is already 0
in the engine, so that direction is lossy by design.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNAVAILABLE = "无法获取"

# Label printed for a missing value, per marketplace and report column.
MISSING_LABELS = {
    "allegro": {
        "url": "No URL available",
        "product_id": "No_ID",
        "title": "No title available",
        "image_url": "No image available",
        "image_path": "No image downloaded",
        "price": UNAVAILABLE,
        "rating": UNAVAILABLE,
        "shop_name": UNAVAILABLE,
        "shop_url": UNAVAILABLE,
    },
    "amazon": {
        "title": "Title not found",
        "image_path": "图片URL未找到",
        "price_text": "未知",
        "rating": "None",
        "brand": "无品牌",
        "bsr_rank": "无排名",
        "category": "Unknow",
        "listed_text": "无上架时间",
        "bought_past_month": "",
    },
    "emag": {
        "url": "No URL available",
        "title": "No title available",
        "image_url": "No image available",
        "image_path": "No image downloaded",
        "price_text": "No price available",
        "rating_text": UNAVAILABLE,
        "review_count_text": UNAVAILABLE,
        "positive_rate": UNAVAILABLE,
    },
    "temu": {
        "title": "未查询到标题",
        "image_url": "图片URL缺失",
        "price_text": "未查询到价格",
        "purchase_text": "未查询到购买人数",
    },
}

# (true label, false label) of boolean report columns.
FLAG_LABELS = {
    "allegro": {"is_smart": ("是", "否")},
    "emag": {"in_stock": ("有存货", "无存货")},
}


def _render(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def to_labels(df: DataFrame, platform: str) -> DataFrame:
    """Render NULLs of labelled columns and booleans of flag columns as labels (string columns)."""
    labels = MISSING_LABELS[platform]
    flags = FLAG_LABELS.get(platform, {})
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in flags:
            yes, no = flags[f.name]
            out.append(F.when(c, F.lit(yes)).when(~c, F.lit(no)).alias(f.name))
        elif f.name in labels:
            out.append(F.coalesce(_render(c, f.dataType), F.lit(labels[f.name])).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def from_labels(df: DataFrame, platform: str, types: dict[str, T.DataType] | T.StructType | None = None) -> DataFrame:
    """Read a labelled report back: labels become NULL, flag labels booleans, text the given types.

    ``types`` maps column names to the types to restore (a schema works too);
    a value that does not parse as its type becomes NULL.
    """
    labels = MISSING_LABELS[platform]
    flags = FLAG_LABELS.get(platform, {})
    if isinstance(types, T.StructType):
        types = {f.name: f.dataType for f in types.fields}
    types = types or {}
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in flags:
            yes, no = flags[name]
            out.append(F.when(c == yes, F.lit(True)).when(c == no, F.lit(False)).alias(name))
            continue
        if name in labels:
            c = F.when(c == F.lit(labels[name]), F.lit(None).cast("string")).otherwise(c)
        target = types.get(name)
        if target is not None and not isinstance(target, T.StringType):
            c = c.try_cast(target)
        out.append(c.alias(name))
    return df.select(*out)
