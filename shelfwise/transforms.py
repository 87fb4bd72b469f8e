"""Column clean-up, filter and ordering steps as ``DataFrame -> DataFrame`` transforms.

These are the building blocks the marketplace jobs are made of, exposed
for product tables that did not come from HTML (older workbooks, other
crawlers): ``df.transform(with_purchase_count).transform(min_purchases)``.
Every step is built from native Column expressions; none raises on odd
text, and a value that cannot be read becomes NULL (or the stated default).

Where older workbooks were produced with lossy number reading, ``compat=True``
reproduces those values instead: the first run of ``\\d+(?:,\\d+)*`` for
counts and amounts (``1.234`` reviews -> 1, ``cena 1 299,00`` -> 1.0), the
leading ``\\d+(?:,\\d+)?`` for star ratings (``4.5 out of 5`` -> 4.0), the
third word after ``Visit the`` for brands, and the Polish
``(\\d+) ocen(y|i)? i (\\d+) recenz(ji|je)`` for rating counts.  Where the older
reading failed outright (a rank grouped with ``.``), both modes give the
corrected value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import numbers as N
from shelfwise.functions import urls as U
from shelfwise.functions.dates import listed_text, to_listed_date
from shelfwise.functions.labels import from_labels, to_labels
from shelfwise.functions.text import ustrip
from shelfwise.operators.images import with_image_status
from shelfwise.plans import allegro, amazon

__all__ = [
    "read_keywords", "read_keyword_markets", "read_image_files",
    "with_marketplace", "with_product_link", "attach_pages", "enrich", "attach_images",
    "with_purchase_count", "with_rating_counts", "with_allegro_amounts", "with_shop", "with_product_id",
    "with_absolute_url", "with_review_count", "with_star_rating", "with_brand", "with_sales_rank",
    "with_breadcrumb_category", "with_listed_text", "with_listed_date", "with_variant_count", "with_fulfilment",
    "with_monthly_purchases", "with_price", "with_stock_status", "to_labels", "from_labels",
    "valid_seeds", "min_purchases", "drop_delisted", "conform", "with_ordinal", "first_per_page", "concat_results",
]

# Patterns of the older, lossy number reading (compat=True).
COMMA_NUMBER = r"(\d+(?:,\d+)*)"
LEADING_STAR = r"^(\d+(?:,\d+)?)"
POLISH_COUNTS = r"(\d+) ocen(y|i)?(?: i (\d+) recenz(ji|je))?"
RANK_LINE_COMPAT = r"(?U)^(?:Nr\.|nº|n\.|#)?\s*(\d{1,3}(?:,\d{3})*(?:\.\d+)?)\s*(?:in|en)\s*(.*)"


def _found(col: Column, pattern: str, group: int = 1) -> Column:
    return F.when(col.isNotNull() & col.rlike(pattern), F.regexp_extract(col, pattern, group))


# ------------------------------------------------------------------ sources


def _sheet(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    return reader.load(path)


def read_keywords(spark: SparkSession, path: str, column: int = 2, fmt: str = "csv", strip: bool = True) -> DataFrame:
    """Keywords of a keyword sheet: the ``column``-th column (1-based) under the header row."""
    sheet = _sheet(spark, path, fmt)
    kw = F.col(f"`{sheet.columns[column - 1]}`").cast("string")
    return valid_seeds(sheet.select(kw.alias("keyword")), strip=strip)


def read_keyword_markets(spark: SparkSession, path: str, keyword_column: int = 2, country_column: int = 3, fmt: str = "csv") -> DataFrame:
    """(keyword, country) pairs of a keyword sheet, by 1-based column positions."""
    sheet = _sheet(spark, path, fmt)
    cols = sheet.columns
    pairs = sheet.select(
        F.col(f"`{cols[keyword_column - 1]}`").cast("string").alias("keyword"),
        F.col(f"`{cols[country_column - 1]}`").cast("string").alias("country"),
    )
    return valid_seeds(pairs, strip=False, columns=("keyword", "country"))


def read_image_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stored image files as (image_path, content): the file-folder form of the image table."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("image_path"), "content")


# ------------------------------------------------------------------ column clean-up


def with_purchase_count(
    df: DataFrame, rule: str = "digits", text: str = "purchase_text", out: str = "purchase_count", compat: bool = False
) -> DataFrame:
    """``digits``: first number (space-grouped digits joined; ``compat``: first digit run only);
    ``token``: first word if it is all digits.  0 when there is none."""
    if rule not in ("digits", "token"):
        raise ValueError(f"unknown rule {rule!r}")
    col = F.col(text)
    if rule == "token":
        value = allegro.purchase_count_first_token(col)
    elif compat:
        value = F.coalesce(_found(col, r"(\d+)").try_cast("long"), F.lit(0).cast("long"))
    else:
        value = allegro.purchase_count(col)
    return df.withColumn(out, value)


def with_rating_counts(df: DataFrame, text: str = "rating_comments", compat: bool = False) -> DataFrame:
    """Polish "N ocen i M recenzji" -> rating_count N, review_count M; an absent part is 0."""
    zero = F.lit(0).cast("long")
    if compat:
        ratings = F.coalesce(_found(F.col(text), POLISH_COUNTS, 1).try_cast("long"), zero)
        reviews = F.coalesce(F.nullif(_found(F.col(text), POLISH_COUNTS, 3), F.lit("")).try_cast("long"), zero)
    else:
        ratings, reviews = allegro.rating_counts(F.col(text))
    return df.withColumn("rating_count", ratings).withColumn("review_count", reviews)


def with_allegro_amounts(df: DataFrame, price: str = "price_label", rating: str = "rating_text", compat: bool = False) -> DataFrame:
    """Offer price from its ``cena ...`` label and rating, comma as decimal point."""
    if compat:
        amount = F.translate(_found(F.col(price), COMMA_NUMBER), ",", ".").try_cast("double").cast(T.DecimalType(12, 2))
        stars = F.translate(_found(F.col(rating), COMMA_NUMBER), ",", ".").try_cast("double")
    else:
        amount, stars = allegro.offer_price(F.col(price)), N.decimal_comma_double(F.col(rating))
    return df.withColumn("price", amount).withColumn("rating", stars)


def with_shop(df: DataFrame, name: str = "shop_name") -> DataFrame:
    """Shop URL from the shop name (NULL without one)."""
    return df.withColumn("shop_url", allegro.shop_url(F.col(name)))


def with_product_id(df: DataFrame, platform: str, url: str = "url", out: str = "product_id") -> DataFrame:
    """Allegro: text after the last ``-`` (query kept); eMAG: text after the last ``/``, cut at ``?``."""
    if platform == "allegro":
        value = U.after_last(F.col(url), "-")
    elif platform == "emag":
        value = F.substring_index(U.after_last(F.col(url), "/"), "?", 1)
    elif platform == "amazon":
        value = F.nullif(U.amazon_product_id(F.col(url)), F.lit(""))
    else:
        raise ValueError(f"unknown platform {platform!r}")
    return df.withColumn(out, value)


def with_absolute_url(df: DataFrame, base: str, col: str = "url") -> DataFrame:
    """Resolve links against ``base``; quotes around the link are removed first."""
    href = F.regexp_replace(F.col(col), r"^[\"']+|[\"']+$", "")
    return df.withColumn(col, U.resolve_url(href, base))


def with_review_count(df: DataFrame, text: str = "reviews_raw", compat: bool = False) -> DataFrame:
    if compat:
        value = F.regexp_replace(_found(F.col(text), COMMA_NUMBER), ",", "").try_cast("long")
    else:
        value = N.grouped_long(F.col(text))
    return df.withColumn("review_count", F.coalesce(value, F.lit(0).cast("long")))


def with_star_rating(df: DataFrame, text: str = "rating_raw", compat: bool = False) -> DataFrame:
    if compat:
        value = F.translate(_found(F.col(text), LEADING_STAR), ",", ".").try_cast("double")
    else:
        value = N.decimal_comma_double(F.col(text), anchored=True)
    return df.withColumn("rating", value)


def with_brand(df: DataFrame, text: str = "brand_raw", compat: bool = False) -> DataFrame:
    raw = F.col(text)
    if compat:
        value = (
            F.when(raw.startswith("Visit the"), F.try_element_at(F.split(raw, " "), F.lit(3)))
            .when(raw.contains("Brand:"), F.try_element_at(F.split(raw, ": "), F.lit(2)))
            .otherwise(raw)
        )
    else:
        value = amazon.brand_name(raw)
    return df.withColumn("brand", value)


def with_sales_rank(df: DataFrame, text: str = "rank_raw", compat: bool = False) -> DataFrame:
    """Rank and category from a sales-rank line, cut at its first ``(``."""
    line = ustrip(F.substring_index(F.col(text), "(", 1))
    pattern = RANK_LINE_COMPAT if compat else amazon.RANK_LINE
    ok = line.rlike(pattern)
    # a grouped rank the older reading could not convert ("1.234") reads as its digits in both modes
    rank = N.digits_only(F.regexp_extract(line, pattern, 1)).try_cast("long")
    return df.withColumn("bsr_rank", F.when(ok, rank)).withColumn("category", F.when(ok, F.regexp_extract(line, pattern, 2)))


def with_breadcrumb_category(df: DataFrame, links: str = "breadcrumbs", base: str = "https://www.amazon.com") -> DataFrame:
    """Percent-decoded third-from-last path piece of the last breadcrumb link, if its path has more than 3."""
    last = U.resolve_url(F.try_element_at(F.col(links), F.lit(-1)), base)
    path = F.regexp_extract(last, r"^(?:[A-Za-z]+://[^/]*)?([^?#]*)", 1)
    parts = F.split(path, "/")
    piece = F.try_element_at(parts, F.lit(-3))
    return df.withColumn("category", F.when(F.size(parts) > 3, F.try_url_decode(F.regexp_replace(piece, r"\+", "%2B"))))


def with_listed_text(df: DataFrame, candidates: str = "date_candidates") -> DataFrame:
    """First date-like text among the candidates, months put into English."""
    return df.withColumn("listed_text", listed_text(F.col(candidates)))


def with_listed_date(df: DataFrame, text: str = "listed_text") -> DataFrame:
    return df.withColumn("listed_date", to_listed_date(F.col(text)))


def with_variant_count(df: DataFrame, counts: list[tuple[str, str]]) -> DataFrame:
    """Product over variation blocks of max(li count, option count, 1); ``counts`` names each block's two columns."""
    one = F.lit(1).cast("long")
    total = reduce(lambda acc, pair: acc * F.greatest(F.coalesce(F.col(pair[0]), one), F.coalesce(F.col(pair[1]), one), one), counts, one)
    return df.withColumn("variant_count", total)


def with_fulfilment(df: DataFrame, text: str = "fulfiller_raw") -> DataFrame:
    """``FBA`` when the fulfiller text names Amazon (case-sensitive), else ``FBM``."""
    return df.withColumn("fulfilment", F.when(F.coalesce(F.col(text), F.lit("")).contains("Amazon"), F.lit("FBA")).otherwise(F.lit("FBM")))


def with_monthly_purchases(df: DataFrame, text: str = "bought_raw") -> DataFrame:
    """First integer, x1000 when K/k follows or when it is 1-49 (the older reading failed on these texts)."""
    return df.withColumn("bought_past_month", amazon.monthly_purchases(F.col(text)))


def with_price(df: DataFrame, text: str = "price_text", compat: bool = False) -> DataFrame:
    """Price text with its number ungrouped and a decimal point, and the number; ``compat`` swaps ',' for '.'."""
    if compat:
        return df.withColumn(text, F.translate(F.col(text), ",", "."))
    return df.withColumn("price", N.price_value(F.col(text))).withColumn(text, N.normalized_price_text(F.col(text)))


def with_stock_status(df: DataFrame, count: str = "stock_labels") -> DataFrame:
    """In stock exactly when the stock label was found at least once."""
    return df.withColumn("in_stock", F.coalesce(F.col(count), F.lit(0)) > 0)


# ------------------------------------------------------------------ filters and projections


def valid_seeds(df: DataFrame, strip: bool = True, columns: tuple = ("keyword",)) -> DataFrame:
    """Drop seeds with an empty part, optionally strip them, and keep each once."""
    cleaned = df.select(*[(ustrip(F.col(c)) if strip else F.col(c)).alias(c) for c in columns] + [c for c in df.columns if c not in columns])
    ok = reduce(lambda a, c: a & F.col(c).isNotNull() & (F.col(c) != ""), columns, F.lit(True))
    return cleaned.filter(ok).dropDuplicates(list(columns))


def min_purchases(df: DataFrame, minimum: int = 5, col: str = "purchase_count") -> DataFrame:
    return df.filter(F.col(col) >= minimum)


def drop_delisted(df: DataFrame, has_title: str = "has_title", has_price_block: str = "has_price_block") -> DataFrame:
    """Drop product pages that have neither a title nor a price block."""
    return df.filter(F.col(has_title) | F.col(has_price_block))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check required columns by name (raising if any is absent), then cast each to its type."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}; the table has {df.columns}")
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------ requests and joins


def with_marketplace(df: DataFrame, country: str = "country", out: str = "site") -> DataFrame:
    """Amazon site of a country code: ``US`` .com, ``UK`` .co.uk, otherwise ``amazon.`` + the lower-cased code."""
    return df.withColumn(out, U.amazon_site(F.col(country)))


def with_product_link(df: DataFrame, site: str = "site", product_id: str = "product_id", out: str = "url") -> DataFrame:
    """``{site}/dp/{product_id}``."""
    return df.withColumn(out, U.product_link(F.col(site), F.col(product_id)))


def attach_pages(requests: DataFrame, pages: DataFrame, url: str = "url") -> DataFrame:
    """Give each request its current page (inner join on the URL); requests without a page drop out.

    ``pages`` must hold one row per URL (see :func:`shelfwise.operators.pages.current_pages`).
    """
    return requests.join(pages, url)


def enrich(listings: DataFrame, details: DataFrame, how: str = "left", url: str = "url") -> DataFrame:
    """Add detail fields to each listing row by URL; detail columns win a name clash.

    ``details`` must hold one row per URL, so every listing row keeps exactly
    one row (``left``) or drops out when it has no details (``inner``).
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unknown join {how!r}")
    clash = [c for c in listings.columns if c in details.columns and c != url]
    return listings.drop(*clash).join(details, url, how)


def attach_images(rows: DataFrame, fetches: DataFrame, url: str = "image_url") -> DataFrame:
    """Add each row's image status (no_url, missing, corrupt, ok) from the latest successful fetch."""
    return with_image_status(rows, fetches, url)


# ------------------------------------------------------------------ ordering and sets


def with_ordinal(df: DataFrame, by: list[str], order: tuple = ("page_no", "pos"), out: str = "ordinal") -> DataFrame:
    """Number rows from 0 within ``by`` in ``order``.

    The window holds one group's rows; use it where a group is bounded
    (a keyword's cards over a fixed number of pages).
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def first_per_page(df: DataFrame, limit: int = 50, pos: str = "pos") -> DataFrame:
    """Keep the first ``limit`` rows of each page (``pos`` counts from 0)."""
    return df.filter(F.col(pos) < limit)


def concat_results(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a part are NULL; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
