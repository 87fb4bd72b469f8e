"""shelfwise: marketplace product data on Spark.

Captured marketplace pages (Amazon country sites, Allegro, eMAG, Temu) are
turned into typed product tables: keyword seeds expand into page requests,
requests join the captured pages, listing and product pages are parsed into
records, locale-specific numbers and dates become typed columns, and
listings, details and images are joined into per-marketplace reports.

Everything is a lazy DataFrame; the only Python that runs on executors is
the HTML extraction in :mod:`shelfwise.operators.extract`.
"""

__version__ = "0.1.0"
