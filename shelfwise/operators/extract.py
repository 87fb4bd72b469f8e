"""Record extraction from captured pages: the one Python stage of every job.

A :class:`PageSpec` says what to take from a page: either one record per
page, or one record per *container* element, each field given by a CSS
selector and a mode.  :func:`extract` runs the spec over a DataFrame of
pages with ``mapInArrow`` (Arrow batches, one parse per page), drops the
``html`` column and returns only the carried columns plus the raw field
strings, lists and counts.  All typing and normalisation happens afterwards
in native Spark expressions.

Modes, applied to the elements the selector matches inside the scope (the
page, or the container):

``text``        joined text of the first match, stripped
``compact``     each text node of the first match stripped, joined with nothing
``node``        first text node directly inside a match
``deep``        first text node anywhere inside a match (its own text included)
``nodes``       all direct text nodes of all matches (array)
``deep_nodes``  all text nodes inside all matches (array)
``attr``        attribute ``attr`` of the first match (NULL if it lacks it)
``attrs``       attribute ``attr`` of every match that has it (array)
``count``       number of matches (long)
``exists``      whether anything matches (boolean)

A field with no selector applies the mode to the scope itself.  ``within``
narrows the scope first to the first element matching it (NULL, 0 or false
when there is none).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.operators import html as H

STRING_MODES = {"text", "compact", "node", "deep", "attr"}
LIST_MODES = {"nodes", "deep_nodes", "attrs"}
MODES = STRING_MODES | LIST_MODES | {"count", "exists"}


#: bytes of HTML that a task parses before it hands the records on
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Field:
    name: str
    selector: str | None = None
    mode: str = "text"
    attr: str | None = None
    within: str | None = None

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown mode {self.mode!r} for field {self.name!r}")
        if self.mode in ("attr", "attrs") and not self.attr:
            raise ValueError(f"field {self.name!r} needs an attribute name")
        for sel in (self.selector, self.within):
            if sel:
                H.compile_selector(sel)

    def spark_type(self) -> T.DataType:
        if self.mode in LIST_MODES:
            return T.ArrayType(T.StringType())
        if self.mode == "count":
            return T.LongType()
        if self.mode == "exists":
            return T.BooleanType()
        return T.StringType()

    def arrow_type(self) -> pa.DataType:
        if self.mode in LIST_MODES:
            return pa.list_(pa.string())
        if self.mode == "count":
            return pa.int64()
        if self.mode == "exists":
            return pa.bool_()
        return pa.string()


@dataclass(frozen=True)
class PageSpec:
    """Fields to take per page, or per container element when ``container`` is set."""

    fields: tuple = field(default_factory=tuple)
    container: str | None = None
    records_column: str = "records"

    def __post_init__(self):
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError(f"repeated field names in {names}")
        if self.container:
            H.compile_selector(self.container)

    def record_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type()) for f in self.fields])

    def arrow_record_type(self) -> pa.StructType:
        return pa.struct([pa.field(f.name, f.arrow_type()) for f in self.fields])


def _first(values):
    for v in values:
        return v
    return None


def _empty(mode: str):
    if mode == "count":
        return 0
    if mode == "exists":
        return False
    return [] if mode in LIST_MODES else None


def evaluate_field(scope: H.Node, f: Field):
    if f.within:
        inner = H.select(scope, f.within)
        if not inner:
            return _empty(f.mode)
        scope = inner[0]
    matches = H.select(scope, f.selector) if f.selector else [scope]
    mode = f.mode
    if mode == "count":
        return len(matches)
    if mode == "exists":
        return bool(matches)
    if mode == "text":
        return "".join(H.iter_texts(matches[0])).strip() if matches else None
    if mode == "compact":
        return "".join(t.strip() for t in H.iter_texts(matches[0])) if matches else None
    if mode == "node":
        return _first(t for m in matches for t in H.own_texts(m))
    if mode == "deep":
        return _first(t for m in matches for t in H.iter_texts(m))
    if mode == "nodes":
        return [t for m in matches for t in H.own_texts(m)]
    if mode == "deep_nodes":
        return [t for m in matches for t in H.iter_texts(m)]
    if mode == "attr":
        return matches[0].attrs.get(f.attr) if matches else None
    if mode == "attrs":
        return [m.attrs[f.attr] for m in matches if f.attr in m.attrs]
    raise ValueError(mode)


def evaluate(html: str | None, spec: PageSpec):
    """Apply ``spec`` to one page: a dict of fields, or a list of them per container."""
    root = H.parse(html)
    if spec.container:
        return [{f.name: evaluate_field(c, f) for f in spec.fields} for c in H.select(root, spec.container)]
    return {f.name: evaluate_field(root, f) for f in spec.fields}


def evaluate_or_report(html: str | None, spec: PageSpec) -> tuple:
    """(what :func:`evaluate` gives, NULL), or what an empty page gives and why this one can't be read."""
    try:
        return evaluate(html, spec), None
    except Exception as error:  # a page may hold anything; one of them must not end a job over millions
        return evaluate(None, spec), f"{type(error).__name__}: {error}"[:500]


def page_slices(batches: Iterable[pa.RecordBatch], html_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of HTML, so that a task's memory doesn't grow with the rows it is sent at once."""
    for batch in batches:
        begin = total = 0
        for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(html_col)), 0).to_pylist()):
            if row > begin and total + size > SLICE_BYTES:
                yield batch.slice(begin, row - begin)
                begin, total = row, 0
            total += size
        yield batch.slice(begin)


def extract_by_kind(pages: DataFrame, kind_col: str, specs: dict[str, PageSpec], html_col: str = "html") -> DataFrame:
    """Parse pages of several kinds in one pass over the table.

    ``kind_col`` names the spec of each row.  The result has, instead of ``html``, one column for every spec (a struct of
    its fields, or an array of them with a container), NULL on rows of other kinds, and ``fault``: why a page can't be
    read, NULL for all others.  A page that can't be read has the records of an empty page and costs no other row.
    """
    keep = [c for c in pages.columns if c != html_col]
    arrow = {k: pa.list_(s.arrow_record_type()) if s.container else s.arrow_record_type() for k, s in specs.items()}
    spark = [T.StructField(k, T.ArrayType(s.record_type()) if s.container else s.record_type()) for k, s in specs.items()]
    schema = T.StructType([pages.schema[c] for c in keep] + spark + [T.StructField("fault", T.StringType())])

    def run(batches):
        for batch in page_slices(batches, html_col):
            kinds = batch.column(kind_col).to_pylist()
            found = [evaluate_or_report(h, specs[k]) if k in specs else (None, None) for h, k in zip(batch.column(html_col).to_pylist(), kinds)]
            columns = [pa.array([record if own == k else None for (record, _), own in zip(found, kinds)], type=t) for k, t in arrow.items()]
            faults = pa.array([fault for _, fault in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + columns + [faults], names=[*keep, *arrow, "fault"])

    return pages.select(*keep, html_col).mapInArrow(run, schema)


def extract(pages: DataFrame, spec: PageSpec, keep: list[str] | None = None, html_col: str = "html") -> DataFrame:
    """Parse each row's page with ``spec``; ``html`` is consumed and never returned.

    Without a container the spec's fields become columns.  With a container
    they become one array-of-struct column (``spec.records_column``) holding
    the records in document order, so a later choice between captures of a
    URL moves one small row per capture; explode it with ``posexplode`` to
    number records from 0.  Select the page's inputs before calling: Catalyst
    does not prune columns through the Python stage.  A page that can't be read
    gives what an empty one gives; the extraction run (``plans.extraction``)
    reports such pages.
    """
    keep = [c for c in (keep if keep is not None else pages.columns) if c != html_col]
    source = pages.select(*keep, html_col)
    keep_fields = [source.schema[c] for c in keep]
    if spec.container:
        out_fields = [T.StructField(spec.records_column, T.ArrayType(spec.record_type()))]
        arrow_out = [pa.field(spec.records_column, pa.list_(spec.arrow_record_type()))]
    else:
        out_fields = [T.StructField(f.name, f.spark_type()) for f in spec.fields]
        arrow_out = [pa.field(f.name, f.arrow_type()) for f in spec.fields]
    schema = T.StructType(keep_fields + out_fields)

    def run(batches):
        for batch in page_slices(batches, html_col):
            htmls = batch.column(html_col).to_pylist()
            carried = [batch.column(c) for c in keep]
            parsed = [evaluate_or_report(h, spec)[0] for h in htmls]
            if spec.container:
                extracted = [pa.array(parsed, type=arrow_out[0].type)]
            else:
                extracted = [pa.array([p[f.name] for p in parsed], type=a.type) for f, a in zip(spec.fields, arrow_out)]
            yield pa.RecordBatch.from_arrays(carried + extracted, names=keep + [a.name for a in arrow_out])

    return source.mapInArrow(run, schema)
