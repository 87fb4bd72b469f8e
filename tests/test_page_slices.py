"""Pages are parsed a few at a time, however many a task is sent at once."""

from __future__ import annotations

import pyarrow as pa

from shelfwise.operators.extract import SLICE_BYTES, page_slices


def test_slices_are_bounded_and_keep_every_row():
    half = "x" * (SLICE_BYTES // 2)
    pages = [half] * 5 + [None, "", half * 6, "a"] + ["b" * 1000] * 5000
    batch = pa.RecordBatch.from_pydict({"n": list(range(len(pages))), "html": pages})
    slices = list(page_slices([batch, batch.slice(0, 0)], "html"))
    assert [n for s in slices for n in s.column("n").to_pylist()] == list(range(len(pages)))
    for s in slices:
        assert sum(len(h or "") for h in s.column("html").to_pylist()) <= SLICE_BYTES or s.num_rows == 1
