"""Shared steps of the text operators: Arrow batches of texts, folds and narrow checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpointed, scratch_path


def texts_of(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Only the id, the text and the named columns, so that other columns can neither clash nor be read."""
    return documents.select(documents[id_col], documents[text_col], *(documents[c] for c in more))


def fold(id_col: str | Column, folds: int) -> Column:
    """The row's fold: CRC-32 of the id written as text, modulo ``folds``; a NULL id counts as empty text."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def map_batches(frame: DataFrame, schema: str, start: Callable[[], Callable[[pa.RecordBatch], list]], chars: int = 0) -> DataFrame:
    """Run a function over the Arrow batches of every partition.

    ``start`` runs once per task and returns the function, which gets a batch and returns the output
    columns in the order of ``schema``.  With ``chars`` a batch is cut into runs of rows whose texts (its second
    column) have about so many characters together, so that memory does not depend on the rows in a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist() if chars else ()
            for a, b in runs(lengths, chars) if chars else ((0, batch.num_rows),):
                if b > a:
                    columns = step(batch.slice(a, b - a))
                    yield pa.RecordBatch.from_arrays([_array(c) for c in columns], names=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return frame.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        return values.combine_chunks()
    return values if isinstance(values, pa.Array) else pa.array(values)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; NULL as empty."""
    return [x or b"" for x in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]


def runs(lengths: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` characters together; a longer text is a range of its own."""
    begin = total = end = 0
    for end, length in enumerate(lengths, 1):
        if total and total + length > size:
            yield begin, end - 1
            begin, total = end - 1, 0
        total += length
    if begin < end:
        yield begin, end


def kept(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """The frame of at most ``rows`` rows written once to the session's checkpoint folder, which survives the loss of executors."""
    return checkpointed(frame, rows)


def written(frame: DataFrame) -> DataFrame:
    """Like :func:`kept`, as compressed Parquet: for wide rows of which later steps read a few columns each."""
    path = scratch_path(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def id_type(frame: DataFrame, id_col: str) -> str:
    return frame.schema[id_col].dataType.simpleString()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all texts' UTF-8 bytes in order, where each text begins and the last ends); NULL counts as empty."""
    data = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
    return np.frombuffer(b"".join(data), np.uint8), np.append(0, ends)


def sample_by_class(rows: DataFrame, id_col: str, class_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each class at most, chosen by a hash of the id; NULL classes are left out.

    The classes are few (labels, languages), so their counts fit the driver.
    """
    rows = rows.filter(F.col(class_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect()}
    grain = 1_000_000
    keep = F.lit(grain)
    for value, n in counts.items():
        keep = F.when(F.col(class_col) == F.lit(value), F.lit(min(grain, grain * most // n))).otherwise(keep)
    return rows.filter(F.pmod(F.xxhash64(id_col), F.lit(grain)) < keep)


BLANKS = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
PLACES = np.random.default_rng(11).integers(1, 2**62, 64, np.uint64) | np.uint64(1)


def word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, text number, 64-bit code) of every word of the texts; equal words have equal codes in every process.

    Words are runs of anything but ASCII white space.
    """
    blank = BLANKS[data]
    begin = ~blank
    begin[1:] &= blank[:-1]
    inner = bounds[1:-1][bounds[1:-1] < len(data)]
    begin[inner] = ~blank[inner]
    starts = np.flatnonzero(begin)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    place = np.arange(starts[0], len(data))
    place -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    letters = data[starts[0] :].astype(np.uint64)
    letters += np.uint64(1)
    letters *= ~blank[starts[0] :]
    turns = place >> 6
    place &= 63
    weights = PLACES[place]
    if turns.any():
        weights += turns.astype(np.uint64) << np.uint64(7)
    weights *= letters
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))
    return starts, owner, np.add.reduceat(weights, starts - starts[0])


def spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several stretches of an array, one after the other."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
