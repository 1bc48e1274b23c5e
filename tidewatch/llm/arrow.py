"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 12 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices with at most ``most`` bytes of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(frame: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None, most: int = SLICE_BYTES) -> DataFrame:
    """Append columns computed from a text column, slice by slice, for every row.

    ``schema`` is the DDL of the new columns; a column of the frame with the
    same name (in any case) is replaced. ``compute`` gets the texts without
    nulls (a null is an empty text). ``keep`` names the columns of the frame
    to return (all by default), so that texts need not travel back.
    """
    new = StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    kept = [f for f in frame.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    out = StructType([*kept, *new])
    source = "_text_to_read"
    rows = frame.withColumn(source, frame[text]).select(*[f"`{f.name}`" for f in kept], source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, source, most):
            texts = pc.fill_null(part.column(source), "")
            columns = [part.column(i) for i in range(len(kept))] + compute(texts)
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return rows.mapInArrow(run, out)


class Words:
    """Words of a slice of texts: ``codes`` into ``vocabulary``, texts end at ``offsets``.

    A word is a maximal run of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        filled = (pc.binary_length(self.vocabulary).to_numpy(zero_copy_only=False) > 0)[codes] \
            if len(codes) else np.zeros(0, bool)
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.offsets = np.concatenate([[0], np.cumsum(filled, dtype=np.int64)])[ends]
        self.codes = codes[filled]

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the position of its text in the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.counts)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of the splitmix generator)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items; fewer items than that give none."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
        out ^= out >> np.uint64(32)
    return out


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of each run, one run after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
