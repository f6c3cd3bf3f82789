"""Helpers that the operators share: Arrow batches of texts cut into words,
ragged arrays, and intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from alertlake.session import run_folder

#: Columns that identify a document: ``doc_id`` alone may be NULL or repeat.
ROW_KEY = "row_key"

PART_BYTES = 12 << 20
TAKEN_AT_ONCE = 1 << 20


@dataclass
class Words:
    """The words of a batch of texts, cut at ASCII white space."""

    codes: np.ndarray  #: per word, its place in ``distinct``
    distinct: pa.Array  #: each different word once
    bounds: np.ndarray  #: text i holds words bounds[i] to bounds[i + 1]


def split_words(texts: pa.Array) -> Words:
    """Cut every text into words; white space is space and \\x09 to \\x0D."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    bounds -= bounds[0]
    filled = pc.greater(pc.binary_length(words), 0)
    if pc.all(filled).as_py() is False:  # white space at the ends of a text leaves empty words
        words = words.filter(filled)
        bounds = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))[bounds]
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary, bounds)


def word_hashes(distinct: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    words = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a common 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def take_ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs ``flat[starts[i] : starts[i] + lengths[i]]``. Works on about
    a million values at a time, as places take more memory than values."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    joined = np.empty(total, flat.dtype)
    cuts = np.searchsorted(ends, np.arange(TAKEN_AT_ONCE, total, TAKEN_AT_ONCE))
    done = first = 0
    for last in np.unique(np.append(cuts, len(ends))):
        if last > first:
            own, until = lengths[first:last], int(ends[last - 1])
            places = np.repeat(starts[first:last] - ends[first:last] + own, own)
            places += np.arange(done, until)
            joined[done:until] = flat[places]
            first, done = last, until
    return joined


def in_parts(batch: pa.RecordBatch, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``part_bytes``, to bound the memory
    of the work on it; a row larger than that is a part of its own."""
    rows = max(1, int(batch.num_rows * part_bytes / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_batches(frame: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``frame``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(work, in_parts(batch))

    return frame.mapInArrow(run, schema)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a key that is the same for rows of equal ``doc_id`` and text."""
    return docs.withColumn(ROW_KEY, F.xxhash64(F.col("doc_id"), F.col("text")))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``frame`` has it."""
    while name.lower() in map(str.lower, frame.columns):
        name += "_"
    return name


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to shared storage and read it back: later steps
    neither repeat its work nor depend on executors that held its parts."""
    path = run_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
