"""Removal of lines that several documents share.

Lines are dealt to tasks by ranges of their hash, and within a task sorted by
hash, document and place. One pass over this order sees each line's first
document first and marks all later ones. A line so common that its rows fill
several tasks, or that the border between two tasks cuts, is settled afterwards:
each of these tasks names the first document it saw, and the smallest of them
keeps the line. What comes back is a
compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from alertlake.llm.batches import ROW_KEY, map_batches, saved, unused_name, with_row_key

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
LINES = "hash_high bigint, hash_low bigint, doc_id bigint, row_key bigint, line int"
#: Documents without an id come after all others.
NO_ID = 2**63 - 1


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """What makes lines equal: the line without white space around it, A-Z in
    lower case; None for lines shorter than ``least_chars`` code points."""
    key = line.strip(WHITE_SPACE)
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode()) < least_chars):
        return None
    return key.lower()


def hash_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row per line of ``text`` that is long enough: its 128-bit hash, the
    document, and its number in the text."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, numbers, counts = [], [], []
        for text in batch.column("text").to_pylist():
            before = len(numbers)
            for number, line in enumerate((text or b"").split(b"\n")):
                key = line_key(line, least_chars)
                if key is not None:
                    digests.append(xxhash.xxh3_128_digest(key))
                    numbers.append(number)
            counts.append(len(numbers) - before)
        hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        rows = np.repeat(np.arange(batch.num_rows), counts)
        columns = [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch.column("doc_id").take(pa.array(rows)), batch.column(ROW_KEY).take(pa.array(rows))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int32())], [c.split()[0] for c in LINES.split(", ")])

    rows = with_row_key(docs).select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), ROW_KEY, F.col("text").cast("binary"))
    return map_batches(rows, hashed, LINES)


def mark_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash and document, return those whose document isn't
    the first with that hash, and all rows of the hash that the task begins
    with, marked ``open``, as an earlier task may hold its first document. The
    first row of the last hash is returned as open too, for the tasks after."""
    opening = last = holder = None  # (hash_high, hash_low) of the task's first row; (hash_high, hash_low, first document) of the last
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.concatenate(([last is None or (high[0], low[0]) != last[:2]], (np.diff(high) != 0) | (np.diff(low) != 0)))
        opening = opening or (high[0], low[0])
        begins = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        first = np.where(begins < 0, doc[0] if last is None else last[2], doc[begins])
        last = high[-1], low[-1], first[-1]
        if begins[-1] >= 0:
            holder = batch.slice(begins[-1], 1)
        is_open = (high == opening[0]) & (low == opening[1])
        chosen = is_open | (doc != first)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(is_open)], [*batch.schema.names, "open"]).filter(pa.array(chosen))
    if holder is not None and last[:2] != opening:
        yield pa.RecordBatch.from_arrays([*holder.columns, pa.array([True])], [*holder.schema.names, "open"])


def pack_bitmap(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compressed bitmaps with 0 for the lines of a list and 1 for the others;
    lines past the end are kept."""
    maps = []
    for numbers in batch.column("lines").to_pylist():
        bits = np.ones(max(numbers) // 8 * 8 + 8, np.uint8)
        bits[numbers] = 0
        maps.append(zlib.compress(np.packbits(bits).tobytes(), 1))
    return pa.RecordBatch.from_arrays([batch.column(ROW_KEY), pa.array(maps, pa.binary())], [ROW_KEY, "keep"])


def find_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``row_key`` and ``keep`` of each document that loses lines: a compressed
    bitmap with 0 for every line of ``text`` that also stands in a document of
    smaller ``doc_id``. Rows of one ``doc_id`` are one document and
    don't compete for lines; a NULL ``doc_id`` comes last."""
    lines = saved(hash_lines(docs, least_chars), "lines")
    order = ["hash_high", "hash_low", "doc_id", "row_key", "line"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    later = saved(ranges.mapInArrow(mark_later, f"{LINES}, open boolean"), "lines")
    # At most two hashes a task: the owners of lines that reach over tasks.
    owners = later.where("open").groupBy("hash_high", "hash_low").agg(F.min("doc_id").alias("owner"))
    settled = later.where("open").join(owners, ["hash_high", "hash_low"]).where("doc_id != owner")
    dropped = later.where("NOT open").select(ROW_KEY, "line").unionByName(settled.select(ROW_KEY, "line"))
    by_document = dropped.groupBy(ROW_KEY).agg(F.collect_set("line").alias("lines"))
    return map_batches(by_document, pack_bitmap, "row_key bigint, keep binary")


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """All columns of ``docs``, with the lines of ``text`` that documents of
    smaller ``doc_id`` also have taken out, and ``n_lines`` (before) and
    ``n_dropped``. Lines under ``least_chars`` code points stay. A NULL text
    stays NULL and counts as one empty line. Columns of these names are
    replaced."""
    rows = docs.drop("n_lines", "n_dropped", ROW_KEY)
    carried = rows.columns
    bitmap = unused_name(rows, "line_bitmap")
    bitmaps = find_repeated_lines(docs, least_chars).withColumnRenamed("keep", bitmap)
    marked = with_row_key(rows).join(bitmaps, ROW_KEY, "left").select(*carried, bitmap)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n_lines, n_dropped = batch.column("text").to_pylist(), [], []
        for i, keep_map in enumerate(batch.column(bitmap).to_pylist()):
            lines = (texts[i] or "").split("\n")
            n_lines.append(len(lines))
            n_dropped.append(0)
            if keep_map:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep_map), np.uint8))
                kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
                texts[i] = "\n".join(kept)
                n_dropped[-1] = len(lines) - len(kept)
        columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
        counts = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.RecordBatch.from_arrays([*(columns[c] for c in carried), *counts], [*carried, "n_lines", "n_dropped"])

    schema = [*(f"`{c}` {t}" for c, t in rows.dtypes), "n_lines bigint", "n_dropped bigint"]
    return map_batches(marked, keep, ", ".join(schema))
