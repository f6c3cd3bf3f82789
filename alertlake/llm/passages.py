"""Removal of long passages that stand more than once in a corpus.

A passage is repeated if a window of ``window`` words also stands elsewhere.
Comparing all windows would move many times the text, so recompression first
finds where repeats can be. In each round every run of one symbol, and then
every pair of neighbours that a hash of their names puts together, becomes one
new symbol. Names are hashes of what they stand for, so all tasks name equal
things alike without a common dictionary. How a symbol came about depends only
on the words near it; each symbol carries that range. Equal windows therefore
hold equal symbols, and of those whose ranges lie inside a window, the one of
smallest fingerprint is its anchor. Only windows whose anchor stands more than
once are compared in full, by a 64-bit fingerprint of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from alertlake.llm.batches import ROW_KEY, map_batches, mixed, split_words, with_row_key, word_hashes

ROUNDS = 4
#: An odd factor and its inverse modulo 2**64, for fingerprints of word ranges.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
NONE = np.uint64(2**64 - 1)


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """For the symbols after all rounds, in order, the range of places that each
    one's being there depends on."""
    low = np.arange(len(names))
    high = low + 1
    for number in range(rounds):
        # Runs: where a run ends depends on both neighbours.
        new = np.concatenate(([True], names[1:] != names[:-1]))
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(names)))
        ends = starts + lengths - 1
        low, high = low[np.maximum(starts - 1, 0)], high[np.minimum(ends + 1, len(names) - 1)]
        names = np.where(lengths > 1, mixed(names[starts] + lengths.astype(np.uint64)), names[starts])

        # Pairs: a left symbol and the right one after it.
        right = (mixed(names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        joins = np.append(~right[:-1] & right[1:], False)
        joined = np.concatenate(([False], joins[:-1]))
        before, after = np.concatenate((low[:1], low[:-1])), np.append(high[1:], high[-1])
        # A lone right symbol depends on the one before it, a lone left one on the one after.
        low = np.where(joins | ~right, low, before)
        high = np.where(joins | ~right, after, high)
        names = np.where(joins, mixed(names * np.uint64(FACTOR) + np.append(names[1:], names[-1:])), names)
        names, low, high = names[~joined], low[~joined], high[~joined]
    return low, high


class Windows:
    """The windows of a batch of texts. Texts stand in one row with a gap after
    each, so that what depends on a gap is never inside a window."""

    def __init__(self, texts: pa.Array, window: int):
        words = split_words(texts)
        self.counts = np.diff(words.bounds)
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        places = np.arange(len(words.codes)) + text + 1
        names = np.zeros(len(words.codes) + len(self.counts) + 1, np.uint64)
        names[places] = word_hashes(words.distinct)[words.codes]
        begins = words.bounds[:-1] + np.arange(len(self.counts)) + 1

        in_text = places - begins[text]
        whole = in_text <= self.counts[text] - window
        self.text, self.start = text[whole], in_text[whole]  #: of each window
        self.places, self.window = places[whole], window

        factors = np.full(len(names), FACTOR, np.uint64)
        factors[0] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(names * np.cumprod(factors), dtype=np.uint64)))
        factors[1:] = INVERSE
        self.inverses = np.append(np.cumprod(factors), np.uint64(0))

        low, high = recompress(names)
        self.symbols = self.fingerprints(low, high)
        self.symbol_text = np.searchsorted(begins, low, "right") - 1
        first, end = np.searchsorted(low, self.places), np.searchsorted(high, self.places + window, "right")
        #: Of each window; NONE inside long repetitions, which hold no symbol.
        self.anchors = np.full(len(self.places), NONE, np.uint64)
        for step in range(int((end - first).max(initial=0))):
            at = first + step
            own = self.symbols[np.minimum(at, len(self.symbols) - 1)]
            self.anchors = np.minimum(self.anchors, np.where(at < end, own, NONE))

    def fingerprints(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Of the names from each low to its high; equal ranges agree."""
        return mixed((self.sums[high] - self.sums[low]) * self.inverses[low] + (high - low).astype(np.uint64))


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``row_key`` and ``starts``, the first words of the windows of a text
    that also stand elsewhere. ``docs`` has ``row_key`` and ``text``; whoever
    joins the result to the same ``docs`` shares this function's shuffle."""

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Windows(batch.column("text"), window)
        keys = batch.column(ROW_KEY).to_numpy()
        used = np.isin(found.symbols, np.unique(found.anchors[found.anchors != NONE]))
        # Texts with windows that have no anchor are named twice by their own key, and so looked at again.
        without = np.repeat(keys[np.unique(found.text[found.anchors == NONE])], 2)
        values = np.concatenate((found.symbols[used], mixed(without.view(np.uint64))))
        owners = np.concatenate((keys[found.symbol_text[used]], without))
        return pa.RecordBatch.from_arrays([signed(values), pa.array(owners)], ["anchor", ROW_KEY])

    times = F.count("*").over(Window.partitionBy("anchor"))
    shared = map_batches(docs, anchors, "anchor bigint, row_key bigint").withColumn("times", times).where("times > 1")
    shared = shared.groupBy(ROW_KEY).agg(F.collect_set("anchor").alias("anchors"))

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Windows(batch.column("text"), window)
        lists = batch.column("anchors")
        known = np.unique(lists.flatten().to_numpy().view(np.uint64))
        chosen = np.isin(found.anchors, known) | (found.anchors == NONE)
        values = found.fingerprints(found.places[chosen], found.places[chosen] + window)
        owners = batch.column(ROW_KEY).to_numpy()[found.text[chosen]]
        return pa.RecordBatch.from_arrays([signed(values), pa.array(owners), pa.array(found.start[chosen], pa.int32())], ["words", ROW_KEY, "start"])

    times = F.count("*").over(Window.partitionBy("words"))
    repeated = map_batches(docs.join(shared, ROW_KEY), windows, "words bigint, row_key bigint, start int").withColumn("times", times).where("times > 1")
    return repeated.groupBy(ROW_KEY).agg(F.collect_set("start").alias("starts"))


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take every word out that lies in a window of ``window`` words which also
    stands elsewhere in the table, in the same text or another; none of the
    copies stays. Words are cut at ASCII white space and compared as they are.

    Returns ``doc_id``, ``text`` (the words left, joined by one space),
    ``n_words`` and ``n_removed``. A NULL text has no words. Rows that repeat
    another row's ``doc_id`` and text are copies of it like any other.
    """
    rows = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    marked = rows.join(find_repeated_windows(rows, window), ROW_KEY, "left")

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed = [], [], []
        for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts")):
            words = text.split()
            counts.append(len(words))
            if starts.is_valid:
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, starts.values.to_numpy(), 1)
                np.add.at(covered, starts.values.to_numpy() + window, -1)
                words = [w for w, n in zip(words, np.cumsum(covered)) if not n]
            texts.append(b" ".join(words))
            removed.append(counts[-1] - len(words))
        columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text", "n_words", "n_removed"])

    return map_batches(marked, remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")
