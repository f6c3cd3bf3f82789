"""Packing documents into fixed-length training sequences at a steady mixture.

Every source is a queue of tokens. The output is a row of windows of equal
size, and deficit round-robin fills each: a queue is credited with its share
of the window, is served as far as its credit goes, and carries what it is
still owed into the next window. So each window holds the sources in the
target proportions, to within one token a source.

As credit after any number of windows is a plain function of the shares, a
document's place follows from the number of tokens that its queue holds before
it. Tasks therefore need no common state: each counts its own tokens by queue,
prefix sums over these counts carry the deficits from partition to partition,
and every task then places its documents alone.

The largest sources have a queue each. In the queue of all others, the documents
of every source are spread evenly from end to end, so these sources too are
present throughout, to within a document. With queues of their own, they would
be owed less than a token a window, and their texts cut into single tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from alertlake.llm.batches import in_parts, saved
from alertlake.llm.bpe import load_bpe, read_definition

#: Sources with a queue of their own; smaller ones are spread over one more queue.
NAMED_SOURCES = 255
#: Stretches of that queue that are put in order separately.
STRETCHES = 1 << 16

COUNTED = "doc_id bigint, block int, number bigint, source string, source_start bigint, doc_tokens bigint, ids binary"
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, queue int"


@dataclass
class Phase:
    """A stretch of the output during which the same queues are served."""

    start: int  #: tokens in the output before it
    size: int  #: tokens in it
    served: list[int]  #: by queue, tokens served before it
    amounts: list[int]  #: by queue, tokens served in it
    before: list[int]  #: by queue, the amounts of the queues before


def plan_phases(totals: list[int], shares: list[float] | None = None) -> list[Phase]:
    """Phases that use up all queues. Without ``shares`` each queue gets its
    part of all tokens, and there is one phase. With them, a phase ends as a
    queue runs dry, and the rest keep their proportions to each other; queues
    of share 0 come last."""
    left, served, start, phases = list(totals), [0] * len(totals), 0, []
    while any(left):
        weights = [Fraction(s) if n else Fraction(0) for s, n in zip(shares or totals, left)]
        if not any(weights):
            weights = [Fraction(n) for n in left]
        ends = min(n / w for n, w in zip(left, weights) if w)
        amounts = [int(ends * w) for w in weights]
        before = [sum(amounts[:q]) for q in range(len(amounts))]
        phases.append(Phase(start, sum(amounts), served, amounts, before))
        served = [a + b for a, b in zip(served, amounts)]
        left = [a - b for a, b in zip(left, amounts)]
        start += sum(amounts)
    return phases


def place(phases: list[Phase], queue: int, begin: int, end: int, window: int) -> Iterator[tuple[int, int]]:
    """Where the tokens ``begin`` to ``end`` of a queue go: (place in the
    output, number of tokens), in order, one run per window."""
    for phase in phases:
        amount, before, size = phase.amounts[queue], phase.before[queue], phase.size
        at, last = max(0, begin - phase.served[queue]), min(amount, end - phase.served[queue])
        if at >= last:
            continue

        def edge(number: int) -> int:
            return min(max(number * window - phase.start, 0), size)

        def credit(tokens: int) -> int:
            return tokens * (before + amount) // size - tokens * before // size

        number = (phase.start + at * size // amount) // window
        while credit(edge(number)) > at:
            number -= 1
        while at < last:
            while credit(edge(number + 1)) <= at:
                number += 1
            opened, closed = edge(number), edge(number + 1)
            ahead = closed * before // size - opened * before // size  # tokens of the queues before, in this window
            run = min(last, credit(closed)) - at
            yield phase.start + opened + ahead + at - credit(opened), run
            at += run


def spread_sources(counted: DataFrame, starts: DataFrame) -> DataFrame:
    """``block``, ``number`` and ``begin``, the place in one common queue, of
    the documents of all sources in ``starts``, each source spread evenly."""
    sizes = starts.withColumn("total", F.sum("tokens").over(Window.partitionBy("source")))
    docs = counted.drop("doc_id", "ids").join(sizes, ["source", "block"])
    # A document stands where its source is as far on as the queue; sources differ
    # in which part of a document counts, or all single documents would meet halfway.
    part = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    at = (F.col("block_start") + F.col("source_start") + part * F.col("doc_tokens")) / F.col("total")
    docs = docs.select("block", "number", "doc_tokens", at.alias("at"), F.floor(at * STRETCHES).alias("stretch"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    lengths = docs.groupBy("stretch").agg(F.sum("doc_tokens").alias("length"))
    opened = lengths.select("stretch", F.coalesce(F.sum("length").over(before.orderBy("stretch")), F.lit(0)).alias("opened"))
    ahead = F.coalesce(F.sum("doc_tokens").over(before.partitionBy("stretch").orderBy("at", "block", "number")), F.lit(0))
    return docs.withColumn("ahead", ahead).join(opened, "stretch").select("block", "number", (F.col("opened") + F.col("ahead")).alias("begin"))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_token: int,
    sequence_tokens: int = 4096,
    window_sequences: int = 64,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Pack the tokens of ``text``, each text followed by ``end_token``, into
    sequences of ``sequence_tokens``; all but the last are full.

    ``shares`` gives target proportions by ``source``; sources that it leaves
    out follow when those are used up. Without it every window mirrors the
    whole table; sources beyond the NAMED_SOURCES largest do so to within a document. Returns one row per piece of a document: its ``start`` and
    ``length`` in the document's tokens, the tokens ``ids`` (unsigned
    little-endian 32-bit), ``doc_tokens``, and ``sequence_id`` and ``offset``
    of its place. NULL and empty texts are packed as their end token alone;
    a NULL ``source`` counts as an empty one; repeated rows are packed each.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = TaskContext.get().partitionId(), 0
        so_far = defaultdict(int)
        for batch in chain.from_iterable(map(in_parts, batches)):
            tokens, bounds = load_bpe(definition.value).encode_texts(batch.column("text"))
            ids = [np.append(tokens[a:b], np.uint32(end_token)).astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            starts, sizes = [], (np.diff(bounds) + 1).tolist()
            for s, size in zip(batch.column("source").to_pylist(), sizes):
                starts.append(so_far[s])
                so_far[s] += size
            columns = [batch.column("doc_id"), pa.array([block] * len(ids), pa.int32()), pa.array(range(number, number + len(ids)), pa.int64())]
            columns += [batch.column("source"), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
            number += len(ids)
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COUNTED.split(", ")])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), source.alias("source"))
    counted = saved(rows.mapInArrow(count, COUNTED), "packing")

    # One row per task and source; the sums over earlier tasks carry the deficits on.
    totals = counted.groupBy("source", "block").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(totals.withColumn("block_start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "packing")
    largest = starts.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy(F.desc("tokens"), "source").limit(NAMED_SOURCES)
    names = sorted({*(shares or ()), *(r["source"] for r in largest.collect())})
    queues = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "source string, queue int")
    starts = starts.join(F.broadcast(queues), "source", "left").withColumn("queue", F.coalesce("queue", F.lit(len(names))))
    sums = {r["queue"]: r["tokens"] for r in starts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    phases = plan_phases(
        [sums.get(q, 0) for q in range(len(names) + 1)], [shares.get(name, 0) for name in names] + [0] if shares else None
    )
    window = sequence_tokens * window_sequences

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(in_parts, batches)):
            pieces = []
            for row in batch.to_pylist():
                begin, at = row["begin"], 0
                for place_at, run in place(phases, row["queue"], begin, begin + row["doc_tokens"], window):
                    while run:
                        length = min(run, sequence_tokens - place_at % sequence_tokens)
                        ids = row["ids"][4 * at : 4 * (at + length)]
                        pieces.append((row["doc_id"], at, length, ids, row["doc_tokens"], *divmod(place_at, sequence_tokens), row["queue"]))
                        at, place_at, run = at + length, place_at + length, run - length
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), PIECE_TYPES)], PIECE_NAMES)

    # Spark broadcasts the starts only while they are small, and joins by shuffle beyond.
    named = starts.where(F.col("queue") < len(names)).select("source", "block", "queue", "block_start")
    begin = F.col("block_start") + F.col("source_start")
    placed = counted.join(named, ["source", "block"]).select("doc_id", "queue", begin.alias("begin"), "doc_tokens", "ids")
    if len(names) in sums:
        others = spread_sources(counted, starts.where(F.col("queue") == len(names)))
        others = counted.join(others, ["block", "number"]).withColumn("queue", F.lit(len(names)))
        placed = placed.unionByName(others.select(placed.columns))
    return placed.mapInArrow(lay_out, PIECES)


PIECE_NAMES = [c.split()[0] for c in PIECES.split(", ")]
PIECE_TYPES = [{"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in PIECES.split(", ")]
