"""Groups of near-duplicate documents.

A document is the set of its shingles, runs of a few words. One hash gives each
shingle a value; the value range is cut into bins, and the smallest value of
each bin makes the signature. Empty bins borrow from full ones by a hash of
their own, so that every document fills all bins. Bands of bins are hashed into
buckets, where similar documents meet.

A bucket doesn't compare all its members. It links each to one centre, and is
done once all of them turn out to belong together. Where groups stay apart, it
goes on with a few more centres a round, for as long as many of the compared pairs
turn out to be linked.
So the number of comparisons grows with the number of documents, not with the
square of a bucket. Members that are still apart then are settled by their rarest
shingles: with all shingles in one order, rarest first, two sets that are alike
share one near the start of both, and only such pairs are compared. A sketch of each set rules out most pairs that can't be
linked, and no others; the rest are compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from alertlake.llm.batches import ROW_KEY, map_batches, mixed, saved, split_words, with_row_key, word_hashes

#: Two sets that share four fifths meet in no band about once in 200,000 times.
BANDS, BAND_BINS = 40, 6
BINS = BANDS * BAND_BINS
BIN_EDGES = np.array([-(-i * 2**64 // BINS) for i in range(BINS)], np.uint64)
#: Documents without an id come after all others.
NO_ID = 2**63 - 1

#: Members of a bucket that meet all its others in one round.
CENTRES = 16
#: Share of a round's pairs below which the rarest shingles settle what is still apart.
LEAST_LINKED = 0.1
#: Cells in which shingles are counted to tell the rare ones.
RARITY_CELLS = 1 << 20
#: Links that one task joins at once; they take it about 100 MB.
TASK_LINKS = 1_000_000
#: 64-bit words of a set's parities.
PARITY_WORDS = 8
SKETCH = pa.struct([("size", pa.int64()), *((f"p{i}", pa.int64()) for i in range(PARITY_WORDS))])

SIGNED = "doc_id bigint, row_key bigint, n_shingles bigint, set_high bigint, set_low bigint, bands array<bigint>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The different shingles of each text as sorted 64-bit hashes. A text of
    fewer words than ``width`` is one shingle, a text without words has none.
    A-Z are lower-cased."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    names = mixed(word_hashes(words.distinct))[words.codes]
    hashes = names.copy()
    for n in range(1, width):
        hashes[: len(names) - n] = mixed(hashes[: len(names) - n] * np.uint64(31) + names[n:])
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(hashes[a : b - width + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for name in names[a:b]:
                short = mixed(short * np.uint64(31) + name)
            sets.append(short)
    return sets


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of each bin of a sorted set; an empty bin takes that
    of the first full bin that a sequence of hashes of its number names."""
    at = np.searchsorted(values, BIN_EDGES)
    full = np.diff(np.append(at, len(values))) > 0
    source = np.arange(BINS)
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        donors = (mixed((empty + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = full[donors]
        source[empty[found]] = donors[found]
        empty = empty[~found]
    return values[at[source]]


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One bucket for each band of a set's signature."""
    bins = signature(values).reshape(BANDS, BAND_BINS)
    hashes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for n in range(BAND_BINS):
        hashes = mixed(hashes * np.uint64(31) + bins[:, n])
    return hashes.view(np.int64)


def sign_documents(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit fingerprint of the set, and its buckets."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), width)
        prints = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
        bands = pa.array([band_hashes(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
        columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), bands]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], [c.split()[0] for c in SIGNED.split(", ")])

    rows = with_row_key(docs).select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), ROW_KEY, "text")
    return map_batches(rows, sign, SIGNED)


def span_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one task by one a node, to the smallest node that it
    reaches over them."""
    links = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    ends = np.concatenate((links["a"].to_numpy(), links["b"].to_numpy()))
    nodes, places = np.unique(ends, return_inverse=True)
    one, other = places[: len(links)], places[len(links) :]
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other]))
        while (root != root[root]).any():
            root = root[root]
    hangs = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[hangs]), pa.array(nodes[root[hangs]])], ["a", "b"])


def hang_on_smallest(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on its smallest one, then the
    smaller ones. Repeated, this leaves all nodes on the smallest of their component."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    small = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
    return small.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links``
    (columns a, b; nodes in no link are left out).

    Tasks of up to TASK_LINKS links first join what they hold. Where it takes
    more than one, shuffles join the rest, in rounds until nothing changes."""
    edges, before = links, None
    while True:
        tasks = -(-edges.count() // TASK_LINKS)
        edges = saved(edges.coalesce(max(tasks, 1)).mapInArrow(span_links, "a bigint, b bigint"), "components")
        if tasks <= 1:
            break
        edges = saved(hang_on_smallest(edges), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets share ``percent`` of their union."""
    first = sets.withColumnsRenamed({"node": "a", "shingles": "first"})
    second = sets.withColumnsRenamed({"node": "b", "shingles": "second"})

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = []
        for one, other in zip(batch.column("first").to_pylist(), batch.column("second").to_pylist()):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            at = np.minimum(np.searchsorted(one, other), len(one) - 1)
            common = int((one[at] == other).sum())
            linked.append(100 * common >= percent * (len(one) + len(other) - common))
        return batch.select(["a", "b"]).filter(pa.array(linked))

    return map_batches(pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second"), compare, "a bigint, b bigint")


def parities(values: np.ndarray) -> np.ndarray:
    """Deal a set's values to PARITY_WORDS * 64 cells; a bit for each cell that
    holds an odd number of them."""
    odd = np.bincount((values % np.uint64(PARITY_WORDS * 64)).astype(np.int64), minlength=PARITY_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(one: Column, other: Column, percent: int) -> Column:
    """False only for sets that can't share ``percent`` of their union: every
    bit in which their parities differ stands for a value that one set lacks."""
    differ = sum((F.bit_count(one[f"p{i}"].bitwiseXOR(other[f"p{i}"])) for i in range(PARITY_WORDS)), F.lit(0))
    both = one["size"] + other["size"]
    return 100 * (both - differ) >= percent * (both + differ)


def count_shingles(sets: DataFrame) -> np.ndarray:
    """How many ``sets`` have a shingle in each of RARITY_CELLS cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_CELLS, np.int64)
        for batch in batches:
            for values in batch.column("shingles").to_pylist():
                np.add.at(counts, np.frombuffer(values, np.uint64) % np.uint64(RARITY_CELLS), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    table = sets.select("shingles").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_CELLS, np.int64)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def pair_by_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of ``nodes`` (node, component) that may be linked and
    are of different components.

    Sets of sizes m and n are linked if they share s = percent * (m + n) /
    (100 + percent) shingles or more. In any common order, the first that they
    share then has at least s - 1 others after it in both. Rarest first, few
    other pairs share one so early."""
    wanted = sets.join(nodes, "node")
    counts = sets.sparkSession.sparkContext.broadcast(count_shingles(wanted))

    def first_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, places, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
        for packed in batch.column("shingles").to_pylist():
            own = np.frombuffer(packed, np.uint64)
            order = np.lexsort((own, counts.value[own % np.uint64(RARITY_CELLS)]))
            # Linked sets share at least ``percent`` of the larger one.
            values.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]])
            places.append(np.arange(len(values[-1])))
            sizes.append(len(own))
        rows = np.repeat(np.arange(batch.num_rows), [len(v) for v in values[1:]])
        after = np.array(sizes, np.int64)[rows] - np.concatenate(places)
        columns = [pa.array(np.concatenate(values).view(np.int64)), batch.column("node").take(pa.array(rows)), batch.column("component").take(pa.array(rows))]
        columns += [pa.array(np.array(sizes, np.int64)[rows]), pa.array(after)]
        return pa.RecordBatch.from_arrays(columns, ["shingle", "node", "component", "size", "remain"])

    schema = "shingle bigint, node bigint, component bigint, size bigint, remain bigint"
    first = saved(map_batches(wanted.select("node", "component", "shingles"), first_shingles, schema), "rare")
    # The smaller set of a pair has its first common shingle earlier still.
    early = (100 + percent) * F.col("remain") >= 2 * percent * F.col("size")
    held = first.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max(early).alias("early"))
    held = held.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n"), F.max("early").alias("early"))
    first = saved(first.join(held.where("early AND n > 1").select("shingle", "main"), "shingle"), "rare")

    # One of each pair is outside the component that has the shingle most often.
    one, other = first.where("component != main").alias("one"), first.alias("other")
    shared = percent * (F.col("one.size") + F.col("other.size"))
    met = (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.component") != F.col("other.component"))
    met &= ((100 + percent) * F.col("one.remain") >= shared) & ((100 + percent) * F.col("other.remain") >= shared)
    met &= (F.col("other.component") == F.col("other.main")) | (F.col("one.node") < F.col("other.node"))
    pairs = one.join(other, met).select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()
    sketches = sets.select("node", "sketch")
    pairs = pairs.join(sketches.toDF("a", "first"), "a").join(sketches.toDF("b", "second"), "b")
    return pairs.where(may_link(F.col("first"), F.col("second"), percent)).select("a", "b")


def link_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all nodes that are linked. ``members`` has
    the ``bucket`` and ``node`` of buckets with several nodes, the node's
    ``place`` in the bucket, and its ``sketch`` for ``may_link``."""
    components, met = None, 0

    def waiting() -> DataFrame:
        # Former centres have met all others of their buckets.
        rest = members.where(F.col("place") > met)
        if components is None:
            return rest.withColumn("component", F.col("node"))
        return rest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def link(pairs: DataFrame) -> float:
        """Connect those of ``pairs`` that are linked, and return their share."""
        nonlocal components
        pairs = saved(pairs, "pairs")
        found = saved(verify_pairs(pairs, sets, percent), "links")
        linked = found.count()
        if linked:
            # Links of earlier rounds are in the components, as one link a node.
            components = connect(found if components is None else found.unionByName(components.toDF("a", "b")))
        return linked / max(pairs.count(), 1)

    share = 1.0
    for centres in chain([1], repeat(CENTRES)):
        if share < LEAST_LINKED:
            break
        chosen = F.when(F.col("place") <= met + centres, F.struct("node", "component", "sketch"))
        near = waiting().withColumn("centres", F.collect_list(chosen).over(Window.partitionBy("bucket")))
        near = near.withColumn("centres", F.filter("centres", lambda c: (c.component != F.col("component")) & may_link(c.sketch, F.col("sketch"), percent)))
        pairs = near.select(F.explode("centres.node").alias("a"), F.col("node").alias("b"))
        if centres == 1:
            # At first each node meets only the centre it shares most buckets with.
            pairs = pairs.groupBy("a", "b").count().groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
        linked = link(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if centres > 1:
            met, share = met + centres, linked

    rest = waiting().select("bucket", "node", "component")
    apart = rest.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    nodes = saved(rest.join(apart, "bucket", "left_semi").select("node", "component").distinct(), "apart")
    if not nodes.isEmpty():
        link(pair_by_rare_shingles(nodes, sets, percent))
    return components


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked if their sets of shingles share ``percent`` of their
    union. ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` is true where it is the row's own. Texts without words are linked
    with nothing. Rows of the same ``doc_id`` are kept or dropped together if
    they are copies. Rows without a ``doc_id`` come after all others, and none
    of them is dropped for another one.
    """
    signed = saved(sign_documents(docs, shingle_words), "signatures")
    fingerprint = ["set_high", "set_low"]
    # Equal sets are one node, named by one of its rows.
    classes = signed.where("n_shingles > 0").groupBy(*fingerprint)
    nodes = saved(classes.agg(F.min(ROW_KEY).alias("node"), F.min("doc_id").alias("least"), F.first("bands").alias("bands")), "nodes")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    # All buckets prefer the same centres, so that the same few pairs come from many buckets.
    place = F.row_number().over(bucket.orderBy(F.xxhash64("node"), "node"))
    shared = buckets.withColumns({"place": place, "n": F.count("*").over(bucket)}).where("n > 1")
    members = saved(shared.select("bucket", "node", "place"), "buckets")

    def pack_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        sketches = [{"size": len(s), **{f"p{i}": int(p) for i, p in enumerate(parities(s))}} for s in sets]
        columns = [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(sketches, SKETCH)]
        return pa.RecordBatch.from_arrays(columns, ["node", "shingles", "sketch"])

    texts = with_row_key(docs.select("doc_id", "text")).select(F.col(ROW_KEY).alias("node"), "text")
    wanted = texts.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    fields = ", ".join(f"{f.name}: bigint" for f in SKETCH)
    sets = saved(map_batches(wanted, pack_sets, f"node bigint, shingles binary, sketch struct<{fields}>"), "sets")

    members = members.join(sets.select("node", "sketch"), "node")
    components = link_sets(members, sets, percent)
    if components is not None:
        nodes = nodes.join(components, "node", "left").withColumn("node", F.coalesce("component", "node"))
    smallest = F.min("least").over(Window.partitionBy("node"))
    named = nodes.select(*fingerprint, smallest.alias("component_id"))
    rows = signed.drop("bands").join(named, fingerprint, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    own = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return rows.select(own.alias("doc_id"), ROW_KEY, "n_shingles", F.when(component != NO_ID, component).alias("component_id"), (component == F.col("doc_id")).alias("kept"))
