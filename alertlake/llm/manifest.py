"""A Merkle manifest of a dataset: one root digest for all documents, and a
proof for each that it is among them, unchanged.

Every group of documents, such as a source, has a tree of its own, and a tree
over their roots ends in the root of the dataset. A document's place among the
leaves follows from a bitmap of its group's ids, kept as the 64-bit words that
hold any: the ids below it are counted by a directory of the words' running
counts and by the bits below its own. So leaves find their places by a lookup,
without being sorted. Each level then gathers up to 16 nodes by slot into an
array, whose digest is a node of the next level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from alertlake.llm.batches import saved

#: Nodes that make one node of the next level.
FANOUT = 16

#: Each entry of a directory counts the leaves of 2**20 entries of the one below.
DIRECTORY_BITS = 20

#: Digests to the left and right of a node, from its run up to the root.
STEPS = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """What a document is checked against."""

    columns: tuple[str, ...]  #: the leaves cover these, in this order
    group: str
    index: DataFrame  #: ``tree``, ``word``, ``bits``, ``before``: the ids of each group
    runs: DataFrame  #: ``tree``, ``run``, ``nodes``, ``alone``, ``steps``, ``subroot``: 16 leaves each
    root: str | None  #: NULL if there are no documents


def leaf_digest(columns: tuple[str, ...]) -> Column:
    """Digest of a row: each value as its number of bytes, ``:`` and the value,
    or ``-`` if it is NULL."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_key(group: str) -> Column:
    """Name of a group's tree: names sort as the groups do, NULL first."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))


def bit_of(key: Column) -> Column:
    return (key.bitwiseAND(F.lit(63))).cast("int")


def with_counts_before(cells: DataFrame, bits: int = 58) -> DataFrame:
    """``cells`` (``tree``, ``cell``, ``n``) with ``before``, the sum of n over
    the tree's lower cells. ``bits`` is the width of cell numbers. Windows
    span 2**20 cells at most; what lies before them comes from the counts of
    whole blocks, found in the same way."""
    lower = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    if bits <= DIRECTORY_BITS:
        return cells.withColumn("before", F.coalesce(F.sum("n").over(lower.partitionBy("tree")), F.lit(0)))
    cells = cells.withColumn("block", F.shiftright("cell", DIRECTORY_BITS))
    blocks = cells.groupBy("tree", F.col("block").alias("cell")).agg(F.sum("n").alias("n"))
    blocks = with_counts_before(blocks, bits - DIRECTORY_BITS).select("tree", F.col("cell").alias("block"), F.col("before").alias("skipped"))
    within = F.coalesce(F.sum("n").over(lower.partitionBy("tree", "block")), F.lit(0))
    return cells.withColumn("within", within).join(blocks, ["tree", "block"]).withColumn("before", F.col("within") + F.col("skipped")).drop("block", "within", "skipped")


def index_ids(ids: DataFrame) -> DataFrame:
    """Bitmaps of the ids (``key``) of each ``tree``: a row per 64-bit word
    that holds any, with the number of ids ``before`` it."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_of(F.col("key")))
    words = ids.groupBy("tree", F.shiftright("key", 6).alias("cell")).agg(F.bit_or(bit).alias("bits"))
    counted = with_counts_before(words.withColumn("n", F.bit_count("bits").cast("bigint")))
    return counted.select("tree", F.col("cell").alias("word"), "bits", "before")


def find_places(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``place``, the number of ids of their ``tree`` below their
    ``key``; NULL if the index lacks the key."""
    bit = bit_of(F.col("key"))
    below = F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit).bitwiseXOR(F.lit(-1).cast("bigint"))
    held = F.call_function("shiftrightunsigned", F.col("bits"), bit).bitwiseAND(F.lit(1)) == 1
    place = F.when(held, F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)))
    found = rows.withColumn("word", F.shiftright("key", 6)).join(index, ["tree", "word"], "left")
    return found.withColumn("place", place).drop("word", "bits", "before")


def digest_run(nodes: str, alone: str) -> Column:
    """The node that a run becomes; a root stays as it is."""
    return F.when(F.col(alone), F.get(nodes, F.lit(0))).otherwise(F.sha2(F.array_join(nodes, ""), 256))


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Join ``nodes`` (``tree``, ``place``, ``width``, ``node``), of which each
    tree has ``width``, to one node a tree. Returns the runs of every level, and
    the roots (``tree``, ``node``)."""
    levels = []
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1 or not levels:
        slots = F.array_sort(F.collect_list(F.struct((F.col("place") % FANOUT).alias("slot"), "node")))
        runs = nodes.groupBy("tree", F.shiftright("place", 4).alias("run"), "width").agg(slots.alias("slots"))
        runs = runs.select("tree", "run", "width", F.col("slots.node").alias("nodes"), (F.col("width") == 1).alias("alone"))
        levels.append(saved(runs, "manifest"))
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"), digest_run("nodes", "alone").alias("node"))
        widest = -(-widest // FANOUT)
    return levels, nodes.select("tree", "node")


def own_step(place: Column) -> Column:
    """The digests around the node at ``place`` in its run."""
    slot = (place % FANOUT).cast("int")
    left = F.array_join(F.slice("nodes", F.lit(1), slot), "")
    return F.struct(left.alias("left"), F.array_join(F.slice("nodes", slot + 2, F.lit(FANOUT)), "").alias("right"))


def all_steps(place: Column) -> Column:
    """A node's own step, unless it is the root of its tree, and those above."""
    return F.when(F.col("alone"), F.col("steps")).otherwise(F.concat(F.array(own_step(place)), "steps"))


def add_steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest runs with ``steps``, which lead from the node that the run
    becomes to the root. ``above`` has the columns of a tree's root, its steps
    among them."""

    def descend(above: DataFrame, runs: DataFrame) -> DataFrame:
        return runs.join(above.withColumnRenamed("place", "run"), ["tree", "run"])

    def spread(runs: DataFrame) -> DataFrame:
        nodes = runs.select("*", F.posexplode("nodes").alias("slot", "node")).withColumn("place", F.col("run") * FANOUT + F.col("slot"))
        return nodes.withColumn("steps", all_steps(F.col("place"))).select(above.columns)

    top = descend(above, levels[-1])
    return reduce(lambda runs, lower: descend(spread(runs), lower), reversed(levels[:-1]), top)


def number_trees(roots: DataFrame) -> DataFrame:
    """``roots`` with ``place``, their number in order of ``tree``: counted
    within ranges, behind the counts of the ranges before (one row a task)."""
    ranges = roots.repartitionByRange("tree").sortWithinPartitions("tree").withColumn("row", F.monotonically_increasing_id())
    ranges = saved(ranges.withColumn("part", F.shiftright("row", 33)), "manifest")
    counts = ranges.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.join(counts.select("part", before.alias("before")), "part").select("tree", "node", (F.col("before") + within).alias("place"))


def build_manifest(docs: DataFrame, group: str = "source", columns: tuple[str, ...] | None = None, key: str = "doc_id") -> Manifest:
    """The manifest of ``docs``. Leaves cover ``columns`` (all, if none are
    named) and ascend by the integer ``key`` within each value of ``group``.

    A key should be in its group once. Equal rows of one key share a leaf; of
    rows that differ, the one with the least digest has it, and the others
    are not covered. Rows without a key are not covered either."""
    columns = tuple(columns or docs.columns)
    rows = docs.where(F.col(key).isNotNull()).select(tree_key(group).alias("tree"), F.col(key).cast("bigint").alias("key"), leaf_digest(columns).alias("node"))
    leaves = saved(rows.groupBy("tree", "key").agg(F.min("node").alias("node")), "manifest")
    index = saved(index_ids(leaves.select("tree", "key")), "manifest")
    widths = index.groupBy("tree").agg(F.sum(F.bit_count("bits")).alias("width"))
    levels, subroots = build_levels(find_places(leaves, index).join(widths, "tree").select("tree", "place", "width", "node"))

    numbered = saved(number_trees(subroots), "manifest")
    trees = numbered.select(F.lit("").alias("tree"), "place", F.lit(numbered.count()).cast("bigint").alias("width"), "node")
    upper, roots = build_levels(trees)
    top = roots.select("tree", F.lit(0).cast("bigint").alias("place"), F.array().cast(STEPS).alias("steps"))
    runs = add_steps(upper, top)
    steps = runs.select("*", F.posexplode("nodes").alias("slot", "subroot")).withColumn("place", F.col("run") * FANOUT + F.col("slot"))
    steps = steps.select("place", "subroot", all_steps(F.col("place")).alias("steps"))
    above = numbered.join(steps, "place").select("tree", F.lit(0).cast("bigint").alias("place"), "subroot", "steps")
    root = roots.first()
    return Manifest(columns, group, index, saved(add_steps(levels, above), "manifest"), root and root["node"])


def check_documents(manifest: Manifest, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Check every row of ``docs``, a later copy of the dataset or a part of
    it, against the manifest.

    Returns ``doc_id``; ``leaf``, ``subroot`` and ``root`` as the manifest has
    them; ``steps``, the proof: the digests to the left and right of each node
    from the leaf to the root; ``folded_root``, the root that follows from the
    row as it is now and the proof; and ``verified``, whether both roots are
    the same. For rows that the manifest lacks, the middle columns are NULL
    and ``verified`` is false."""
    rows = docs.select(
        F.col(key).alias("doc_id"), tree_key(manifest.group).alias("tree"), F.col(key).cast("bigint").alias("key"), leaf_digest(manifest.columns).alias("found")
    )
    placed = find_places(rows, manifest.index).withColumn("run", F.shiftright("place", 4))
    joined = placed.join(manifest.runs, ["tree", "run"], "left").select(
        "doc_id", "found", F.get("nodes", (F.col("place") % FANOUT).cast("int")).alias("leaf"), "subroot", all_steps(F.col("place")).alias("steps")
    )
    folded = F.aggregate("steps", F.col("found"), lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))
    root = F.when(F.col("leaf").isNotNull(), F.lit(manifest.root).cast("string"))
    return joined.select("doc_id", "leaf", "subroot", root.alias("root"), "steps", folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )
