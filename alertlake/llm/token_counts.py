"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its words: the leaves hold the words'
token counts, and each inner node the sum of its two children. An edit touches
some words; only these, with the text up to the next white space on both
sides, are encoded again. Their count goes to the first touched leaf, the
others become 0, and the sums above these leaves are brought up to date.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from alertlake.llm.batches import map_batches, split_words
from alertlake.llm.bpe import Bpe, load_bpe, read_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDITS = "array<struct<start:int,end:int,replacement:string>>"
RECOUNTED = ("doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_encoded")
RECOUNTED_TYPES = ", ".join(f"{c} bigint" for c in RECOUNTED)
EDITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """Sums by node: node i has the children 2i and 2i + 1, the root is node
    1, and the leaves are the last half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = tree[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return tree


def set_leaf(tree: np.ndarray, leaf: int, count: int) -> None:
    """Change one leaf and the sums above it."""
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while node and change:
        tree[node] += change
        node //= 2


def apply_edits(tree: np.ndarray, text: str, edits: list[dict], bpe: Bpe) -> int:
    """Bring the tree of ``text`` up to date with edits, which don't overlap;
    returns the number of words encoded again."""
    words = [m.span() for m in WORD.finditer(text)]
    starts, ends = (np.array([w[i] for w in words], np.int64) for i in (0, 1))
    encoded, group = 0, []
    edits = sorted(edits, key=lambda e: (e["start"], e["end"]))
    for edit, following in zip(edits, [*edits[1:], None]):
        group.append(edit)
        # Words that an edit cuts or adjoins; edits that share a word are taken together.
        first = int(np.searchsorted(ends, group[0]["start"]))
        last = int(np.searchsorted(starts, max(e["end"] for e in group), "right"))
        region_end = int(max(ends[last - 1] if last > first else 0, max(e["end"] for e in group)))
        if following and following["start"] <= region_end:
            continue
        at = int(min(starts[first], group[0]["start"])) if last > first else group[0]["start"]
        parts = []
        for e in group:
            parts += [text[at : e["start"]], e["replacement"] or ""]
            at = e["end"]
        fresh = WORD.findall("".join([*parts, text[at:region_end]]))
        count = sum(len(bpe.encode_word(w)) for w in fresh)
        encoded += len(fresh)
        if last > first:
            for leaf in range(first, last):
                set_leaf(tree, leaf, count if leaf == first else 0)
        elif len(tree) > 2 or words:
            # Text put between two words that it doesn't adjoin counts with its neighbour.
            leaf = min(first, len(words) - 1)
            set_leaf(tree, leaf, int(tree[len(tree) // 2 + leaf]) + count)
        else:
            set_leaf(tree, 0, int(tree[1]) + count)
        group = []
    return encoded


def append_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def find_edits(batch: pa.RecordBatch, pattern: str, replacement: str) -> pa.RecordBatch:
    """Add ``edits`` that put ``replacement`` in place of every match."""
    search = re.compile(pattern)
    texts = batch.column("text").to_pylist()
    edits = [[{"start": m.start(), "end": m.end(), "replacement": replacement} for m in search.finditer(t or "")] for t in texts]
    return append_columns(batch, edits=pa.array(edits, EDITS_TYPE))


def plant_trees(batch: pa.RecordBatch, bpe: Bpe) -> pa.RecordBatch:
    """Add ``n_tokens`` and the ``tree`` of every text."""
    words = split_words(batch.column("text"))
    sizes = np.array([len(bpe.encode_word(w)) for w in words.distinct.to_numpy(zero_copy_only=False)], np.int64)
    counts = sizes[words.codes]
    trees = [build_tree(counts[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in trees])))
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(trees)))
    return append_columns(batch, n_tokens=pa.array([int(t[1]) for t in trees], pa.int64()), tree=lists)


def recount(batch: pa.RecordBatch, bpe: Bpe) -> pa.RecordBatch:
    """Apply every row's edits to its tree."""
    out = []
    before, trees = batch.column("n_tokens").to_pylist(), batch.column("tree")
    for i, edits in enumerate(batch.column("edits").to_pylist()):
        after, encoded = before[i], 0
        if edits:
            tree = trees[i].values.to_numpy().copy()
            encoded = apply_edits(tree, batch.column("text")[i].as_py() or "", edits, bpe)
            after = int(tree[1])
        out.append((len(edits or ()), after, encoded))
    columns = [batch.column("doc_id"), batch.column("n_tokens"), *(pa.array(c, pa.int64()) for c in zip(*out))]
    return pa.RecordBatch.from_arrays(columns, list(RECOUNTED))


def masking_edits(docs: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """All columns of ``docs`` with ``edits``, which put ``replacement`` in
    place of every match of ``pattern`` in ``text``."""
    rows = docs.drop("edits")
    return map_batches(rows, lambda batch: find_edits(batch, pattern, replacement), ", ".join([*(f"`{c}` {t}" for c, t in rows.dtypes), f"edits {EDITS}"]))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens`` and ``tree``, the segment tree
    of the text's words as an array of bigint. NULL and empty texts have 0
    tokens. Columns of these names are replaced."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    rows = docs.drop("n_tokens", "tree")
    types = [f"`{c}` {t}" for c, t in rows.dtypes]
    return map_batches(rows, lambda batch: plant_trees(batch, load_bpe(definition.value)), ", ".join([*types, "n_tokens bigint", "tree array<bigint>"]))


def recount_tokens(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts after the ``edits`` of each row of ``count_tokens``: an
    array of (start, end, replacement) in code points of ``text``, end
    exclusive, which don't overlap. Returns ``doc_id``, ``n_tokens`` before,
    ``n_edits``, ``n_tokens_after`` and ``n_encoded``, the words encoded again.
    NULL edits are none, a NULL replacement is empty."""
    definition = counted.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    # Texts without edits need not travel.
    text = F.when(F.size("edits") > 0, F.col("text")).alias("text")
    tree = F.when(F.size("edits") > 0, F.col("tree")).alias("tree")
    rows = counted.select("doc_id", text, F.col("edits").cast(EDITS), "n_tokens", tree)
    return map_batches(rows, lambda batch: recount(batch, load_bpe(definition.value)), RECOUNTED_TYPES)


def count_masked(docs: DataFrame, pattern: str, replacement: str, tokenizer: str) -> DataFrame:
    """The result of ``recount_tokens`` for ``masking_edits``, in one step: the
    trees live only as long as their batch, and one encoder serves both counts."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = load_bpe(definition.value)
        return recount(plant_trees(find_edits(batch, pattern, replacement), bpe), bpe)

    return map_batches(docs.select("doc_id", "text"), count, RECOUNTED_TYPES)
