"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. A token of the one is linked with each
token of the other that it shares bytes with, and places where both end a token
cut a text into the smallest groups that say the same.

How often two ids are linked in the whole corpus comes from an inverted index:
for each pair of ids, bitmaps of the documents that link it. One bitmap, or
plane, holds the documents whose number of such links has a given bit set, so
the planes' population counts give the links, and that of the planes merged by
OR the documents. Documents are numbered within blocks, and a pair's bitmaps of
different blocks stand side by side. The counts then return to the
documents through the same bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from alertlake.llm.batches import in_parts, saved, take_ragged
from alertlake.llm.bpe import LATIN_END, byte_characters, read_definition

#: Bytes of text in a block, and those aligned at once; they bound a task's memory.
BLOCK_BYTES, ALIGNED_BYTES = 5 << 20, 1 << 20

#: Bound on the words that a Python worker remembers.
CACHE_WORDS = 250_000

#: How byte-level BPE cuts a text before it merges.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts in which a space doesn't always begin a new token: after other white
#: space, and at both ends of a text.
UNEVEN_SPACES = r"[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] |^ | $"

#: One word of a compressed bitmap: its plane and place, and 64 documents.
BITMAP_WORD = np.dtype([("plane", "<u2"), ("place", "<u2"), ("bits", "<u8")])

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
INDEX = f"""block bigint, document int, doc_id bigint, {", ".join(f"{c} bigint" for c in COUNTS)}, groups string, groups_sha256 string,
    a int, b int, links bigint, documents bigint, bitmaps binary"""


def joined(parts: list[bytes], dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all parts in a row, and how many each part has."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(parts), dtype), lengths


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a sentencepiece model (b), which both
    read a text with a space before it."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        shown_as = {shown: byte for byte, shown in byte_characters().items()}
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        spelled = {i: t.encode() if t in special else bytes(map(shown_as.get, t)) for t, i in self.a.get_vocab().items()}
        ranks = {s: i for i, s in spelled.items() if self.a.id_to_token(i) not in special}
        self.a_latin = tiktoken.Encoding("latin", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.texts = [
            joined([spelled.get(i, b"") for i in range(max(spelled) + 1)], np.uint8),
            joined([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], np.uint8),
        ]
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def encode_words(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """Tokens of each word with a space before it, as 32-bit integers."""
        known = self.known
        if len(known) > CACHE_WORDS:
            known.clear()
        fresh = [w for w in words if w not in known]
        latin = self.a_latin.encode_ordinary
        for word, b in zip(fresh, self.b.encode(fresh, num_threads=1)):
            # Which characters are letters depends on the Unicode version.
            a = latin(" " + word) if not word or max(word) < LATIN_END else self.a.encode(" " + word, add_special_tokens=False).ids
            known[word] = np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()
        return [known[w] for w in words]

    def encode_texts(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers the tokens of all texts in a row, and the number
        of tokens of each text."""
        # No token of either reaches from a word into the space behind it.
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACES)
        lists = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        words = lists.values.dictionary_encode()
        bounds = lists.offsets.to_numpy().astype(np.int64)
        codes = words.indices.to_numpy().astype(np.int64)
        coded = self.encode_words(words.dictionary.to_pylist())
        whole = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if len(whole):
            codes[bounds[whole]] = len(coded) + np.arange(len(whole))
            full = texts.take(pa.array(whole)).to_pylist()
            ids = zip((self.a.encode(" " + t, add_special_tokens=False).ids for t in full), self.b.encode(full, num_threads=1))
            coded += [(np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) for a, b in ids]
        found = []
        for side in zip(*coded):
            flat, lengths = joined(list(side), np.int32)
            tokens = take_ragged(flat, (np.cumsum(lengths) - lengths)[codes], lengths[codes])
            ends = np.concatenate(([0], np.cumsum(lengths[codes])))[bounds]
            found.append((tokens, np.diff(ends)))
        return found


@lru_cache(maxsize=1)
def load_pair(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def keep_equal(pair: TokenizerPair, texts: pa.Array, encoded: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The tokens without those of empty texts and of texts that either
    tokenizer changes."""
    wanted = texts.cast(pa.binary()).to_pylist()
    equal = np.array([len(t) > 0 for t in wanted])
    for (tokens, counts), (flat, lengths) in zip(encoded, pair.texts):
        spelled = take_ragged(flat, (np.cumsum(lengths) - lengths)[tokens], lengths[tokens]).tobytes()
        token_ends = np.concatenate(([0], np.cumsum(lengths[tokens])))
        ends = token_ends[np.concatenate(([0], np.cumsum(counts)))]
        equal &= [spelled[a:b] == b" " + t for a, b, t in zip(ends[:-1], ends[1:], wanted)]
    return [(tokens[np.repeat(equal, counts)], np.where(equal, counts, 0)) for tokens, counts in encoded]


def write_groups(sides: list[tuple[np.ndarray, np.ndarray]], documents: np.ndarray, n_documents: int) -> tuple[bytes, np.ndarray]:
    """Per document its groups as text, ``a1,a2|b1;a3|b2,b3``, all in a row
    with a ``;`` behind each document, and where each begins. ``sides`` holds
    the tokens of both tokenizers with their groups, ``documents`` the document of each group."""
    n_groups = len(documents)
    sizes = [np.bincount(groups, minlength=n_groups) for _, groups in sides]
    before = [np.concatenate(([0], np.cumsum(s))) for s in sizes]
    order = np.empty(sum(len(t) for t, _ in sides), np.int64)
    marks = np.empty(len(order), np.uint8)
    for side, (tokens, groups) in enumerate(sides):
        own, last = np.arange(len(tokens)), before[side][groups + 1] - 1
        places = own + before[1 - side][groups + side]
        order[places] = tokens
        marks[places] = np.where(own == last, ord("|;"[side]), ord(","))
    decimals, lengths = joined([b"%d," % i for i in range(int(order.max(initial=0)) + 1)], np.uint8)
    text = take_ragged(decimals, (np.cumsum(lengths) - lengths)[order], lengths[order])
    ends = np.cumsum(lengths[order])
    text[ends - 1] = marks
    sizes_by_document = np.bincount(documents, minlength=n_documents)
    group_ends = ends[(before[0] + before[1])[1:] - 1] if n_groups else ends
    return text.tobytes(), np.concatenate(([0], group_ends))[np.concatenate(([0], np.cumsum(sizes_by_document)))]


def make_bitmaps(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index the links of a block, each given by its pair and, in the lowest 16
    bits, its document: the distinct pairs, links and documents of each, the
    words of their bitmaps, and where the words of each pair begin."""
    postings, times = np.unique(postings, return_counts=True)
    distinct, owner = np.unique(postings >> 16, return_inverse=True)
    document = postings & 0xFFFF
    keys, bits = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = np.flatnonzero(times >> plane & 1)
        key = owner[held] << 32 | plane << 16 | document[held] >> 6
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        keys.append(key[starts])
        bits.append(np.bitwise_or.reduceat(np.uint64(1) << (document[held] & 63).astype(np.uint64), starts))
    keys, bits = (np.concatenate([np.array([], t), *c]) for c, t in ((keys, np.int64), (bits, np.uint64)))
    order = np.argsort(keys, kind="stable")
    words = np.empty(len(keys), BITMAP_WORD)
    words["plane"], words["place"], words["bits"] = keys[order] >> 16 & 0xFFFF, keys[order] & 0xFFFF, bits[order]
    owners = keys[order] >> 32
    links = np.zeros(len(distinct), np.int64)
    np.add.at(links, owners, np.bitwise_count(words["bits"]).astype(np.int64) << words["plane"].astype(np.int64))
    # Merged by OR, the planes hold every document once.
    by_place = np.argsort(owners << 16 | words["place"], kind="stable")
    merged = np.flatnonzero(np.diff((owners << 16 | words["place"])[by_place], prepend=-1))
    holders = np.zeros(len(distinct), np.int64)
    if len(merged):
        np.add.at(holders, owners[by_place][merged], np.bitwise_count(np.bitwise_or.reduceat(words["bits"][by_place], merged)).astype(np.int64))
    return distinct, links, holders, words, np.searchsorted(owners, np.arange(len(distinct) + 1))


@dataclass
class Aligned:
    """What aligning some texts gives."""

    counts: list[np.ndarray]  #: per document the numbers in COUNTS
    groups: list[bytes]
    pairs: np.ndarray  #: per link its two ids in one number
    documents: np.ndarray  #: per link its document


def align_texts(texts: pa.Array, pair: TokenizerPair) -> Aligned:
    """Groups and links of every text."""
    n_documents = len(texts)
    encoded = keep_equal(pair, texts, pair.encode_texts(texts))
    ends = [np.cumsum(lengths[tokens]) for (tokens, _), (_, lengths) in zip(encoded, pair.texts)]
    flags = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), bool)
    for flag, end in zip(flags, ends):
        flag[end] = True
    cuts = np.flatnonzero(flags[0] | flags[1])
    # A link is a stretch between two cuts: it lies in one token of each side.
    token_at = [(np.cumsum(flag, dtype=np.int32) - flag)[cuts] for flag in flags]
    document_of = np.repeat(np.arange(n_documents), encoded[0][1])
    documents = document_of[token_at[0]]
    common = np.flatnonzero(flags[0] & flags[1])
    group_documents = document_of[token_at[0][np.searchsorted(cuts, common)]]
    sides = [(tokens, np.searchsorted(common, end)) for (tokens, _), end in zip(encoded, ends)]
    text, bounds = write_groups(sides, group_documents, n_documents)
    groups = [text[a : b - 1] if b > a else b"" for a, b in zip(bounds[:-1], bounds[1:])]
    a, b = (tokens[at].astype(np.int64) for (tokens, _), at in zip(encoded, token_at))
    counts = [encoded[0][1], encoded[1][1], np.bincount(group_documents, minlength=n_documents), np.bincount(documents, minlength=n_documents)]
    return Aligned(counts, groups, a << 16 | b, documents)


def index_block(batch: pa.RecordBatch, pair: TokenizerPair, block: int, keep_groups: bool) -> pa.RecordBatch:
    """The rows of one block: its documents, then its pairs of ids."""
    n_documents, done = batch.num_rows, 0
    counts, groups, pairs, documents = [], [], [], []
    for part in in_parts(batch, ALIGNED_BYTES):
        aligned = align_texts(pc.fill_null(part.column("text"), ""), pair)
        counts.append(aligned.counts)
        groups += [(g.decode() if keep_groups else None, sha256(g).hexdigest() if g else "") for g in aligned.groups]
        pairs.append(aligned.pairs)
        documents.append(aligned.documents + done)
        done += part.num_rows
    postings = np.concatenate(pairs) << 16 | np.concatenate(documents)
    del pairs, documents
    distinct, links, holders, words, starts = make_bitmaps(postings)
    bitmaps = pa.Array.from_buffers(pa.binary(), len(distinct), [None, pa.py_buffer((starts * BITMAP_WORD.itemsize).astype(np.int32)), pa.py_buffer(words.tobytes())])
    schema = {
        "document": (pa.array(np.arange(n_documents), pa.int32()), None),
        "doc_id": (batch.column("doc_id"), None),
        **{name: (pa.array(values, pa.int64()), None) for name, values in zip(COUNTS, map(np.concatenate, zip(*counts)))},
        "groups": (pa.array([g for g, _ in groups], pa.string()), None),
        "groups_sha256": (pa.array([digest for _, digest in groups], pa.string()), None),
        "a": (None, pa.array(distinct >> 16, pa.int32())),
        "b": (None, pa.array(distinct & 0xFFFF, pa.int32())),
        "links": (None, pa.array(links)),
        "documents": (None, pa.array(holders)),
        "bitmaps": (None, bitmaps),
    }

    def column(of_documents: pa.Array | None, of_pairs: pa.Array | None) -> pa.Array:
        kind = (of_pairs if of_documents is None else of_documents).type
        return pa.concat_arrays([pa.nulls(n_documents, kind) if of_documents is None else of_documents, pa.nulls(len(distinct), kind) if of_pairs is None else of_pairs])

    numbers = pa.array(np.full(n_documents + len(distinct), block), pa.int64())
    return pa.RecordBatch.from_arrays([numbers, *(column(*c) for c in schema.values())], ["block", *schema])


def index_pairs(docs: DataFrame, byte_tokenizer: str, piece_model: str, keep_groups: bool = False) -> DataFrame:
    """Align the tokens of every text and index the linked pairs of ids.

    ``byte_tokenizer`` is the path of a tokenizers file with byte-level BPE (a),
    ``piece_model`` that of a sentencepiece model (b); ids are below 65,536.
    The table has two kinds of rows. Those of documents have ``doc_id``, the
    numbers of tokens, groups and links, the digest of the groups, and with
    ``keep_groups`` the groups themselves (``a1,a2|b1;a3|b2,b3``). Those of
    pairs have ``a``, ``b``, and their links, documents and bitmaps in one block.

    Texts that are NULL or empty, or that a tokenizer changes, have no tokens."""
    context = docs.sparkSession.sparkContext
    with open(piece_model, "rb") as file:
        files = context.broadcast((read_definition(byte_tokenizer), file.read()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in in_parts(batch, BLOCK_BYTES):
                for at in range(0, part.num_rows, 1 << 16):
                    yield index_block(part.slice(at, 1 << 16), load_pair(*files.value), block, keep_groups)
                    block += 1

    return saved(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(index, INDEX), "alignment")


def count_pairs(index: DataFrame) -> DataFrame:
    """How often each two ids are linked: ``a``, ``b``, ``links``,
    ``documents``, and whether ``a`` is a ``best`` match, one of those that
    ``b`` is linked with most often."""
    pairs = saved(index.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents")), "alignment")
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "links", "documents", (F.col("links") == F.col("most")).alias("best"))


def score_block(rows: pa.Table) -> pa.Table:
    """The documents of one block with the counts that its pairs return."""
    documents = rows.filter(pc.is_valid(rows["document"])).sort_by("document")
    by_pair = [("a", "ascending"), ("b", "ascending")]
    pairs = rows.filter(pc.is_valid(rows["bitmaps"])).sort_by(by_pair)
    counts = rows.filter(pc.is_valid(rows["best"])).sort_by(by_pair)  # as many, and in the same order
    words, lengths = joined(pairs["bitmaps"].to_pylist(), BITMAP_WORD)
    links, best = (np.repeat(counts[c].to_numpy(), lengths) for c in ("links", "best"))
    sums = np.zeros((2, documents.num_rows), np.int64)
    for at in range(0, len(words), 1 << 18):
        part = words[at : at + (1 << 18)]
        word, bit = np.nonzero(np.unpackbits(part["bits"].copy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        document = part["place"][word].astype(np.int64) << 6 | bit
        plane = part["plane"][word].astype(np.int64)
        np.add.at(sums[0], document, links[at + word] << plane)
        np.add.at(sums[1], document, best[at + word].astype(np.int64) << plane)
    kept = documents.select(["doc_id", *COUNTS, "groups", "groups_sha256"])
    return kept.append_column("n_best", pa.array(sums[1])).append_column("count_sum", pa.array(sums[0]))


def score_documents(index: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups``, ``groups_sha256``, ``n_best`` (links with a best match) and
    ``count_sum`` (the sum over all links of how often their ids are linked in
    the corpus), which is high where both tokenizers agree in the usual way.

    Counts travel to the blocks by themselves, so bitmaps are shuffled once."""
    scores = index.where("a IS NOT NULL").select("block", "a", "b").join(counts.select("a", "b", "links", "best"), ["a", "b"])
    rows = index.drop("links", "documents").unionByName(scores, allowMissingColumns=True)
    types = ", ".join(f"{c} bigint" for c in COUNTS)
    return rows.groupBy("block").applyInArrow(score_block, f"doc_id bigint, {types}, groups string, groups_sha256 string, n_best bigint, count_sum bigint")
