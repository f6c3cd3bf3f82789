"""The operators applied to whole tables of a folder, with settings for
production. Each function takes a session and the folder of the Parquet
tables, and returns one row per document, piece or result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from alertlake.llm import (
    bpe,
    chat_format,
    line_dedup,
    manifest,
    near_dedup,
    packing,
    passages,
    quality_model,
    quality_rules,
    secret_scan,
    token_alignment,
    token_counts,
    vector_search,
)

#: Tokenizer file in the folder that TOKENIZER_DIR names, and its id for the end of a text.
VOCABULARY, END_TOKEN = "word_bpe_49k.json", 2

#: The two tokenizers that are aligned.
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: E-mail addresses, phone numbers and card numbers.
PERSONAL_DATA = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+|\+?\d[\d -]{7,17}\d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens: one row per piece
    with its place and the checksum of its tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests
    of the tokens and of the decoded text."""
    return bpe.digest_documents(read_table(spark, folder, "documents"), tokenizer_file())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they stand. Its
    source is the owner."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"), repository=None, owner="source")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.base)
    kinds = F.transform("spans", lambda s: s.kind)
    counts = {f"n_{kind}": F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("bigint") for kind in secret_scan.BASE_KINDS}
    live = F.size(F.filter("spans", lambda s: s.live)).cast("bigint")
    return found.select(
        "doc_id", *(c.alias(n) for n, c in counts.items()), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"), live.alias("n_live")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's form and whether it is kept; the source is
    taken as the host."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    judged = quality_rules.judge_documents(quality_rules.measure_texts(docs, keep_text=False), host="source")
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "host_rate")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has: number of
    lines before, lines dropped, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked,
    with only the touched words encoded again."""
    return token_counts.count_masked(read_table(spark, folder, "documents"), PERSONAL_DATA, "[removed]", tokenizer_file())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document as a probability. A fifth of the labels,
    chosen by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(docs, quality_model.train_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector,
    with components in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = vectors.where(finite).select("vec_id", steps.alias("vector"))
    return vector_search.search_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: those that share four
    fifths of their pairs of neighbouring words are linked."""
    return near_dedup.group_near_duplicates(read_table(spark, folder, "documents"), shingle_words=2).drop("row_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words or more that stand more than
    once: number of words before, words removed, and a digest of the rest."""
    kept = passages.drop_repeated_passages(read_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document: numbers of
    tokens, groups and links, a digest of the groups, and how common the
    document's links are in the corpus."""
    docs = read_table(spark, folder, "documents")
    index = token_alignment.index_pairs(docs, tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL))
    return token_alignment.score_documents(index, token_alignment.count_pairs(index)).drop("groups")


def manifest_proofs(docs: DataFrame, later: DataFrame) -> DataFrame:
    """Every row of a ``later`` copy of ``docs`` checked against the manifest
    of ``docs``, with a digest of its proof."""
    built = manifest.build_manifest(docs, group="source", columns=("doc_id", "source", "lang", "n_chars", "text"))
    proof = F.sha2(F.array_join(F.transform("steps", lambda s: F.concat(s.left, s.right)), ""), 256)
    return manifest.check_documents(built, later).select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted as a training text and read back: digests
    of its turns and of what its loss mask covers."""
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", "text", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("bigint").alias("formatted_chars"),
    )
