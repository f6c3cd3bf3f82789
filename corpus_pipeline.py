"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and returns them with
the same columns; the last returns the pieces of the packed sequences. Between
stages the documents are written as Parquet to the shared checkpoint folder, so
a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from alertlake.llm import line_dedup, near_dedup, packing, quality_rules, queries, secret_scan
from alertlake.llm.batches import ROW_KEY, saved, with_row_key


def bundled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``text``, and everything but the text again as
    one column, so that no extra column clashes with an operator's own."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select("doc_id", "source", "text", others.alias("others"))


def unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows made by ``bundled``."""
    return rows.select(*(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality_rules.judge_documents(quality_rules.measure_texts(bundled(docs)), host="source")
    return unbundled(judged.where("kept"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that an earlier document has."""
    return unbundled(line_dedup.drop_repeated_lines(bundled(docs)), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = near_dedup.group_near_duplicates(docs).where("kept").select(ROW_KEY).distinct()
    rows = with_row_key(bundled(docs)).dropDuplicates([ROW_KEY])
    return unbundled(rows.join(kept, ROW_KEY, "left_semi"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return unbundled(secret_scan.mask_secrets(bundled(docs), repository=None, owner="source"), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.END_TOKEN)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
