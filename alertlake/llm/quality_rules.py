"""Rules on the form of texts, with a verdict on the hosts they come from.

Each text is measured once. Texts that are very short or mostly repetition
fail outright. Softer signs (many symbols, repeated lines) are weighed by host:
a host's rate of texts with a sign is drawn toward the rate usual among hosts, the
more so the fewer texts it has, by a beta prior fitted to all hosts. A sign that a
host hardly ever shows is chance, such as a poem's refrain, and the text is kept;
one that it shows time and again is its habit, and such texts are rejected. A text
without any sign is rejected only if nearly all of its host's texts fail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from alertlake.llm.batches import map_batches, saved, split_words

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

LEAST_WORDS = 50
MOST_REPEATED = 0.5  #: share of words in repeated three-word windows
MOST_SYMBOLS = 0.1  #: symbols a word
MOST_DUP_LINES = 0.3  #: share of lines
RARE_SIGN = 0.02  #: a sign with a lower rate at a host is forgiven there
JUNK_HOST = 0.9  #: hosts with a higher rate of failing texts are rejected altogether


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words that lie in a three-word window that the text has twice or more."""
    if len(codes) < 4:
        return 0
    if distinct >= 1 << 21:  # three codes would not fit in 63 bits
        distinct, codes = len(codes), np.unique(codes, return_inverse=True)[1]
        pairs = np.unique(codes[:-2] * distinct + codes[1:-1], return_inverse=True)[1]
    else:
        pairs = codes[:-2] * distinct + codes[1:-1]
    windows = pairs * distinct + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    covered = np.zeros(len(codes), bool)
    for starts in (order[1:][same], order[:-1][same]):
        for i in range(3):
            covered[starts + i] = True
    return int(covered.sum())


def count_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """All columns of ``docs`` (without ``text``, if ``keep_text`` is false)
    with the measures of ``text``: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_lines`` (lines with a word). A NULL text has
    none of all. Columns of these names are replaced."""
    rows = docs.drop(*MEASURES, "n_lines")
    carried = [c for c in rows.columns if keep_text or c != "text"]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        words = split_words(texts)
        raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        letters = pc.utf8_length(texts).to_numpy() - np.array([len(t) - len(t.translate(None, WHITE_SPACE)) for t in raw], np.int64)
        symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in raw]
        lines, dup_lines = zip(*map(count_lines, raw))
        repeated = [repeated_words(words.codes[a:b], len(words.distinct)) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        counts = [np.diff(words.bounds), letters, symbols, dup_lines, repeated, lines]
        columns = [batch.column(c) for c in carried] + [pa.array(c, pa.int64()) for c in counts]
        return pa.RecordBatch.from_arrays(columns, [*carried, *MEASURES, "n_lines"])

    schema = [f"`{c}` {t}" for c, t in rows.dtypes if c in carried] + [f"{c} bigint" for c in [*MEASURES, "n_lines"]]
    return map_batches(rows, measure, ", ".join(schema))


def host_rates(measured: DataFrame, host: str, failed: list[str]) -> DataFrame:
    """``host`` and the struct ``rates``: for each column of ``failed`` the host's
    rate of rows where it is true, as the mean of a beta distribution whose prior
    has the mean and spread of all hosts. Rows where it is NULL don't count."""
    counts = [f(F.col(c).cast("int")).alias(f"{name}_{c}") for c in failed for name, f in (("n", F.count), ("bad", F.sum))]
    hosts = measured.groupBy(host).agg(*counts)
    plain = {c: F.try_divide(f"bad_{c}", f"n_{c}") for c in failed}
    usual = hosts.agg(*(f(rate).alias(f"{name}_{c}") for c, rate in plain.items() for name, f in (("mean", F.avg), ("spread", F.var_pop)))).first()

    def drawn(c: str) -> Column:
        mean, spread = usual[f"mean_{c}"] or 0.0, usual[f"spread_{c}"] or 0.0
        # The prior weighs as many rows as fit the spread between hosts.
        weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread else 1000.0
        return (F.coalesce(f"bad_{c}", F.lit(0)) + mean * weight) / (F.col(f"n_{c}") + weight)

    return hosts.select(host, F.struct(*(drawn(c).alias(c) for c in failed)).alias("rates"))


def judge_documents(measured: DataFrame, host: str) -> DataFrame:
    """All columns of ``measured`` (from ``measure_texts``) with
    ``base_failed``, ``host_rate`` (how often texts of the host fail any rule) and
    ``kept``, the verdict. NULL hosts count as one host. The rows are written to
    shared storage once, with all their columns."""
    base = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    signs = {"symbols": F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"), "lines": F.col("n_dup_lines") > MOST_DUP_LINES * F.col("n_lines")}
    measured = measured.drop("base_failed", "host_rate", "kept")
    row = F.struct(*(F.col(f"`{c}`") for c in measured.columns)).alias("row")
    # Texts that fail outright say nothing about a host's habits.
    habits = [F.when(~base, sign).alias(name) for name, sign in signs.items()]
    any_failed = (base | signs["symbols"] | signs["lines"]).alias("any")
    rows = saved(measured.select(row, base.alias("base_failed"), *habits, any_failed, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host_key")), "quality")
    judged = rows.join(host_rates(rows, "host_key", ["any", *signs]), "host_key")
    accepted = F.col("rates.any") <= JUNK_HOST
    for name in signs:
        accepted &= ~F.col(name) | (F.col(f"rates.{name}") < RARE_SIGN)
    return judged.select("row.*", "base_failed", F.col("rates.any").alias("host_rate"), (~F.col("base_failed") & accepted).alias("kept"))
