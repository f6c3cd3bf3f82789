"""A quality classifier: a linear support vector machine over n-gram
indicators that are scaled by naive Bayes log-count ratios.

The n-grams run over the words and over their forms: letters, digits and signs
in runs, such as ``Aa.`` for ``Then.``, and a mark of its own for a word that
repeats the one before. Each indicator is scaled by how much likelier it is in
one class than in the other; the hinge-loss model on top is fitted by dual
coordinate descent, and its margins are turned into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, functions as F

from alertlake.llm.batches import map_batches, mixed, split_words, word_hashes

FEATURES = 1 << 18
LONGEST_GRAM = 4
#: Labelled rows that are used at most, chosen by a hash of their id.
SAMPLE_ROWS = 10_000

FORMS = [(regex.compile(r"\p{Lu}+"), "A"), (regex.compile(r"[\p{L}\p{M}]{12,}"), "L"), (regex.compile(r"(?!A|L)[\p{L}\p{M}]+"), "a"), (regex.compile(r"\p{N}+"), "9"), (regex.compile(r"([^\p{L}\p{N}])\1+"), r"\1\1")]
REPEATED = np.uint64(1)


@dataclass
class Model:
    weights: np.ndarray  #: by feature, naive Bayes ratio times the fitted weight
    ratios: np.ndarray  #: by feature
    slope: float  #: of the logistic curve that turns margins into probabilities
    shift: float

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row of features."""
        sums = np.add.reduceat(self.weights[features], bounds[:-1])
        norms = np.sqrt(np.add.reduceat(self.ratios[features] ** 2, bounds[:-1]))
        return 1 / (1 + np.exp(-(self.slope * sums / np.maximum(norms, 1e-9) + self.shift)))


def word_form(word: str) -> int:
    for pattern, sign in FORMS:
        word = pattern.sub(sign, word)
    return xxhash.xxh3_64_intdigest(word)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different n-gram features of each text in a row, and the bounds of
    the texts. Every text has feature 0, so none is without."""
    words = split_words(texts)
    forms = np.array([word_form(w) for w in words.distinct.to_numpy(zero_copy_only=False)], np.uint64)[words.codes]
    names = word_hashes(words.distinct, seed=1)[words.codes]
    forms[1:][np.diff(words.codes) == 0] = REPEATED
    grams = [mixed(names), forms]
    for n in range(2, LONGEST_GRAM + 1):
        longer = grams[-1].copy()
        longer[: len(forms) - n + 1] = mixed(grams[-1][: len(forms) - n + 1] * np.uint64(31) + forms[n - 1 :])
        grams.append(longer)
    columns = (np.stack(grams) % np.uint64(FEATURES - 1)).astype(np.int32) + 1
    rows, bounds = [], [0]
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        # The last words of a text begin no longer n-grams.
        own = [columns[0, a:b], *(columns[n, a : max(a, b - n + 1)] for n in range(1, LONGEST_GRAM + 1))]
        rows.append(np.unique(np.concatenate([[0], *own])).astype(np.int32))
        bounds.append(bounds[-1] + len(rows[-1]))
    return np.concatenate(rows), np.array(bounds)


def fit_model(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, cost: float = 1.0) -> Model:
    """Fit to rows of features with labels 0 and 1. A fifth of the rows is kept
    from the machine and fits the probabilities. With one class alone, every
    score is that class's share."""
    signs = np.where(labels > 0, 1.0, -1.0)
    if len(set(signs.tolist())) < 2:
        certain = 10.0 if len(signs) and signs[0] > 0 else -10.0 if len(signs) else 0.0
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, certain)
    order = np.random.default_rng(7).permutation(len(rows))
    aside, used = np.split(order, [len(rows) // 5])
    if len(set(signs[used].tolist())) < 2 or not len(aside):
        aside = used = order

    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for i in used:
        counts[int(labels[i] > 0)][rows[i]] += 1
    ratios = np.log(counts[1] / (1 + (signs[used] > 0).sum())) - np.log(counts[0] / (1 + (signs[used] < 0).sum()))
    ratios[0] = 1.0  # the constant

    # Dual coordinate descent: one row's multiplier at a time, kept between 0
    # and its cost; the rarer class costs more, so that both weigh the same.
    fitted, multipliers = np.zeros(FEATURES), np.zeros(len(rows))
    costs = cost * np.where(signs > 0, 0.5 / np.mean(signs > 0), 0.5 / np.mean(signs < 0))
    values = {i: ratios[rows[i]] / max(np.linalg.norm(ratios[rows[i]]), 1e-9) for i in order}
    shuffled = np.random.default_rng(8)
    for _ in range(epochs):
        for i in shuffled.permutation(used):
            gradient = signs[i] * (fitted[rows[i]] @ values[i]) - 1
            updated = min(max(multipliers[i] - gradient, 0.0), costs[i])  # rows have length 1
            if updated != multipliers[i]:
                fitted[rows[i]] += (updated - multipliers[i]) * signs[i] * values[i]
                multipliers[i] = updated

    margins = np.array([fitted[rows[i]] @ values[i] for i in aside])
    slope, shift = fit_logistic(margins, labels[aside] > 0)
    return Model(fitted * ratios, ratios, slope, shift)


def fit_logistic(margins: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton's
    method with a slight pull toward slope 1."""
    at, design = np.array([1.0, 0.0]), np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (chance - positive) + 0.01 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((design.T * (chance * (1 - chance))) @ design + 0.01 * np.eye(2), gradient).clip(-5, 5)
    return float(at[0]), float(at[1])


def train_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id``,
    ``label`` 0 or 1) with the texts of ``docs``. Rows without a label or
    document are left out; a NULL text is empty."""
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "label")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, bounds = text_features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], ["doc_id", "label", "features"])

    # The sample is broadcast: its size has a bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    found = map_batches(rows, features, "doc_id bigint, label int, features array<int>").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    lists = found.column("features").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    rows = [x.values.to_numpy() for x in lists]
    return fit_model(rows, found.column("label").to_numpy())


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sent.value.score(*text_features(batch.column("text"))))], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id bigint, score double")
