"""Toxicity scores by a classifier chain.

Categories are predicted in turn.  Each has a linear model over the words of a text, and every later
model also sees the probabilities of the earlier categories.  For training these are predicted out
of fold, so that later models learn from probabilities as uncertain as they will meet.

A text is the set of its words, of their beginnings, and of the beginnings that several different
words of it share.  So neither length nor repetition drowns a few telling words, and unseen forms of a
known stem are recognised, also where one such form alone says little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.tables import free_name, read_table
from crimescope.session import checkpoint_root

WORD = re.compile(r"[^\W\d_]+|[^\w\s]{2,}")
STEMS = (4, 5)
SAMPLE_ROWS = 20_000
FEATURES = 800
FOLDS = 4
LEAST_DOCUMENTS = 3
CATEGORIES = ("low_quality", "toxic")
CACHE_WORDS = 500_000
TOXIC = 0.3


class Chain(NamedTuple):
    """A fitted chain: the place of each feature, and for each category its weights.

    A category's weights are those of the features, then of the earlier categories, then the bias.
    """

    categories: tuple[str, ...]
    places: dict[str, int]
    weights: list[np.ndarray]


def _stems(word: str) -> list[str]:
    return [word[:size] for size in STEMS if len(word) >= size]


def _features(text: str | None) -> set[str]:
    """Words as they are, stems with a hyphen, and stems of several words with two."""
    words = set(WORD.findall((text or "").lower()))
    stems = Counter(stem for word in words for stem in _stems(word))
    return {*words, *[f"{stem}-" for stem in stems], *[f"{stem}--" for stem, n in stems.items() if n > 1]}


class _Reader:
    """Places of the features in a text, remembering the words it has seen."""

    def __init__(self, places: dict[str, int]):
        self.places = places
        self.known: dict[str, tuple] = {}  # empty for words without a feature

    def _find(self, word: str) -> tuple:
        """Places that the word sets by itself, and those that it sets together with another word."""
        stems = _stems(word)
        both = [word, *[f"{stem}-" for stem in stems]], [f"{stem}--" for stem in stems]
        found = tuple([self.places[feature] for feature in features if feature in self.places] for features in both)
        return found if any(found) else ()

    def read(self, text: str | None) -> list[int]:
        known, found, once = self.known, set(), set()
        if len(known) > CACHE_WORDS:
            known.clear()
        for word in set(WORD.findall((text or "").lower())):
            places = known.get(word)
            if places is None:
                known[word] = places = self._find(word)
            if places:
                alone, together = places
                found.update(alone, once.intersection(together))
                once.update(together)
        return sorted(found)


def _logit(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, labels: np.ndarray, width: int,
                penalty: float = 2e-4, rounds: int = 300) -> np.ndarray:
    """Logistic regression with an absolute-value penalty, by accelerated proximal gradient steps.

    The features set in each text are given as pairs (row, column); `extra` has dense columns.
    """
    n = len(labels)
    dense = np.column_stack([extra, np.ones(n)])
    weights = ahead = np.zeros(width + dense.shape[1])
    most = max(1.0, np.bincount(rows, minlength=n).max(initial=0) + dense.shape[1])
    step, momentum = 4.0 / np.sqrt(most), 1.0
    value = lambda w: np.bincount(rows, w[columns], n) + dense @ w[width:]
    loss = lambda z: np.mean(np.logaddexp(0, z) - labels * z)
    free = np.r_[np.full(width + extra.shape[1], penalty), 0.0]
    for _ in range(rounds):
        z = value(ahead)
        error = (_logit(z) - labels) / n
        slope = np.r_[np.bincount(columns, error[rows], width), dense.T @ error]
        while True:
            moved = ahead - step * slope
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * free, 0)
            change = new - ahead
            if loss(value(new)) <= loss(z) + slope @ change + change @ change / (2 * step) + 1e-12:
                break
            step /= 2
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        if np.abs(new - weights).max() < 1e-3:
            return new
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum, step = new, following, step * 1.1
    return weights


def _predict(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, width: int) -> np.ndarray:
    return _logit(np.bincount(rows, weights[columns], len(extra)) + extra @ weights[width:-1] + weights[-1])


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_rows: int = SAMPLE_ROWS,
              features: int = FEATURES) -> Chain:
    """Fit a chain to the texts of `docs` by `labels` (doc_id and one 0/1 column for each category).

    At most `sample_rows` labels are used, those with the smallest hash of doc_id.  They are broadcast
    to find their texts, and the driver holds the chosen features of these.  Rows without a label in some
    category are left out.  Without any rows, or where a category has one value alone, its probability is
    constant.
    """
    checkpoint_root(docs.sparkSession)
    categories = tuple(categories)
    marked = labels.select("doc_id", F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
    chosen = (marked.filter(F.forall("labels", lambda label: label.isNotNull()))
              .orderBy(F.xxhash64("doc_id"), "labels").limit(sample_rows).checkpoint())
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, ...], Counter] = {}
        for batch in batches:
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("labels").to_pylist(), strict=True):
                seen.setdefault(tuple(marks), Counter()).update(_features(text))
        for marks, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts)), pa.array([list(marks)] * len(counts), pa.list_(pa.int32())),
                 pa.array(list(counts.values()), pa.int64())], names=["feature", "labels", "documents"])

    sizes = {tuple(row["labels"]): row["count"] for row in chosen.groupBy("labels").count().collect()}
    total = sum(sizes.values())
    counted = sample.mapInArrow(tally, "feature string, labels array<int>, documents long")
    with_label = [F.sum(F.when(F.get("labels", F.lit(i)) == 1, F.col("documents")).otherwise(0)).alias(f"with{i}")
                  for i in range(len(categories))]
    counted = (counted.groupBy("feature").agg(F.sum("documents").alias("documents"), *with_label)
               .filter(F.col("documents") >= LEAST_DOCUMENTS).checkpoint())
    picked: dict[str, int] = {}
    telling_places: list[list[int]] = [[] for _ in categories]
    for i in range(len(categories)):
        # Chi-squared of the feature against the category, for features that speak for it.
        share = sum(n for marks, n in sizes.items() if marks[i] == 1) / max(total, 1)
        if 0 < share < 1:
            expected = F.col("documents") * share
            score = (F.col(f"with{i}") - expected) ** 2 / (expected * (1 - share) * (1 - F.col("documents") / (total + 1)))
            telling = counted.filter(F.col(f"with{i}") > expected)
            for row in telling.orderBy(score.desc(), "feature").limit(features // len(categories)).collect():
                telling_places[i].append(picked.setdefault(row["feature"], len(picked)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(picked)
        for batch in batches:
            found = [reader.read(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), batch.column("labels"), batch.column("fold")],
                names=["found", "labels", "fold"])

    table = (sample.select("text", "labels", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))
             .mapInArrow(read, "found array<int>, labels array<int>, fold long").toArrow())
    found, marks = table.column("found").combine_chunks(), np.array(table.column("labels").to_pylist(), int)
    marks = marks.reshape(-1, len(categories))
    counts = np.diff(found.offsets.to_numpy()) if len(marks) else np.zeros(0, int)
    rows, columns = np.repeat(np.arange(len(marks)), counts), found.flatten().to_numpy()
    width, fold = len(picked), table.column("fold").to_numpy()
    earlier, weights = np.zeros((len(marks), 0)), []
    for i in range(len(categories)):
        labels_here = marks[:, i]
        if len(set(labels_here.tolist())) < 2:
            bias = 30.0 if labels_here.any() else -30.0
            weights.append(np.r_[np.zeros(width + earlier.shape[1]), bias])
            earlier = np.column_stack([earlier, np.full(len(marks), float(bias > 0))])
            continue
        own = np.isin(columns, telling_places[i])
        own_rows, own_columns = rows[own], columns[own]
        weights.append(_fit_linear(own_rows, own_columns, earlier, labels_here, width))
        if i + 1 == len(categories):
            break
        outside = np.zeros(len(marks))
        for k in range(FOLDS):
            inside = fold != k
            among = inside[own_rows]
            place = np.cumsum(inside) - 1
            fitted = _fit_linear(place[own_rows[among]], own_columns[among], earlier[inside], labels_here[inside], width)
            outside[~inside] = _predict(fitted, own_rows, own_columns, earlier, width)[~inside]
        earlier = np.column_stack([earlier, outside])
    return Chain(categories, picked, weights)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add the probability of each category as a column named p_ and the category.

    Null and empty texts have no features and get the models' base rates.  All columns of `docs` are
    kept; one already named so is replaced.
    """
    # Only features that some model uses take part.
    used = {f: i for f, i in chain.places.items() if any(w[i] != 0 for w in chain.weights)}
    places = {f: n for n, f in enumerate(used)}
    at = np.array(list(used.values()), int)
    width = len(chain.places)
    weights = [np.r_[w[at], w[width:]] for w in chain.weights]

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = _Reader(places)
        for texts in batches:
            found = [reader.read(text) for text in texts]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            columns = np.array([i for f in found for i in f], int)
            earlier = np.zeros((len(found), 0))
            for w in weights:
                earlier = np.column_stack([earlier, _predict(w, rows, columns, earlier, len(places))])
            yield pd.Series(list(earlier))

    names, scores = [f"p_{category}" for category in chain.categories], free_name(docs, "scores")
    scored = docs.drop(*names).withColumn(scores, score(F.col("text").cast("string")))
    return scored.select("*", *[F.col(scores)[i].alias(name) for i, name in enumerate(names)]).drop(scores)


def fit_corpus_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for documents: low quality first, then toxicity."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(docs, marks, CATEGORIES)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC) -> DataFrame:
    """The documents whose probability of being toxic is below `threshold`."""
    scored = score_documents(docs, fit_corpus_chain(docs, labels))
    return scored.filter(F.col("p_toxic") < threshold).select(*docs.columns)


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a chain fitted to the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_corpus_chain(docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs.select("doc_id", "text"), chain).select(
        "doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= TOXIC).alias("toxic"))
