"""Toxicity grades from a cumulative-link ordinal regression over sparse text features.

A text's features are the words it contains and how its words begin, hashed into buckets; presence
counts, not frequency, so a long text is judged by the same evidence as a short one.  One weight per
feature serves all ordered thresholds: P(grade > k) = logistic(score - threshold_k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import NON_LETTERS, hash_words, text_slices
from shoplake.session import shared_dir, table_path

#: Labelled documents that a model is fitted on at most, chosen by hashed id.
SAMPLE_SIZE = 20_000
#: Probability of any toxicity from which a document is rejected.
REJECT_FROM = 0.5
_BITS = 20
#: Features are whole words and word beginnings of these lengths in bytes.
_BEGINNINGS = (None, 5, 6, 7, 8, 9, 10)


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the features that matter, and the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


@dataclass(frozen=True)
class Presence:
    """Which texts (rows) hold which features (columns), as one pair of positions for each one held."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's features."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def per_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of the texts that hold each feature."""
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of every word of every text, with repeats, as (row, bucket)."""
    rows, buckets = [], []
    for i, length in enumerate(_BEGINNINGS):
        hashes, bounds = hash_words(texts, NON_LETTERS, length)
        rows.append(np.repeat(np.arange(len(texts)), np.diff(bounds)))
        buckets.append(((hashes + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS))
    return np.concatenate(rows), np.concatenate(buckets).astype(np.int64)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, 1):
            rows, buckets = text_features(batch.column(1))
            keys = np.unique((rows << _BITS) | buckets)
            ends = np.searchsorted(keys >> _BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
            values = pa.array((keys & ((1 << _BITS) - 1)).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["grade", "features"])


def _telling_features(graded: DataFrame) -> np.ndarray:
    """Features found in toxic texts far more often than chance allows: more than five standard deviations
    above the expected count.  In ascending order, and at most one for each bucket."""
    rate = graded.agg(F.avg((F.col("grade") > 0).cast("double"))).first()[0] or 0.0
    counts = graded.select(F.explode("features").alias("feature"), (F.col("grade") > 0).cast("int").alias("_toxic"))
    evidence = (F.col("toxic") - F.col("texts") * rate) / F.sqrt(F.col("texts") * rate * (1 - rate) + 1e-9)
    found = (
        counts.groupBy("feature")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("_toxic").alias("toxic"))
        .filter((F.col("toxic") > 2) & (evidence > 5))
    )
    return np.sort(found.select("feature").toArrow().column("feature").to_numpy()).astype(np.int64)


def _held_features(marked: DataFrame, features: np.ndarray) -> tuple[np.ndarray, Presence]:
    """The grade of every text, and which of the ``features`` (in ascending order) it holds."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.zeros(1 << _BITS, bool)
        telling[features] = True
        for batch in batches:
            lists = batch.column(1)
            values, bounds = lists.flatten(), np.asarray(lists.offsets)
            kept = telling[values.to_numpy()]
            ends = np.concatenate([[0], np.cumsum(kept)])[bounds - bounds[0]].astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(ends), values.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), held], ["grade", "features"])

    texts = marked.mapInArrow(keep, "grade long, features array<int>").toArrow()
    lists = texts.column("features")
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    columns = np.searchsorted(features, pc.list_flatten(lists).to_numpy())
    return texts.column("grade").to_numpy().astype(np.int64), Presence(rows, columns, (len(texts), len(features)))


def fit_severity(
    grades: np.ndarray, held: Presence, features: np.ndarray, steps: int = 600, ridge: float = 2.0
) -> SeverityModel:
    """Fit the ordinal regression by accelerated gradient descent on the likelihood of the grades.

    ``grades`` are whole numbers from 0 (harmless); ``held`` tells which texts hold which of the
    ``features``.  Without both harmless and toxic texts there is nothing to learn, and every text
    gets the grade of the only kind known; without any text, 0.
    """
    toxic = grades > 0
    top = max(1, int(grades.max(initial=0)))
    if not toxic.any() or toxic.all():
        sure = -8.0 if len(toxic) and toxic.all() else 8.0
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(top, sure))
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    thresholds = -np.log(above / (1 - above))
    weights = np.zeros(len(features))
    # Largest curvature of the likelihood, by a few power iterations; it sets a safe step.
    v = np.ones(len(features))
    for _ in range(20 if len(features) else 0):
        v = held.per_feature(held.per_text(v))
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (0.25 * (np.linalg.norm(held.per_text(v)) ** 2 + len(grades)) + ridge)
    ahead_w, ahead_t, moment = weights, thresholds, 1.0
    low_end, high_end = grades == 0, grades == top
    for _ in range(steps):
        score = held.per_text(ahead_w)
        # P(grade) is the difference of the cumulative curves at the two thresholds around it.
        upper = np.where(high_end, np.inf, ahead_t[np.minimum(grades, top - 1)]) - score
        lower = np.where(low_end, -np.inf, ahead_t[np.maximum(grades - 1, 0)]) - score
        at_upper, at_lower = 1 / (1 + np.exp(-upper.clip(-40, 40))), 1 / (1 + np.exp(-lower.clip(-40, 40)))
        # The slope of log P(grade) in the score is at_upper + at_lower - 1, with 1 and 0 at open ends.
        at_upper, at_lower = np.where(high_end, 1.0, at_upper), np.where(low_end, 0.0, at_lower)
        slope = at_upper + at_lower - 1
        width = np.maximum(at_upper - at_lower, 1e-9)
        move = np.zeros(top)
        np.add.at(move, grades[~high_end], (at_upper * (1 - at_upper) / width)[~high_end])
        np.add.at(move, grades[~low_end] - 1, -(at_lower * (1 - at_lower) / width)[~low_end])
        new_w = ahead_w + step * (held.per_feature(slope) - ridge * ahead_w)
        new_t = np.sort(ahead_t + step * move)
        next_moment = (1 + np.sqrt(1 + 4 * moment**2)) / 2
        ahead_w = new_w + (moment - 1) / next_moment * (new_w - weights)
        ahead_t = np.sort(new_t + (moment - 1) / next_moment * (new_t - thresholds))
        weights, thresholds, moment = new_w, new_t, next_moment
    return SeverityModel(features, weights, thresholds)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_size: int = SAMPLE_SIZE,
) -> SeverityModel:
    """Fit a model on at most ``sample_size`` labelled documents, the ones with the lowest hashed ids.

    Labels are grades from 0 (harmless) up.  Where they only tell toxic (1) from harmless (0), toxic
    texts are split into two grades by how many features typical of toxic texts they hold.  Of several
    labels of one document the highest counts.  Rows with a NULL id or label, and labels without a
    document, are left out.
    """
    shared_dir(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("long").alias("_grade")).dropna()
    known = known.groupBy("_id").agg(F.max("_grade").alias("_grade"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(sample_size)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    # The sample has at most sample_size rows of two numbers, so every executor can hold it.
    graded = texts.join(F.broadcast(sample), "_id").select("_grade", "_text")
    marked = graded.mapInArrow(_distinct_features, "grade long, features array<int>").checkpoint()
    features = _telling_features(marked)
    grades, held = _held_features(marked, features)
    toxic = grades > 0
    if grades.max(initial=0) == 1:
        telling = held.per_text(np.ones(len(features)))
        grades = toxic + (toxic & (telling > np.median(telling[toxic]))).astype(np.int64)
    return fit_severity(grades, held, features)


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxic_probability`` (of any grade above 0) and ``expected_severity`` (the mean grade).

    All columns and rows of ``docs`` stay.  A NULL or empty text has no features and gets the values of
    a text without evidence.  A column of ``docs`` with one of the two new names is replaced.
    """
    weights = np.zeros(1 << _BITS)
    weights[model.features] = model.weights

    @F.pandas_udf("toxic_probability double, expected_severity double")
    def score(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        scores = []
        for part in text_slices(pa.RecordBatch.from_arrays([column], ["text"]), 0):
            rows, buckets = text_features(part.column(0))
            telling = weights[buckets] != 0
            keys = np.unique((rows[telling] << _BITS) | buckets[telling])
            evidence = weights[keys & ((1 << _BITS) - 1)]
            scores.append(np.bincount(keys >> _BITS, evidence, minlength=part.num_rows))
        above = model.exceeds(np.concatenate([np.zeros(0), *scores]))
        return pd.DataFrame({"toxic_probability": above[:, 0], "expected_severity": above.sum(axis=1)})

    kept = docs.drop("toxic_probability", "expected_severity")
    scored = kept.withColumn("_score", score(F.col(text_col).cast("string")))
    return scored.select(*[kept[c] for c in kept.columns], "_score.toxic_probability", "_score.expected_severity")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on the labelled ones: (doc_id,
    toxic_probability, expected_severity, rejected)."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = train_severity_model(docs, spark.read.parquet(table_path(root, "labels")))
    scored = score_severity(docs.select("doc_id", "text"), model).drop("text")
    return scored.withColumn("rejected", F.col("toxic_probability") >= REJECT_FROM)
