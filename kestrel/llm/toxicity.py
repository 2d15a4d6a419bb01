"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are the shares of hashed words and word beginnings in a document.  One weight vector is shared by all
severity grades; ordered thresholds on the same score separate them, so that
``P(grade <= k) = sigmoid(threshold[k] - score)``.  The model is fitted on a bounded sample
of labelled documents and applied to every document inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import PUNCTUATION, hash_words, row_slices, text_buffer
from kestrel.sources.tables import read_table

FEATURES = 1 << 18
#: Bytes at a word's beginning that stand for its inflected forms.
STEM_BYTES = 4
#: At most so many labelled documents of each kind (toxic and clean) are used for fitting.
SAMPLE_PER_LABEL = 2_000
#: Standard deviations by which a word's document frequency must differ between the labels.
LEAST_DEVIATIONS = 4.0
GRADES = 3
STRETCH_WORDS = 200
#: Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.3


@dataclass
class OrdinalModel:
    """Shared feature weights and the ordered thresholds between severity grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, score: np.ndarray) -> np.ndarray:
        """``P(grade = k)`` for k = 0, 1, 2 ... in columns."""
        upto = 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))
        return np.diff(upto, axis=1, prepend=0.0, append=1.0)


def severity_grades(toxic: np.ndarray, density: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grade 0 for clean documents; toxic ones are ranked by how dense their toxic words are
    and cut into ``grades - 1`` equal parts."""
    out = np.zeros(len(toxic), np.int64)
    if toxic.any() and grades > 2:
        cuts = np.quantile(density[toxic], np.linspace(0, 1, grades)[1:-1])
        out[toxic] = 1 + np.searchsorted(cuts, density[toxic], side="left")
    else:
        out[toxic] = 1
    return out


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray,
    importance: np.ndarray, n_features: int = FEATURES, steps: int = 400, rate: float = 0.1, penalty: float = 1e-3,
) -> OrdinalModel:
    """Penalised maximum likelihood by gradient steps with momentum.

    ``(rows, features, values)`` are the non-zero entries of the feature matrix, ``grades``
    the grade of each row and ``importance`` its share of the whole.
    """
    top = max(1, int(grades.max(initial=0)))
    used, column = np.unique(features, return_inverse=True)
    # the first threshold, the logarithms of the gaps to the next ones, then the weights
    state = np.concatenate([[1.0], np.zeros(top - 1), np.zeros(len(used))])
    speed, scale = np.zeros_like(state), np.zeros_like(state)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, steps + 1):
        gaps, weights = np.exp(state[1:top]), state[top:]
        cuts = np.concatenate([[-np.inf], state[0] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, values * weights[column], minlength=len(grades))
        upper, lower = sigmoid(cuts[grades + 1] - score), sigmoid(cuts[grades] - score)
        mass = np.maximum(upper - lower, 1e-12)
        slope_upper, slope_lower = upper * (1 - upper) / mass * importance, lower * (1 - lower) / mass * importance
        by_cut = np.array([slope_lower[grades == k + 1].sum() - slope_upper[grades == k].sum() for k in range(top)])
        beyond = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([
            beyond[:1], beyond[1:] * gaps,
            np.bincount(column, values * (slope_upper - slope_lower)[rows], minlength=len(used)) + penalty * weights,
        ])
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.999 * scale + 0.001 * gradient**2
        state = state - rate * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(n_features, np.float32)
    weights[used] = state[top:]
    return OrdinalModel(weights, state[0] + np.concatenate([[0.0], np.cumsum(np.exp(state[1:top]))]))


def _word_features(column: pa.Array, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """``(features, first)``: row 0 holds each word's feature, row 1 that of its stem; the
    words of document i are ``first[i]:first[i + 1]``."""
    buffer, half = text_buffer(column), np.uint64(n_features // 2)
    words, first = hash_words(*buffer, PUNCTUATION)
    stems, _ = hash_words(*buffer, PUNCTUATION, stem=STEM_BYTES)
    return np.stack([words % half, stems % half + half]).astype(np.int64), first


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per labelled document: its distinct features and their shares of its words in percent."""
    for batch in batches:
        features, first = _word_features(batch.column("text"), FEATURES)
        found = [np.unique(features[:, a:b], return_counts=True) for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_pydict({
            "toxic": batch.column("toxic"),
            "features": pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
            "shares": pa.array([(200 * c / max(1, c.sum())).astype(np.float32) for _, c in found], pa.list_(pa.float32())),
        })


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> OrdinalModel | None:
    """Fit on at most ``sample_per_label`` toxic and as many clean labelled documents.

    The sample is the labels with the smallest hashes of their id, so reruns agree.  Labels
    say only toxic or clean; toxic documents are graded by the density of words that are
    at least ten times as common in toxic documents.  Returns None without labels of both
    kinds.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order, "doc_id").limit(sample_per_label).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(sample_per_label)
    )
    # the sample is bounded, so it can be sent to the tasks that read the documents
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
        .dropDuplicates(["text", "toxic"])  # copies would make their words look telling
        .mapInArrow(_labelled_features, "toxic int, features array<int>, shares array<float>").toArrow()
    )
    toxic = rows["toxic"].to_numpy().astype(bool)
    if not toxic.any() or toxic.all():
        return None
    sizes = rows["features"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(toxic)), sizes)
    features = rows["features"].combine_chunks().flatten().to_numpy()
    shares = rows["shares"].combine_chunks().flatten().to_numpy().astype(np.float64)
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    in_toxic = np.bincount(features[toxic[owner]], minlength=FEATURES) / n_toxic
    in_clean = np.bincount(features[~toxic[owner]], minlength=FEATURES) / n_clean
    density = np.bincount(owner, shares * (in_toxic > 10 * in_clean + 0.02)[features], minlength=len(toxic))
    # only words whose document frequency clearly differs between the labels get a weight
    mean = (in_toxic * n_toxic + in_clean * n_clean) / len(toxic)
    deviation = np.sqrt(np.maximum(mean * (1 - mean), 1e-12) * (1 / n_toxic + 1 / n_clean))
    telling = (np.abs(in_toxic - in_clean) > LEAST_DEVIATIONS * deviation)[features]
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    importance = np.where(toxic, counts[1] / n_toxic, counts[0] / n_clean) / (counts[0] + counts[1])
    return fit_ordinal(owner[telling], features[telling], shares[telling], severity_grades(toxic, density), importance)


def worst_stretch(word_scores: np.ndarray, first: np.ndarray, stretch: int = STRETCH_WORDS) -> np.ndarray:
    """Score per hundred words of each document's worst run of ``stretch`` words.

    A document with fewer words is one run, so an insult in a long text weighs as much as
    one in a short text.
    """
    words = np.diff(first)
    sums = np.concatenate([[0.0], np.cumsum(word_scores)])
    end = np.minimum(np.arange(len(word_scores)) + stretch, np.repeat(first[1:], words))
    runs, worst, filled = sums[end] - sums[:-1], np.zeros(len(words)), words > 0
    if filled.any():
        worst[filled] = np.maximum.reduceat(runs, first[:-1][filled])
    return 100 * worst / np.clip(words, 1, stretch)


def _severity(column: pa.Array, model: OrdinalModel | None) -> tuple[np.ndarray, np.ndarray]:
    """Most likely grade and expected severity of each text."""
    if model is None or not len(column):
        return np.zeros(len(column), np.int32), np.zeros(len(column))
    found = []
    for _, rows in row_slices(column):
        features, first = _word_features(rows, len(model.weights))
        chances = model.grade_probabilities(worst_stretch(model.weights[features].sum(axis=0, dtype=np.float64), first))
        chances[np.diff(first) == 0] = np.eye(chances.shape[1])[0]
        found.append(chances)
    chances = np.concatenate(found)
    return chances.argmax(axis=1).astype(np.int32), chances @ np.arange(chances.shape[1])


def score_toxicity(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``doc_id, severity, expected_severity, toxic`` for every row of ``docs`` (``doc_id, text``).

    ``severity`` is the most likely grade.  The whole text counts.  Null and empty texts, and
    all rows without a model, have severity 0.
    """
    # proven size: one float for each of the FEATURES weights
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grade, expected = _severity(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(grade), pa.array(expected), pa.array(expected >= TOXIC_FROM)],
                names=["doc_id", "severity", "expected_severity", "toxic"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, severity int, expected_severity double, toxic boolean")


def drop_toxic(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``docs`` without toxic rows; all columns stay and nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_severity(batch.column("text"), shared.value)[1] < TOXIC_FROM))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of toxic language in every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
