"""A document quality filter trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a weighted sum of its text features, and document A is preferred to B with
probability ``sigmoid(strength_a - strength_b)``. The weights minimise the logistic loss on the
feature differences of a bounded sample of pairs. The model gives a ranking but has no intercept,
so the threshold is an exact quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.batches import configure_arrow_batch_size, iter_text_windows
from stormledger.operators.sizing import repartition_small_input
from stormledger.operators.statistics import compute_percentiles
from stormledger.storage.scratch import materialize

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "prose_marks": b".,;:'\"-()",
    "exclamations": b"!?",
    "markup": b"<>[]{}|/\\=_`",
    "symbols": b"#$%&*+@^~",
    "controls": bytes([*range(9), 11, 12, *range(14, 32), 127]),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_words",
    "repeated_words",
    "doubled_words",
    "repeated_lines",
    "unfinished_lines",
)

_BYTE_CLASS_MASKS = np.array(
    [np.bincount(list(chars), minlength=256) for chars in _BYTE_CLASSES.values()]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_PAIRS_PER_ROW = 4
# Additive smoothing: defect rates are computed as if every text had this many extra clean words and
# lines, so that a single defect does not over-penalise a very short text.
_BENEFIT_OF_DOUBT = 3
_RIDGE = 1e-6
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear model over ``FEATURES``, with a decision boundary if one was learned from labels."""

    weights: tuple[float, ...]
    label_boundary: float = -math.inf

    def strength(self, text: Column) -> Column:
        """Return the strength of the full text, or null if the text is null or has no words."""
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_feature_matrix(texts) * weights).sum(axis=1), from_pandas=True
            )

        return compute_strengths(text.cast("string").cast("binary"))


def fit_to_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` document ids.

    Pairs are sampled by hash and are not deduplicated. Pairs with a null or unknown id or a text
    without words are skipped. If no pairs remain, all texts get the same strength.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = materialize(pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs))
    ids = pairs.select(F.explode(F.array("winner", "loser")).alias("id")).distinct()
    sample, features = _sample_features(docs, ids, id_column, text_column)
    pair_columns = pairs.toArrow().columns
    indices = [pc.index_in(col, sample["id"].combine_chunks()) for col in pair_columns]
    winners, losers = (
        col.to_numpy() for col in pa.table(indices, ["winner", "loser"]).drop_null()
    )
    return Ranker(_fit_bradley_terry(features[winners] - features[losers]))


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    Each document is paired with a few that have a different label, and the higher label wins.
    Labels of 1 or more mark documents to keep. Null ids, null labels and texts without words are
    skipped. If an id has several labels, the lowest is used. With fewer than two distinct labels,
    all texts get the same strength.
    """
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("y")
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("y").alias("label"))
        .join(docs.select(F.col(id_column).alias("id")).distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    sample, features = _sample_features(
        docs, materialize(sampled_labels), id_column, text_column
    )
    label_values = sample["label"].to_numpy()
    winners, losers = _sample_pairs(label_values)
    weights = _fit_bradley_terry(features[winners] - features[losers])
    return Ranker(weights, _find_best_threshold(features @ weights, label_values >= 1))


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    *,
    quantile: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``strength``, ``score`` and ``predicted`` (1 to keep, 0 to drop).

    The score is the probability that the text is preferred to one at the given ``quantile`` of all
    strengths. Rows scoring at least 0.5 are kept. The default quantile is the one that best
    reproduces the ranker's training labels; a ranker without labels keeps every text with words.

    A text that is null or has no words gets a null strength and a score of 0, and is excluded from
    the quantile. Long texts are not truncated. Ties at the threshold are kept. Duplicate rows are
    preserved and each counts towards the quantile. Ids may be null. Empty input returns no rows.
    Other columns are ignored.
    """
    strengths = _materialize_strengths(
        docs, ranker, text_column, F.col(id_column).alias("id")
    )
    score = _score(F.col("strength"), _resolve_threshold(strengths, ranker, quantile))
    return strengths.select(
        F.col("id").alias(id_column),
        "strength",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def filter_by_quality(
    docs: DataFrame,
    ranker: Ranker,
    *,
    quantile: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks to keep, with all their columns.

    Texts are scored a second time to avoid shuffling them in a join.
    """
    threshold = _resolve_threshold(
        _materialize_strengths(docs, ranker, text_column), ranker, quantile
    )
    return docs.where(_score(ranker.strength(F.col(text_column)), threshold) >= 0.5)


def _materialize_strengths(
    docs: DataFrame, ranker: Ranker, text_column: str, *extra_columns: Column
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    texts = repartition_small_input(
        docs.select(*extra_columns, F.col(text_column).alias("text"))
    )
    return materialize(
        texts.withColumn("strength", ranker.strength(F.col("text"))).drop("text")
    )


def _resolve_threshold(
    strengths: DataFrame, ranker: Ranker, quantile: float | None
) -> float:
    if quantile is None:
        is_below_boundary = F.col("strength") < ranker.label_boundary
        n_below, total = strengths.agg(
            F.count_if(is_below_boundary), F.count("strength")
        ).first()
        if n_below in (0, total) and math.isfinite(ranker.label_boundary):
            # The boundary is outside the range of strengths, so no quantile can represent it.
            return ranker.label_boundary
        # Use the midpoint between the closest strengths on either side of the boundary.
        quantile = (n_below - 0.5) / (total - 1) if n_below else 0.0
    (threshold,) = compute_percentiles(strengths, "strength", [quantile])
    return threshold or 0.0


def _score(strength: Column, threshold: float) -> Column:
    return F.coalesce(1 / (1 + F.exp(threshold - strength)), F.lit(0.0))


def _sample_features(
    docs: DataFrame, sample: DataFrame, id_column: str, text_column: str
) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample and its feature matrix, keeping ids that have a text with words."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        matrix = _feature_matrix(texts)
        offsets = pa.array(np.arange(len(matrix) + 1) * len(FEATURES), pa.int32())
        has_no_words = pa.array(np.isnan(matrix[:, 0]))
        return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=has_no_words)

    configure_arrow_batch_size(docs.sparkSession)
    text = F.col(text_column).cast("string").cast("binary")
    featurized = (
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .join(F.broadcast(sample), "id")
        .withColumn("features", compute_features("text"))
        .groupBy(*sample.columns)
        .agg(F.min("features").alias("features"))
        .toArrow()
        .drop_null()
        .sort_by("id")
    )
    return featurized, pc.list_flatten(featurized["features"]).to_numpy().reshape(
        -1, len(FEATURES)
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all NaN for a text without words."""
    matrix = np.full((len(texts), len(FEATURES)), np.nan)
    for row, scalar in enumerate(texts):
        text = scalar.as_py()
        if text and not text.isspace():
            matrix[row] = _extract_features(text)
    return matrix


def _extract_features(text: bytes) -> list[float]:
    """Compute ``FEATURES``, scaled to roughly [0, 1] so that one L2 penalty suits all weights.

    Every word is processed, but only counts as repeated if it occurs earlier in the same window.
    """
    byte_counts = np.zeros(256, np.int64)
    n_words = 0
    n_repeated = 0
    n_doubled = 0
    for window in iter_text_windows(text):
        byte_counts += np.bincount(np.frombuffer(window, np.uint8), minlength=256)
        window_words = window.split()
        n_words += len(window_words)
        n_repeated += len(window_words) - len(set(window_words))
        n_doubled += sum(map(operator.eq, window_words, window_words[1:]))
    n_non_space_bytes = len(text) - byte_counts[ord(" ")]
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    return [
        *np.sqrt(_BYTE_CLASS_MASKS @ byte_counts / len(text)),
        math.log(n_words) / 10,
        math.log(n_non_space_bytes / n_words) / 3,
        math.log(n_words / len(lines)) / 5,
        n_repeated / (n_words + _BENEFIT_OF_DOUBT),
        n_doubled / (n_words + _BENEFIT_OF_DOUBT),
        (len(lines) - len(set(lines))) / (len(lines) + _BENEFIT_OF_DOUBT),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines)
        / (len(lines) + _BENEFIT_OF_DOUBT),
    ]


def _sample_pairs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with a few random rows of other labels and return (winner, loser) indices."""
    order = np.argsort(labels, kind="stable")
    start, stop = (
        np.searchsorted(labels[order], labels, side) for side in ("left", "right")
    )
    label_counts = stop - start
    rows = np.repeat(np.flatnonzero(label_counts < len(labels)), _PAIRS_PER_ROW)
    draws = np.random.default_rng(0).integers(len(labels) - label_counts[rows])
    is_winner = draws < start[rows]
    paired_rows = order[np.where(is_winner, draws, draws + label_counts[rows])]
    return np.where(is_winner, rows, paired_rows), np.where(
        is_winner, paired_rows, rows
    )


def _fit_bradley_terry(differences: np.ndarray) -> tuple[float, ...]:
    """Fit weights with Newton's method, minimising logistic loss on winner-minus-loser features."""
    n_pairs = max(len(differences), 1)
    weights = np.zeros(len(FEATURES))

    def compute_loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -differences @ w).sum() / n_pairs + _RIDGE / 2 * w @ w

    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE * weights - differences.T @ error_prob / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights.tolist())


def _find_best_threshold(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the midpoint of the gap with the fewest misclassifications, the widest on ties."""
    order = np.argsort(strengths)
    strengths = strengths[order]
    is_positive = is_positive[order]
    gaps = np.diff(strengths)
    split_indices = np.flatnonzero(gaps > 0)
    if not len(split_indices) or is_positive.all():
        return -math.inf
    extra_errors = np.cumsum(np.where(is_positive, 1, -1))
    best_split = split_indices[
        np.lexsort([-gaps[split_indices], extra_errors[split_indices]])[0]
    ]
    return float(strengths[best_split] + gaps[best_split] / 2)
