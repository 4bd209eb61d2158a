"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts within each partition and shuffles only the
counts. The model is a matrix of log-probabilities with at most ``MAX_MODEL_CELLS`` entries. It is
broadcast and multiplied with the sparse count matrix of each batch of texts.

Plain naive Bayes is overconfident even for a script it has never seen. To offset this, the trained
languages are scored alongside a "foreign" background class that is uniform over all buckets. This
class is never predicted, but it absorbs some of the probability mass.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.batches import changes, slice_by_size, configure_arrow_batch_size
from stormledger.operators.sizing import repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
MAX_MODEL_CELLS = 1 << 24
# Prior odds of the background class, and the factor applied to them for each unseen n-gram.
FOREIGN_ODDS = 0.01
UNSEEN_FACTOR = 20

_MAX_BUCKET_BITS = 18
_WINDOW_CHARS = 1 << 16
# Minimum size per text when slicing a batch, so a row index and a bucket fit in 32 bits together.
_MIN_TEXT_CHARS = 8
# The golden-ratio multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# Almost all characters from this code point on are ideographs.
_IDEOGRAPHIC_PLANES = 0x20000


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log-prior and per-bucket log-probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def train_language_model(
    docs: DataFrame,
    *,
    max_order: int = 3,
    smoothing: float = 0.05,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on all n-grams of 1 to ``max_order`` characters in the labelled texts.

    Letters are lowercased and separators between words collapse to one space. Rows with a null
    language, a null text or no letters are skipped; if none remain, the model has no languages.
    Duplicate rows count each time. The number of hash buckets shrinks when there are many
    languages, and more than ``MAX_LANGUAGES`` raises ``ValueError``. Other columns are ignored.
    """
    if max_order < 1 or smoothing <= 0:
        raise ValueError("max_order and smoothing must be positive")
    labelled_df = docs.select(
        F.col(language_column).cast("string").alias("language"),
        _blank_if_no_letters(F.col(text_column)).alias("text"),
    ).filter(F.col("language").isNotNull())
    labels = sorted(
        row[0]
        for row in labelled_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    bits = min(
        _MAX_BUCKET_BITS, (MAX_MODEL_CELLS // max(len(labels), 1)).bit_length() - 1
    )

    count_matrix = _count_ngrams(
        repartition_small_input(labelled_df), labels, max_order, bits
    )
    trained_indices = np.flatnonzero(count_matrix[:, -1])
    counts = count_matrix[trained_indices, :-1]
    doc_counts = count_matrix[trained_indices, -1]
    # Buckets never seen in training must not favour any language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    languages = tuple(labels[index] for index in trained_indices)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, max_order
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, most likely language ``lang_pred`` and its probability ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. An unseen script scores near 0, but an unseen language in a known script is
    classified as the closest trained one. Long texts are not truncated. Ties go to the first
    language in code point order. Duplicate rows are preserved, ids may be null, and empty input
    returns no rows. Other columns are ignored.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    prediction = _guess(docs.sparkSession, model, F.col("text"))
    predictions_df = repartition_small_input(texts_df).select(
        "id", prediction.alias("guess")
    )
    return predictions_df.select(F.col("id").alias(id_column), "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages; if it is omitted and the model has none,
    every text with letters is kept. Texts without letters are always dropped. All columns are
    preserved. See ``identify_languages`` for edge cases.
    """
    if languages is None and not model.languages:
        return docs.filter(_blank_if_no_letters(F.col(text_column)) != "")
    prediction = _guess(docs.sparkSession, model, F.col(text_column))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        F.exists(
            F.array(prediction),
            lambda x: x["lang_pred"].isin(sorted(allowed_languages))
            & (x["score"] >= min_score),
        )
    )


def _blank_if_no_letters(text: Column) -> Column:
    """Return the text as valid UTF-8 if it contains a letter, otherwise an empty string."""
    text = text.cast("string")
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text)).otherwise("")


def _count_ngrams(
    labelled_df: DataFrame, labels: list[str], max_order: int, bits: int
) -> np.ndarray:
    """Return a language-by-bucket count matrix, with document counts in an extra last column."""
    configure_arrow_batch_size(labelled_df.sparkSession)
    folding_bc = _broadcast_folding_table(labelled_df.sparkSession)
    width = (1 << bits) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(labels) * width, np.int64)
        for batch in batches:
            label_indices = pc.index_in(
                batch["language"], pa.array(labels, pa.string())
            ).to_numpy()
            row_offsets = label_indices.astype(np.int64) * width
            has_letters = pc.binary_length(batch["text"]).to_numpy() > 0
            np.add.at(totals, row_offsets[has_letters] + width - 1, 1)
            for rows, buckets, counts in _iter_ngram_counts(
                batch["text"], folding_bc.value, max_order, bits
            ):
                np.add.at(totals, row_offsets[rows] + buckets, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    counts_df = (
        labelled_df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    flat_counts = np.zeros(len(labels) * width, np.int64)
    flat_counts[cells] = counts
    return flat_counts.reshape(len(labels), width)


def _guess(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Predict the language of ``text`` as a struct of ``lang_pred`` and ``score``."""
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    configure_arrow_batch_size(spark)
    log_priors, log_probabilities = _with_foreign_language(model)
    log_probs_bc = spark.sparkContext.broadcast(log_probabilities)
    folding_bc = _broadcast_folding_table(spark)
    labels = pa.array([*model.languages, UNDETERMINED])
    max_order = model.max_order
    bits = model.log_probabilities.shape[1].bit_length() - 1

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        log_scores = np.repeat(log_priors[:, None], len(texts), axis=1)
        for rows, buckets, counts in _iter_ngram_counts(
            texts, folding_bc.value, max_order, bits
        ):
            starts = np.flatnonzero(changes(rows))
            for class_scores, log_probs in zip(log_scores, log_probs_bc.value):
                class_scores[rows[starts]] += np.add.reduceat(
                    log_probs.take(buckets) * counts, starts
                )
        has_letters = pc.binary_length(texts).to_numpy() > 0
        best_indices = np.where(
            has_letters, log_scores[:-1].argmax(axis=0), len(labels) - 1
        )
        odds = np.exp(log_scores - log_scores.max(axis=0))
        score = has_letters * odds[:-1].max(axis=0) / odds.sum(axis=0)
        return pa.StructArray.from_arrays(
            [labels.take(best_indices), score], ["lang_pred", "score"]
        )

    return predict_language(_blank_if_no_letters(text))


def _with_foreign_language(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's log-priors and log-probabilities with the background class appended."""
    seen = model.log_probabilities.any(axis=0)
    background_log_probs = np.log(
        np.where(seen, 1 / len(seen), UNSEEN_FACTOR), dtype=np.float32
    )
    log_priors = np.append(model.log_priors, np.log(FOREIGN_ODDS))
    return log_priors, np.vstack([model.log_probabilities, background_log_probs])


def _iter_ngram_counts(
    texts: pa.Array, folding_table: np.ndarray, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse count matrix in chunks of ``(rows, buckets, counts)``, sorted by row."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_CHARS)
    for chunk in slice_by_size(sizes, _WINDOW_CHARS):
        chars, rows = _normalize_texts(texts[chunk].to_pylist(), folding_table)
        for start in range(0, len(chars), _WINDOW_CHARS):
            window = slice(start, start + _WINDOW_CHARS + max_order - 1)
            cells = np.sort(
                _encode_ngram_cells(chars[window], rows[window], max_order, bits)
            )
            run_starts = np.flatnonzero(changes(cells))
            unique_cells = cells[run_starts].astype(np.int64)
            counts = np.diff(run_starts, append=len(cells))
            yield chunk.start + (unique_cells >> bits), unique_cells & (
                (1 << bits) - 1
            ), counts


def _normalize_texts(
    texts: list[str], folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with single spaces around words, and their row indices."""
    padded = [f" {text} " for text in texts]
    chars = folding_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), list(map(len, padded)))
    is_letter = chars != _SPACE
    keep_mask = is_letter | changes(rows)
    keep_mask[1:] |= is_letter[:-1]
    return chars[keep_mask], rows[keep_mask]


def _encode_ngram_cells(
    chars: np.ndarray, rows: np.ndarray, max_order: int, bits: int
) -> np.ndarray:
    """Pack the row index and hash bucket of each n-gram starting in the window into one integer.

    N-grams that cross a text boundary are skipped.
    """
    cells = []
    hashes = np.zeros(len(chars), np.uint32)
    row_bits = rows << bits
    for offset in range(min(max_order, len(chars))):
        count = min(_WINDOW_CHARS, len(chars) - offset)
        hashes = (hashes[:count] + chars[offset : offset + count]) * _MULTIPLIER
        within_text = rows[:count] == rows[offset : offset + count]
        cells.append((row_bits[:count] | (hashes >> (32 - bits)))[within_text])
    return np.concatenate(cells)


def _broadcast_folding_table(spark: SparkSession) -> Broadcast[np.ndarray]:
    return spark.sparkContext.broadcast(_build_folding_table())


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks and maps the rest to space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_IDEOGRAPHIC_PLANES] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(_IDEOGRAPHIC_PLANES))
    ]
    return table
