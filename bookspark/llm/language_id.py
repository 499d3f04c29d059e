"""Language identification with a sparse linear model over TF-IDF character n-grams.

Document frequencies are counted over all labelled rows. The weights are fitted on a bounded sample
balanced across languages; a fifth of it is held out to calibrate the probabilities. Prediction is
a single scan without a shuffle. The model size depends on the number of hashed features and
languages, not on the corpus size.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.llm.batches import Batches, slice_batches, run_starts
from bookspark.llm.corpus import select_texts, filter_by_text
from bookspark.llm.ftrl import Example, FtrlOptimiser, fit_temperature, softmax
from bookspark.operators.lookup import Lookup

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MIN_SCORE = 0.5

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
CALIBRATE_EVERY = 5

# Limits the rows per slice so that a row index and a feature index fit in one 32-bit sort key.
_SLICE_BYTES = 2**18
_ASCII_LETTER_OR_SPACE = np.array(
    [c if chr(c).isalpha() else 32 for c in range(128)], np.uint32
)
_MODEL_SCHEMA = "languages array<string>, features array<long>, weights array<float>, temperature double"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``weights[rows[f]]`` holds the weights of feature ``f``; row 0 is zeros."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, documents: list[str]) -> np.ndarray:
        """Return the calibrated probability of each language for one slice of texts."""
        row_starts, features, values = _tf_idf(documents, self.idf)
        logits = np.add.reduceat(
            values[:, None] * self.weights[self.rows[features]], row_starts
        )
        return softmax(logits.astype(np.float64) / self.temperature)


def fit_language_identifier(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``, training on at most ``max_rows`` untruncated texts.

    Rows with a null ``lang`` are excluded, and texts without letters are not sampled. The sample
    and its order depend only on the data, so the model is the same on any cluster.
    """
    labelled = select_texts(docs, lang="string").filter(F.isnotnull("lang"))
    rows_per_language = Lookup(labelled.groupBy("lang").count(), ["lang"])
    language_count, row_count = rows_per_language.table.selectExpr(
        "count(*)", "sum(count)"
    ).first()
    idf = _inverse_document_frequencies(labelled, row_count or 0)

    sample_bucket = F.pmod(F.xxhash64("row_key"), F.col("count"))
    sample = (
        rows_per_language.attach(labelled, "row_key")
        .filter(sample_bucket < math.ceil(max_rows / max(language_count, 1)))
        .filter(_has_letter(F.col("text")))
        .orderBy(F.xxhash64("row_key", "lang"))
        .limit(max_rows)
        .select("text", "lang")
    )
    fitted = sample.mapInArrow(
        partial(_fit_weights, idf, optimiser), _MODEL_SCHEMA
    ).collect()
    languages, features, weights, temperature = (
        fitted[0] if fitted else ([], [], [], 1.0)
    )
    feature_to_row = np.zeros(NUM_FEATURES, np.int32)
    feature_to_row[features] = np.arange(1, len(features) + 1)
    padded_weights = np.array([0.0] * len(languages) + weights, np.float32)
    shape = (len(features) + 1, len(languages))
    return LanguageIdentifier(
        languages, idf, feature_to_row, padded_weights.reshape(shape), temperature
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, predicted language ``lang_pred`` and its probability ``score`` per row.

    A text that is null, empty or has no letters is ``und`` with score 0, as is every text if the
    model has no languages. Long texts are not truncated. Ties between languages are broken
    alphabetically. Duplicate rows and rows with null ids each produce an output row. Other columns
    are ignored; empty input gives an empty result.
    """
    prediction = _predict_language(docs, model, F.col("text"))
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("best"))
        .select("doc_id", "best.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose predicted language scores at least ``min_score``, preserving all columns.

    A model without languages cannot score texts, so only texts without letters are dropped.
    """

    def is_identified(text: Column) -> Column:
        prediction = _predict_language(docs, model, text)
        return (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)

    return filter_by_text(docs, is_identified if model.languages else _has_letter)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_language(
    docs: DataFrame, model: LanguageIdentifier, text: Column
) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(documents: pa.Array, has_letter: pa.Array) -> pa.Array:
        local_model = LanguageIdentifier(**broadcast_model.value)
        slices = slice_batches(
            [pa.record_batch({"text": documents})], "text", _SLICE_BYTES
        )
        probs = np.vstack(
            [local_model.probabilities(batch["text"].to_pylist()) for batch in slices]
        )
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        labels = np.where(
            is_scorable,
            np.array(local_model.languages)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = probs.max(axis=1) * is_scorable
        return pa.StructArray.from_arrays(
            [labels.tolist(), scores], ["lang_pred", "score"]
        )

    return predict(text, _has_letter(text))


def _inverse_document_frequencies(labelled: DataFrame, row_count: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            np.add.at(counts, _ngram_counts(batch["text"].to_pylist())[1], 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen, "documents": counts[seen]})

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[features.to_numpy()] = doc_counts.to_numpy()
    return (np.log((1 + row_count) / (1 + frequencies)) + 1).astype(np.float32)


def _fit_weights(
    idf: np.ndarray, optimiser: FtrlOptimiser, batches: Batches
) -> Batches:
    vectors, row_languages = [], []
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        row_starts, features, values = _tf_idf(batch["text"].to_pylist(), idf)
        vectors += [
            (features[a:b], values[a:b])
            for a, b in pairwise([*row_starts, len(values)])
        ]
        row_languages += batch["lang"].to_pylist()
    if not row_languages:
        return
    languages, labels = np.unique(row_languages, return_inverse=True)
    is_held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_held_out[
            np.flatnonzero(labels == label)[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]
        ] = True

    examples = [
        Example(*vectors[row], labels[row]) for row in np.flatnonzero(~is_held_out)
    ]
    weights = optimiser.fit(examples, NUM_FEATURES, len(languages))
    held_out_vectors = (vectors[row] for row in np.flatnonzero(is_held_out))
    logits = np.array(
        [values @ weights[features] for features, values in held_out_vectors]
    )
    nonzero_features = np.flatnonzero(weights.any(axis=1))
    yield pa.record_batch(
        {
            "languages": [languages.tolist()],
            "features": [nonzero_features],
            "weights": [weights[nonzero_features].ravel()],
            "temperature": [fit_temperature(logits, labels[is_held_out])],
        }
    )


def _tf_idf(
    documents: list[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised, sublinear TF-IDF vectors as row starts, features and values."""
    row_starts, features, counts = _ngram_counts(documents)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, row_starts))
    return (
        row_starts,
        features,
        values / np.repeat(norms, np.diff(row_starts, append=len(values))),
    )


def _ngram_counts(documents: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row starts, hashed features and counts. Padding stops n-grams spanning two texts."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [padding + text.lower() + padding for text in documents]
    codes = np.frombuffer(("".join(padded) + padding).encode("utf-32-le"), np.uint32)
    codes = np.where(
        codes < 128, _ASCII_LETTER_OR_SPACE.take(codes, mode="clip"), codes
    )
    row_prefixes = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes, [len(text) for text in padded])

    keys = np.empty((MAX_NGRAM_LENGTH, len(key_prefixes)), np.uint32)
    hashes = np.zeros(len(key_prefixes), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ codes[offset : offset + len(key_prefixes)]
        ) * 0x9E3779B1
        keys[offset] = key_prefixes | (hashes >> (32 - FEATURE_BITS))
    keys = np.sort(keys, axis=None)
    key_starts = run_starts(keys)
    distinct_keys = keys[key_starts]
    counts = np.diff(key_starts, append=len(keys))
    return (
        run_starts(distinct_keys >> FEATURE_BITS),
        distinct_keys & (NUM_FEATURES - 1),
        counts,
    )
