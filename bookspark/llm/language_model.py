"""Score documents by their likelihood under a GRU language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end token. The network
predicts the most frequent words directly and all others as one out-of-vocabulary symbol, whose
probability is divided among them in proportion to their smoothed counts. Those counts cover the
whole vocabulary and stay in a table: a bounded list of common words is broadcast, and the rest are
looked up with a salted join.

Training runs for one epoch, split into a few phases. In each phase, shards of documents train their
own copy of the weights in parallel, and the copies are averaged. Sharding depends only on the data,
so the model is the same on any cluster.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.llm import gru
from bookspark.llm.batches import (
    Batches,
    binary_array,
    slice_batches,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from bookspark.llm.corpus import stage_with_row_ids, select_texts
from bookspark.llm.word_counts import MAX_COMMON_WORDS, select_common_words
from bookspark.operators.lookup import salted_join
from bookspark.sources.scratch import materialize

SMOOTHING = 0.5
PHASE_LEARNING_RATES = (0.02, 0.01, 0.004)
SHARD_TOKENS = 2_000_000

_OTHER, _FIRST_WORD = 1, 2
_SLICE_BYTES = 2**22
_AVERAGING_CHUNK_SIZE = 32
_TOKENIZED_SCHEMA = (
    "doc_id long, held_out boolean, draw long, symbols binary, rare_words array<string>, "
    "n_tokens long, n_other long, n_common long, listed_logs double, common_logs double"
)


@dataclass(frozen=True)
class _Vocabulary:
    """Training word counts.

    ``common`` is sorted by descending count, and its top words form the network's vocabulary.
    """

    counts: DataFrame
    common: pa.Table
    tokens: int
    smoothed_tokens: float
    symbol_counts: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: gru.ModelShape = gru.ModelShape(),
    max_common_words: int = MAX_COMMON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where ``held_out``, a condition on ``doc_id``, is false; score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. Both scores are the log10 probability of the
    whole text: ``base_score`` under a unigram model with add-0.5 smoothing, and ``score`` under the
    network.

    Null and empty texts consist of the end token only. Long texts are scored in full, carrying the
    hidden state throughout. Frequency ties are broken alphabetically. Duplicate rows and rows with
    null ids each count in training and produce an output row. Without training rows all tokens are
    unknown and the network is untrained. Other columns are ignored; empty input gives an empty
    result.
    """
    texts = select_texts(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        F.xxhash64("row_key").alias("draw"),
        "text",
    )
    vocabulary = _build_vocabulary(
        texts.filter("NOT held_out"), shape, max_common_words
    )
    common = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
    tokenized = stage_with_row_ids(
        texts.mapInArrow(partial(_tokenize, common, shape), _TOKENIZED_SCHEMA), "row"
    )
    weights = _train(tokenized.filter("NOT held_out"), vocabulary, shape, shard_tokens)

    @F.arrow_udf("double")
    def network_score(documents: pa.Array) -> pa.Array:
        return pa.array(
            gru.log_likelihoods(shape, weights, *_unpack_symbols(documents))
            / math.log(10)
        )

    end_is_known = int(vocabulary.tokens > 0)
    total_log_counts = F.col("common_logs") + F.zeroifnull("rare_logs")
    oov_log_counts = total_log_counts - F.col("listed_logs")
    oov_log_prob = oov_log_counts - F.col("n_other") * math.log10(
        vocabulary.symbol_counts[_OTHER]
    )
    unigram_log_prob = total_log_counts - F.col("n_tokens") * math.log10(
        vocabulary.smoothed_tokens
    )
    return (
        tokenized.withColumn("network", network_score("symbols"))
        .join(_aggregate_rare_words(tokenized, vocabulary.counts), "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.zeroifnull("n_rare") + end_is_known).alias(
                "n_known"
            ),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (unigram_log_prob + math.log10(vocabulary.symbol_counts[gru.END])).alias(
                "base_score"
            ),
            (F.col("network") + oov_log_prob).alias("score"),
        )
    )


def _build_vocabulary(
    train_df: DataFrame, shape: gru.ModelShape, max_common_words: int
) -> _Vocabulary:
    """Count all training tokens, representing the end token as a null word."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words, _ = _split_words(batch["text"])
            tokens = pa.concat_arrays([words, pa.nulls(len(batch), words.type)])
            yield pa.record_batch(pc.value_counts(tokens).flatten(), ["word", "count"])

    partial_counts = train_df.select("text").mapInArrow(
        count_tokens, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct, n_end_tokens = counts.selectExpr(
        "zeroifnull(sum(count))",
        "count(*)",
        "zeroifnull(sum(if(word IS NULL, count, 0)))",
    ).first()
    common = select_common_words(counts, max_common_words).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])

    smoothed_tokens = n_tokens + SMOOTHING * (n_distinct + 1)
    top_counts = common["count"].to_numpy()[: shape.symbols - _FIRST_WORD]
    symbol_counts = np.zeros(shape.symbols)
    symbol_counts[gru.END] = n_end_tokens + SMOOTHING
    symbol_counts[_FIRST_WORD : _FIRST_WORD + len(top_counts)] = top_counts + SMOOTHING
    symbol_counts[_OTHER] = max(smoothed_tokens - symbol_counts.sum(), SMOOTHING)
    return _Vocabulary(counts, common, n_tokens, smoothed_tokens, symbol_counts)


def _split_words(documents: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, and the row index of each."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(documents))
    non_empty = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(non_empty),
        tokens.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _tokenize(common: Broadcast, shape: gru.ModelShape, batches: Batches) -> Batches:
    """Encode each text as symbols, aggregate its common-word counts and list its rare words."""
    table = common.value
    log_counts = np.append(np.log10(table["count"].to_numpy() + SMOOTHING), 0.0)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words, row_indices = _split_words(batch["text"])
        sum_by_row = partial(np.bincount, minlength=len(batch))
        ranks = pc.index_in(words, table["word"]).fill_null(len(table)).to_numpy()
        is_rare = ranks == len(table)
        in_vocab = ranks < min(shape.symbols - _FIRST_WORD, len(table))
        n_words = sum_by_row(row_indices)
        n_rare = sum_by_row(row_indices[is_rare])
        symbols = np.full(len(words) + len(batch), gru.END, np.uint16)
        symbols[np.arange(len(words)) + row_indices] = np.where(
            in_vocab, ranks + _FIRST_WORD, _OTHER
        )
        computed_columns = {
            "symbols": binary_array(symbols, lengths_to_offsets(n_words + 1)),
            "rare_words": list_array(words.filter(is_rare), lengths_to_offsets(n_rare)),
            "n_tokens": n_words + 1,
            "n_other": sum_by_row(row_indices[~in_vocab]),
            "n_common": n_words - n_rare,
            "listed_logs": sum_by_row(row_indices, log_counts[ranks] * in_vocab).astype(
                np.float64
            ),
            "common_logs": sum_by_row(row_indices, log_counts[ranks]).astype(
                np.float64
            ),
        }
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "held_out", "draw")
        }
        yield pa.record_batch(passthrough_columns | computed_columns)


def _unpack_symbols(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(documents)
    return data.view(np.uint16), offsets // 2


def _aggregate_rare_words(tokenized: DataFrame, counts: DataFrame) -> DataFrame:
    words = tokenized.select("row", F.explode("rare_words").alias("word"))
    return (
        salted_join(words, counts, ["word"], "row")
        .groupBy("row")
        .agg(
            F.count("count").alias("n_rare"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
        )
    )


def _train(
    train_df: DataFrame,
    vocabulary: _Vocabulary,
    shape: gru.ModelShape,
    shard_tokens: int,
) -> np.ndarray:
    weights = gru.init_weights(shape, vocabulary.symbol_counts)
    num_shards = max(
        math.ceil(vocabulary.tokens / len(PHASE_LEARNING_RATES) / shard_tokens), 1
    )
    mean_exprs = [
        f"sum(tokens * values[{i}]) / sum(tokens)" for i in range(_AVERAGING_CHUNK_SIZE)
    ]
    for phase, rate in enumerate(PHASE_LEARNING_RATES):
        averaged = (
            train_df.filter(F.pmod("draw", F.lit(len(PHASE_LEARNING_RATES))) == phase)
            .repartition(num_shards, "draw")
            .sortWithinPartitions("draw")
            .select("symbols")
            .mapInArrow(
                partial(_train_shard, shape, weights, rate),
                "piece long, tokens double, values array<float>",
            )
            .repartition("piece")
            .groupBy("piece")
            .agg(F.expr(f"array({', '.join(mean_exprs)}) AS values"))
            .toArrow()
        )
        if len(averaged):
            values = pc.list_flatten(averaged.sort_by("piece")["values"]).to_numpy()
            weights = values[: len(weights)].astype(np.float32)
    return weights


def _train_shard(
    shape: gru.ModelShape, weights: np.ndarray, rate: float, batches: Batches
) -> Batches:
    trainer = gru.Trainer(shape, weights, rate)
    for batch in slice_batches(batches, "symbols", _SLICE_BYTES):
        trainer.learn(_unpack_symbols(batch["symbols"])[0])
    if trainer.tokens:
        offsets = np.arange(
            0, len(weights) + _AVERAGING_CHUNK_SIZE, _AVERAGING_CHUNK_SIZE
        )
        chunks = list_array(np.resize(trainer.weights, offsets[-1]), offsets)
        token_counts = np.full(len(chunks), float(trainer.tokens))
        yield pa.record_batch(
            {"piece": np.arange(len(chunks)), "tokens": token_counts, "values": chunks}
        )
