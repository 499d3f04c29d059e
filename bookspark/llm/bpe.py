"""Byte-level BPE encoding via a distinct-word table, and decoding via a token piece lookup table.

Spark pre-tokenizes the texts into words, each distinct word is encoded exactly once, and the token
ids are joined back by position. The word table has two parts. A bounded list of common words is
broadcast, which also removes the hot keys from the shuffle. All remaining words are repartitioned
by word.

Meanwhile, the texts are staged in shared storage as compressed blocks of dictionary-encoded words.
The staging table is bucketed, so the token ids are joined back without shuffling the texts.
"""

import json
import os
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from bookspark.errors import ConfigurationError
from bookspark.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_batch_by_size,
)
from bookspark.llm.corpus import select_typed_columns, select_texts
from bookspark.llm.word_counts import MAX_COMMON_WORDS, select_common_words
from bookspark.sources.scratch import new_scratch_path, checkpoint_table

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
SAMPLE_ROWS = 50_000

# Byte-level BPE pre-tokenization pattern; the (?U) flag makes whitespace matching Unicode-aware.
_WORD_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# All Unicode letters and digits are in the first four planes; the gap skips the surrogates.
_CODE_POINT_RANGES = (range(0xD800), range(0xE000, 0x40000))
_BLOCK_WORDS = 2**19
_DECODED_AT_ONCE = 2**17
# Per-row overhead far exceeds the cost of a join, so each row looks up several token ids.
_IDS_PER_ROW = 16
_MAX_BUCKETS = 100_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BLOCKS_SCHEMA = "doc_ids array<long>, word_counts array<int>, codes binary, rare_words array<string>"
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, packed_ids binary"

# Vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, stored as the contents of its ``tokenizer.json``."""

    definition: str

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a local tokenizer file, defaulting to the standard one in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or not is_plain_byte_level
        ):
            raise ConfigurationError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(tokenizer_json)

    def special_ids(self) -> dict[str, int]:
        """Map each special token, which is matched before pre-tokenization, to its id."""
        added_tokens = json.loads(self.definition)["added_tokens"]
        return {token["content"]: token["id"] for token in added_tokens}

    def pieces(self) -> pa.Table:
        """Return a lookup table from each token ``id`` to its bytes."""
        code_point_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
        }
        vocab_items = json.loads(self.definition)["model"]["vocab"].items()
        pieces = {
            id_: piece.translate(code_point_to_byte).encode("latin-1")
            for piece, id_ in vocab_items
        }
        pieces |= {id_: token.encode() for token, id_ in self.special_ids().items()}
        return pa.table(
            {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids`` and ``packed_ids``, adding no extra tokens.

    ``packed_ids`` holds the same ids as little-endian 32-bit integers, the format training jobs read.
    Special tokens in the text map to their own ids. Letters and digits follow the tokenizers
    library's Unicode version, even on an older JVM. ``max_common_words`` affects only the query plan.

    Null and empty texts produce an empty array, and long texts are not truncated. Duplicate rows and
    null ids are preserved. Other columns are ignored; empty input produces empty output.
    """
    spark = docs_df.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(vocabulary.definition)
    texts_df = select_texts(docs_df)
    words = _pretokenize(F.col("text"), list(vocabulary.special_ids()))
    common = spark.sparkContext.broadcast(
        _build_common_word_table(texts_df, words, tokenizer_json, max_common_words)
    )

    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    blocks_df = _stage_by_task(
        texts_df.select("doc_id", words.alias("words"))
        .mapInArrow(partial(_pack_blocks, common), _BLOCKS_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id()),
        num_buckets,
    )
    rare_words_df = blocks_df.select(
        "task", "block", F.posexplode("rare_words").alias("place", "word")
    )
    rare_ids_df = (
        _with_token_ids(
            rare_words_df.repartition("word").sortWithinPartitions("word"),
            tokenizer_json,
        )
        .repartition(num_buckets, "task")
        .groupBy("task", "block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).ids)
        .toDF("for_task", "for_block", "rare_ids")
    )
    # Using block as a second equi-join key would make Spark ignore the bucketing and shuffle the blocks.
    join_condition = F.expr("task = for_task AND block - for_block = 0")
    return (
        blocks_df.join(rare_ids_df.hint("merge"), join_condition, "left")
        .select("doc_ids", "word_counts", "codes", "rare_ids")
        .mapInArrow(partial(_unpack_blocks, common), _ENCODED_SCHEMA)
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and the ``decoded`` text.

    The ids are joined to the piece lookup table, which is no larger than the tokenizer file. The
    broadcast join preserves row order, so the pieces are concatenated without a shuffle.

    Special tokens are included in the output. Null and unknown ids are skipped, a null or empty array
    decodes to an empty string, and invalid UTF-8 becomes U+FFFD. Each row is decoded independently
    and in full. Other columns are ignored; empty input produces empty output.
    """
    column_types = dict(encoded_df.dtypes)
    tokens_df = select_typed_columns(
        encoded_df,
        **{name: column_types[name] for name in keep} | {"token_ids": "array<int>"},
    )
    vocab_df = encoded_df.sparkSession.createDataFrame(vocabulary.pieces())
    pieces_df = checkpoint_table(
        vocab_df.withColumn("piece", F.col("piece").cast("string")).coalesce(1)
    )
    last_index = F.greatest(F.array_size("token_ids") - 1, F.lit(0))
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_IDS_PER_ROW))
    slots = range(_IDS_PER_ROW)
    joined_df = (
        tokens_df.select(F.struct(*keep).alias("head"), "token_ids")
        .withColumn("start", F.explode_outer(chunk_starts))
        .select(
            F.when(F.col("start") == 0, F.col("head")).alias("head"),
            *(
                F.get("token_ids", F.col("start") + slot).alias(f"id_{slot}")
                for slot in slots
            ),
        )
    )
    for slot in slots:
        lookup_df = F.broadcast(pieces_df.toDF(f"id_{slot}", f"piece_{slot}"))
        joined_df = joined_df.join(lookup_df, f"id_{slot}", "left")
    chunk_bytes = F.concat_ws("", *(F.col(f"piece_{slot}") for slot in slots)).cast(
        "binary"
    )
    schema = f"{tokens_df.select(*keep).schema.toDDL()}, decoded string"
    return joined_df.select("head", chunk_bytes.alias("pieces")).mapInArrow(
        _concat_token_pieces, schema
    )


def _pretokenize(text: Column, special_tokens: list[str]) -> Column:
    """Split text into words; rare texts with special tokens or characters new to the JVM take a slow path."""
    escaped_tokens = [
        re.escape(token) for token in sorted(special_tokens, key=len, reverse=True)
    ]
    special_pattern = "|".join(escaped_tokens) or "(?!)"
    segments = F.zip_with(
        F.split(text, special_pattern),
        _extract_matches(text, special_pattern),
        lambda segment, token: F.array_append(
            _extract_matches(segment, _build_unicode_word_pattern()), token
        ),
    )
    needs_slow_path = text.rlike(special_pattern) | text.rlike(r"\p{Cn}")
    return F.when(needs_slow_path, F.array_compact(F.flatten(segments))).otherwise(
        _extract_matches(text, _WORD_PATTERN)
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


@cache
def _build_unicode_word_pattern() -> str:
    """Extend the word pattern with the tokenizers library's categories for JVM-unassigned code points."""
    characters = "".join(
        chr(code_point)
        for code_points in _CODE_POINT_RANGES
        for code_point in code_points
    )
    pattern = _WORD_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        runs = Split(Regex(f"{category}+"), "removed", invert=True).pre_tokenize_str(
            characters
        )
        ranges = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{ranges}]]]")
    return pattern


def _build_common_word_table(
    texts_df: DataFrame, words: Column, tokenizer_json: Broadcast, limit: int
) -> pa.Table:
    """Return ``word`` and ``ids`` for the most common words in a sample, by descending frequency."""
    sample_df = texts_df.sample(
        min(SAMPLE_ROWS / max(texts_df.count(), 1), 1.0), seed=0
    )
    counts_df = sample_df.select(F.explode(words).alias("word")).groupBy("word").count()
    common_words_df = select_common_words(
        checkpoint_table(counts_df.filter("count > 1")), limit
    )
    table = (
        _with_token_ids(common_words_df, tokenizer_json)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return table.drop_columns("count")


def _stage_by_task(df: DataFrame, num_buckets: int) -> DataFrame:
    """Write each task's rows as one file of a table bucketed by ``task``, without a shuffle."""
    spark = df.sparkSession
    table_name = f"bookspark_blocks_{uuid.uuid4().hex}"
    writer = df.withColumn("task", F.spark_partition_id()).write.bucketBy(
        num_buckets, "task"
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, "stage"), compression="zstd"
    )
    staged_df = spark.table(table_name)
    # The table is external, so its files and the resolved plan remain valid after it is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def _with_token_ids(words_df: DataFrame, tokenizer_json: Broadcast) -> DataFrame:
    """Add the token ``ids`` of each ``word``, encoding consecutive duplicates only once."""

    def add_ids(batches: Batches) -> Batches:
        encoder, last_word, last_ids = None, None, None
        for batch in batches:
            encoder = encoder or _make_word_encoder(tokenizer_json.value)
            ids = []
            for word in batch["word"].to_numpy(zero_copy_only=False):
                if word != last_word:
                    last_word, last_ids = word, encoder(word)
                ids.append(last_ids)
            yield batch.append_column("ids", pa.array(ids, _TOKEN_IDS_TYPE))

    return words_df.mapInArrow(
        add_ids, f"{words_df.schema.toNullable().toDDL()}, ids array<int>"
    )


def _make_word_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special_ids = {
        token.content: id_
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if word in special_ids:
            return [special_ids[word]]
        return [
            token.id
            for token in tokenize(
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]

    return encode_word


def _pack_blocks(common: Broadcast, batches: Batches) -> Batches:
    """Dictionary-encode words against the common word table, followed by each block's rare words."""
    common_words = common.value["word"]
    for block in _slice_into_blocks(batches):
        words = block["words"].flatten()
        codes = pc.index_in(words, common_words).fill_null(-1).to_numpy().copy()
        rare_words = words.filter(codes < 0).dictionary_encode()
        codes[codes < 0] = len(common_words) + rare_words.indices.to_numpy()
        # Frequent words have small codes, so the high-order byte planes compress very well.
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.record_batch(
            {
                "doc_ids": _single_list_array(block["doc_id"]),
                "word_counts": _single_list_array(block["words"].value_lengths()),
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
                "rare_words": _single_list_array(rare_words.dictionary),
            }
        )


def _unpack_blocks(common: Broadcast, batches: Batches) -> Batches:
    common_ids = common.value["ids"].combine_chunks().cast(_TOKEN_IDS_TYPE)
    for batch in batches:
        for doc_ids, word_counts, compressed_codes, rare_ids in zip(*batch.columns):
            word_offsets = lengths_to_offsets(word_counts.values.to_numpy())
            byte_planes = pa.decompress(
                compressed_codes.as_buffer(), 4 * word_offsets[-1], "zstd"
            )
            codes = (
                np.frombuffer(byte_planes, np.uint8)
                .reshape(4, -1)
                .T.ravel()
                .view(np.int32)
            )
            rare_id_arrays = (
                [rare_ids.values.cast(_TOKEN_IDS_TYPE)] if rare_ids.is_valid else []
            )
            ids_by_word = pa.concat_arrays([common_ids, *rare_id_arrays]).take(codes)
            ids = ids_by_word.values
            offsets = ids_by_word.offsets.to_numpy()[word_offsets]
            packed_ids = binary_array(ids.to_numpy().astype("<u4"), offsets)
            columns = [doc_ids.values, list_array(ids, offsets), packed_ids]
            yield pa.record_batch(columns, ["doc_id", "token_ids", "packed_ids"])


def _concat_token_pieces(batches: Batches) -> Batches:
    """Concatenate each document's pieces, which start at a non-null ``head`` and may span batches."""

    def decode_batches(record_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        heads, pieces = pa.concat_batches(record_batches).columns
        data, offsets = flatten_bytes(pieces.fill_null(b""))
        doc_offsets = offsets[[*pc.indices_nonzero(heads.is_valid()).to_pylist(), -1]]
        decoded = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(doc_offsets)
        ]
        return pa.RecordBatch.from_struct_array(heads.drop_null()).append_column(
            "decoded", decoded
        )

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["head"].is_valid()).to_pylist()
        if doc_starts and sum(map(len, pending)) >= _DECODED_AT_ONCE:
            yield decode_batches([*pending, batch.slice(0, doc_starts[-1])])
            pending, batch = [], batch.slice(doc_starts[-1])
        pending.append(batch)
    if pending:
        yield decode_batches(pending)


def _slice_into_blocks(batches: Batches) -> Batches:
    for batch in batches:
        yield from slice_batch_by_size(
            batch, batch["words"].value_lengths().to_numpy(), _BLOCK_WORDS
        )


def _single_list_array(values: pa.Array) -> pa.Array:
    return list_array(values, np.array([0, len(values)]))
