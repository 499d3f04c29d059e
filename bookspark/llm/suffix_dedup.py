"""Remove long repeated passages using a distributed difference-cover suffix array.

Only suffixes that could share a ``min_bytes`` prefix need to be ordered, so the array is built in
shards. Each suffix is partitioned by its anchor (minimizer): the smallest n-gram hash within its
first ``min_bytes`` bytes. Suffixes with equal prefixes have equal anchors, so no repeat spans two
shards. Adjacent suffixes usually share an anchor and are shuffled together as one text fragment.
Each shard sorts the sampled triples, recursively sorts their ranks, merges in the remaining
suffixes, and compares adjacent prefixes byte by byte.

Three optimizations keep shards small without missing a repeat. Suffixes with a unique anchor are
skipped. At most two copies of identical fragments are sorted, and the rest reuse their result.
Anchors with too many distinct fragments are split using longer n-grams, up to the full prefix.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookspark.llm.batches import (
    Batches,
    slice_batches,
    flatten_bytes,
    run_starts,
    align_batches_to_groups,
)
from bookspark.llm.corpus import select_texts
from bookspark.llm.difference_cover import find_repeat_starts
from bookspark.operators.lookup import broadcast_if_small, salted_join
from bookspark.sources.scratch import materialize

MIN_BYTES = 400
ANCHOR_BYTES = 2**20

_SHARD_BYTES = 2**16
_SLICE_BYTES = 2**21
_SUFFIX_BATCH_SIZE = 2**14
_NARROWING_FACTOR = 16
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` substring that also occurs at
    another position, in any document. All occurrences are removed. ``removed`` lists the maximal
    spans as ``(start, end)`` with an exclusive end. A span may end inside a multi-byte character,
    so ``kept`` is binary. ``anchor_bytes`` limits how much data one anchor adds to a shard and does
    not affect the result.

    Null and empty texts have zero bytes, and long texts are not truncated. Duplicate rows count as
    repeats of each other. They each produce an output row, as do rows with null ids. Other columns
    are ignored, and empty input produces empty output.
    """
    sources_df = select_texts(docs).selectExpr(
        "row_key AS source", "CAST(text AS binary) AS data"
    )
    spans_df = _find_repeated_spans(
        sources_df.withColumn("copies", F.lit(1)),
        min_bytes,
        max(3 * min_bytes // 4, 1),
        anchor_bytes,
    )
    sorted_spans = F.sort_array(F.collect_list(F.array("start", "end")))
    source_spans_df = spans_df.groupBy("source").agg(sorted_spans.alias("spans"))
    joined_df = sources_df.join(source_spans_df, "source", "left").select(
        "source.doc_id", "data", "spans"
    )
    return joined_df.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    sources_df: DataFrame, min_bytes: int, grams: int, anchor_bytes: int
) -> DataFrame:
    """Return ``source``, ``start`` and ``end`` of maximal repeats, using ``grams`` n-grams per anchor."""
    locations_df = _find_shared_fragments(sources_df, min_bytes, grams)
    fragments_df = materialize(
        locations_df.groupBy("anchor", "fragment").agg(
            F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"),
            F.min(F.struct("source", "offset", "size")).alias("example"),
        )
    )
    anchor_sizes_df = fragments_df.groupBy("anchor").agg(
        F.expr("sum(copies * example.size) AS bytes")
    )
    should_split = F.lit(grams > 1) & (F.col("bytes") > anchor_bytes)
    oversized_df = broadcast_if_small(
        anchor_sizes_df.filter(should_split).select("anchor")
    )
    spans_df = (
        _with_fragment_bytes(
            fragments_df.join(oversized_df, "anchor", "left_anti"), sources_df
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, min_bytes), "fragment binary, start long, end long"
        )
    )
    if oversized_df.count():
        to_split_df = materialize(
            _with_fragment_bytes(
                fragments_df.join(oversized_df, "anchor", "left_semi"), sources_df
            )
        )
        next_sources_df = to_split_df.selectExpr("fragment AS source", "data", "copies")
        next_grams = max(grams // _NARROWING_FACTOR, 1)
        spans_df = spans_df.union(
            _find_repeated_spans(next_sources_df, min_bytes, next_grams, anchor_bytes)
        )
    return _merge_spans(
        salted_join(locations_df, spans_df, ["fragment"], "source")
        .filter(F.isnotnull("start"))
        .selectExpr("source", "offset + start AS start", "offset + end AS end")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each source."""
    window = Window.partitionBy("source").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("source", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_shared_fragments(
    sources_df: DataFrame, min_bytes: int, grams: int
) -> DataFrame:
    """Return the location of each fragment whose anchor n-gram occurs more than once."""
    schema = (
        f"source {sources_df.schema['source'].dataType.simpleString()}, copies int, "
        "anchor long, fragment binary, offset int, size int, occurrences int"
    )
    locations_df = materialize(
        sources_df.mapInArrow(partial(_find_fragments, min_bytes, grams), schema)
    )
    anchors_df = locations_df.groupBy("anchor").agg(
        F.expr("sum(copies * occurrences) > 1 AS shared")
    )
    flagged_df = salted_join(
        locations_df, anchors_df.filter("shared"), ["anchor"], "source"
    )
    return materialize(flagged_df.filter("shared").drop("shared", "occurrences"))


def _with_fragment_bytes(fragments_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add each fragment's bytes, extracted from one source that contains it."""
    fragment_ref = F.struct(
        "anchor", "fragment", "copies", "example.offset", "example.size"
    )
    refs_df = fragments_df.groupBy("example.source").agg(
        F.collect_list(fragment_ref).alias("wanted")
    )
    return (
        sources_df.join(refs_df, "source")
        .dropDuplicates(["source"])
        .select("data", "wanted")
        .mapInArrow(
            _copy_fragments, "anchor long, fragment binary, copies int, data binary"
        )
    )


def _find_fragments(min_bytes: int, grams: int, batches: Batches) -> Batches:
    field_types = {"anchor": pa.int64(), "fragment": pa.binary()}
    field_types |= dict.fromkeys(["offset", "size", "occurrences"], pa.int32())
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        fragments = [
            list(_iter_fragments(data, min_bytes, grams))
            for data in batch["data"].to_pylist()
        ]
        fragment_lists = pa.array(fragments, pa.list_(pa.struct(field_types)))
        parent_rows = batch.select(["source", "copies"]).take(
            fragment_lists.value_parent_indices()
        )
        columns = [*parent_rows.columns, *fragment_lists.flatten().flatten()]
        yield pa.record_batch(columns, [*parent_rows.column_names, *field_types])


def _iter_fragments(data: bytes, min_bytes: int, grams: int) -> Iterator[tuple]:
    """Yield the anchor, digest, offset, size and anchor occurrence count of each run of suffixes."""
    for chunk_start in range(0, len(data) - min_bytes + 1, _SUFFIX_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _SUFFIX_BATCH_SIZE + min_bytes - 1]
        symbols = np.frombuffer(chunk, np.uint8).astype(np.int64)
        hashes = _rolling_reduce(symbols, min_bytes - grams + 1, _mix_hashes)
        anchors = _rolling_reduce(hashes, grams, np.minimum)
        # Only periodic text keeps the same anchor for more than `grams` positions. Splitting such
        # runs at regular intervals produces identical fragments, which are then deduplicated.
        runs = pairwise([*run_starts(anchors).tolist(), len(anchors)])
        fragment_starts = [
            offset for start, stop in runs for offset in range(start, stop, grams)
        ]
        for offset, end in pairwise([*fragment_starts, len(anchors)]):
            anchor = anchors.item(offset)
            content = chunk[offset : end + min_bytes - 1]
            occurrences = np.count_nonzero(hashes[offset : end + grams - 1] == anchor)
            yield anchor, xxhash.xxh3_128_digest(content), chunk_start + offset, len(
                content
            ), occurrences


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window with ``combine``, in O(log ``window_size``) doubling steps."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * 0x2545F4914F6CDD1D
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _copy_fragments(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        fragment_refs = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        row_indices = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        contents, offsets = (
            batch["data"].to_pylist(),
            fragment_refs["offset"].to_numpy(),
        )
        ends = offsets + fragment_refs["size"].to_numpy()
        data = [
            contents[row][offset:end]
            for row, offset, end in zip(row_indices, offsets, ends)
        ]
        yield fragment_refs.drop_columns(["offset", "size"]).append_column(
            "data", pa.array(data)
        )


def _search_shards(min_bytes: int, batches: Batches) -> Batches:
    for shard in align_batches_to_groups(
        slice_batches(batches, "data", _SHARD_BYTES), "anchor"
    ):
        duplicates = shard["data"].filter(shard["copies"].to_numpy() > 1)
        data, offsets = flatten_bytes(pa.concat_arrays([shard["data"], duplicates]))
        starts = find_repeat_starts(data, offsets, min_bytes)
        starts = starts[starts < offsets[len(shard)]]
        fragment_indices = np.searchsorted(offsets, starts, side="right") - 1
        # Gaps and islands: this key is constant across consecutive starts within one fragment.
        run_indices = run_starts(starts - np.arange(len(starts)) + fragment_indices)
        local_starts = starts[run_indices] - offsets[fragment_indices[run_indices]]
        local_ends = (
            local_starts + np.diff(run_indices, append=len(starts)) + min_bytes - 1
        )
        fragments = shard["fragment"].take(fragment_indices[run_indices])
        yield pa.record_batch(
            {"fragment": fragments, "start": local_starts, "end": local_ends}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        contents = batch["data"].to_pylist()
        removed_spans = [
            list(map(tuple, spans or [])) for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(data) for data in contents],
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": [
                    _remove_byte_ranges(data, spans)
                    for data, spans in zip(contents, removed_spans)
                ],
            }
        )


def _remove_byte_ranges(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    padded_spans = [(0, 0), *spans, (len(data), len(data))]
    return b"".join(
        data[prev_span[1] : next_span[0]]
        for prev_span, next_span in pairwise(padded_spans)
    )
