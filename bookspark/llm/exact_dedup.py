"""Exact deduplication by inserting full texts into Patricia tries.

Each scan task first pre-aggregates its duplicates in a trie, so even a text that makes up a third
of the corpus is emitted once per spill rather than once per row. These local groups are then
partitioned by length and content hash and merged in a second trie. The hash is only used for
partitioning: equality is checked on all bytes. A trie that exceeds its memory budget spills whole
subtrees, largest first, to the task's output.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookspark.llm.batches import Batches, slice_batches
from bookspark.llm.corpus import keep_one_row_per_key, stage_with_row_ids, select_texts
from bookspark.llm.patricia import PatriciaTrie, TerminalNode

TRIE_BYTES = 64 * 2**20
SLICE_BYTES = 2**20

# Identifiers compare field by field, so rows with a null id sort after all rows that have one.
_IDENTIFIER_TYPE = "struct<unnamed: boolean, rank: long, text_hash: long>"
_ARROW_IDENTIFIER_TYPE = pa.struct(
    {"unnamed": pa.bool_(), "rank": pa.int64(), "text_hash": pa.int64()}
)
_LOCAL_GROUPS_SCHEMA = (
    f"content binary, owner {_IDENTIFIER_TYPE}, weight long, owning_member long, "
    f"members array<{_IDENTIFIER_TYPE}>"
)
_GROUPS_SCHEMA = (
    f"owner {_IDENTIFIER_TYPE}, weight long, owning_member long, members array<long>"
)


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Group rows with identical text and mark the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` per
    row. The row with the smallest id is kept, or the largest with ``keep_largest``. ``fold_case``
    lowercases ASCII letters before comparing and hashing.

    A null text equals an empty one, and texts of any length are compared in full. A row with a null
    id is kept only if no row in its group has an id. Repeated rows count as duplicates, and exactly
    one row per group is ``kept`` even if ids tie. Other columns are ignored; empty input gives an
    empty result.
    """

    def apply_sort_order(doc_id: Column) -> Column:
        return F.bitwise_not(doc_id) if keep_largest else doc_id

    def decode_doc_id(struct_col: str) -> Column:
        return F.when(
            ~F.col(struct_col).unnamed, apply_sort_order(F.col(struct_col).rank)
        )

    rows = select_texts(docs).select(
        F.col("text").cast("binary").alias("content"),
        F.isnull("doc_id").alias("unnamed"),
        apply_sort_order(F.coalesce("doc_id", F.lit(0))).alias("rank"),
        "row_key.text_hash",
    )
    local_groups = stage_with_row_ids(
        rows.mapInArrow(
            partial(_group_locally, fold_case, trie_bytes), _LOCAL_GROUPS_SCHEMA
        ).withColumn("text_sha256", F.sha2("content", 256)),
        "local_group",
    )
    members = local_groups.drop("content", "owner", "weight")
    return (
        members.join(_resolve_group_owners(local_groups, trie_bytes), "local_group")
        .select("*", F.posexplode("members").alias("place", "member"))
        .select(
            decode_doc_id("member").alias("doc_id"),
            decode_doc_id("owner").alias("keep_id"),
            "group_size",
            F.expr("holds_owner AND place = owning_member").alias("kept"),
            "text_sha256",
            F.struct(decode_doc_id("member").alias("doc_id"), "member.text_hash").alias(
                "row_key"
            ),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = False, keep_largest: bool = False
) -> DataFrame:
    """Keep one row per text, as chosen by :func:`find_exact_duplicates`, preserving all columns."""
    return keep_one_row_per_key(
        docs, find_exact_duplicates(docs, fold_case, keep_largest).filter("kept")
    )


def _resolve_group_owners(local_groups: DataFrame, trie_bytes: int) -> DataFrame:
    """Return the global owner (the row to keep) and group size for every local group."""
    keyed_groups = local_groups.select(
        F.octet_length("content").alias("length"),
        F.xxhash64("content").alias("content_hash"),
        "content",
        "local_group",
        "weight",
        "owner.*",
    )
    return (
        keyed_groups.repartition("length", "content_hash")
        .sortWithinPartitions("content_hash", "length")
        .mapInArrow(partial(_merge_groups, trie_bytes), _GROUPS_SCHEMA)
        .select("*", F.posexplode("members").alias("place", "local_group"))
        .selectExpr(
            "local_group",
            "owner",
            "weight AS group_size",
            "place = owning_member AS holds_owner",
        )
    )


def _group_locally(fold_case: bool, trie_bytes: int, batches: Batches) -> Batches:
    def spill_batches(max_bytes: int) -> Batches:
        for terminals in trie.spill(max_bytes):
            contents = pa.array([terminal.key for terminal in terminals], pa.binary())
            yield _terminals_to_batch(terminals, _ARROW_IDENTIFIER_TYPE).add_column(
                0, "content", contents
            )

    trie = PatriciaTrie()
    for content, *id_fields in _rows(batches):
        identifier = tuple(id_fields)
        trie.insert(content.lower() if fold_case else content, identifier, identifier)
        yield from spill_batches(trie_bytes)
    yield from spill_batches(0)


def _merge_groups(trie_bytes: int, batches: Batches) -> Batches:
    """Merge local groups with identical content.

    Rows are sorted by partition key, so whenever the key changes every subtree is complete and
    safe to spill.
    """
    trie, previous_key = PatriciaTrie(), None
    for length, content_hash, content, local_group, weight, *owner in _rows(batches):
        if (length, content_hash) != previous_key:
            previous_key = (length, content_hash)
            yield from (
                _terminals_to_batch(terminals, pa.int64())
                for terminals in trie.spill(trie_bytes)
            )
        trie.insert(content, tuple(owner), local_group, weight)
    yield from (
        _terminals_to_batch(terminals, pa.int64()) for terminals in trie.spill()
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "content", SLICE_BYTES):
        yield from zip(*batch.to_pydict().values())


def _terminals_to_batch(
    terminals: list[TerminalNode], member_type: pa.DataType
) -> pa.RecordBatch:
    field_types = {
        "owner": _ARROW_IDENTIFIER_TYPE,
        "weight": pa.int64(),
        "owning_member": pa.int64(),
        "members": pa.list_(member_type),
    }
    return pa.RecordBatch.from_pylist(
        [vars(terminal) for terminal in terminals], pa.schema(field_types)
    )
