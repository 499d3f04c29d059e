"""Near-duplicate detection: find documents whose SimHash fingerprints differ in only a few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated and assigned to the cells of a
pivot distance table, which each cell uses to prune most candidate pairs before verifying the rest.
Oversized cells are split again with new pivots, without losing any matches. Tasks emit only the
edges needed to connect their matches, never all pairs.
"""

from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookspark.llm.batches import Batches, run_starts, align_batches_to_groups
from bookspark.llm.components import EDGE_SCHEMA, connected_components, star_edges
from bookspark.llm.corpus import keep_one_row_per_key, select_texts
from bookspark.llm.pivots import Pivots
from bookspark.operators.lookup import broadcast_if_small, salted_join
from bookspark.sources.scratch import checkpoint_table, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_ROWS = 1024

_HASH_SEED = 42
_MAX_RANK = 2**63 - 1
_CELLS_SCHEMA = "cell long, rank long, fingerprint long"


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
    majority_bits = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority_bits).tobytes(), "big", signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component. ``cell_rows`` limits how many rows are compared at
    once and does not affect the result.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts are
    not truncated. Tied bit votes resolve to zero. Duplicate rows are preserved, and sharing an id
    does not by itself link rows. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces empty output.
    """
    components_df = _with_component_roots(docs, shingle_words, max_distance, cell_rows)
    min_doc_id = F.coalesce(F.nullif("root.rank", F.lit(_MAX_RANK)), "doc_id")
    return components_df.select(
        "doc_id", "fingerprint", min_doc_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id per :func:`find_near_duplicates` group, with all columns."""
    sort_key = F.struct(F.isnull("doc_id"), "row_key")
    components_df = _with_component_roots(docs, shingle_words, max_distance, CELL_ROWS)
    keys_to_keep_df = components_df.groupBy("root").agg(
        F.min(sort_key).row_key.alias("row_key")
    )
    return keep_one_row_per_key(docs, keys_to_keep_df)


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Build edges spanning each near-duplicate component of ``rank`` and ``fingerprint`` rows."""
    pending_df = distinct_df.withColumn("cell", F.lit(0).cast("long"))
    edge_dfs = []
    for depth in count():
        pivots = Pivots(max_distance, seed=depth)
        assigned_df = pending_df.mapInArrow(
            partial(_assign_to_cells, pivots), _CELLS_SCHEMA
        )
        cell_sizes_df = assigned_df.groupBy("cell").count()
        oversized_df = broadcast_if_small(
            cell_sizes_df.filter(F.col("count") > cell_rows).select("cell")
        )
        edge_dfs.append(
            assigned_df.join(oversized_df, "cell", "left_anti")
            .repartition("cell")
            .sortWithinPartitions("cell", "fingerprint")
            .mapInArrow(partial(_link_within_cells, pivots), EDGE_SCHEMA)
        )
        if oversized_df.count() == 0:
            return reduce(DataFrame.union, edge_dfs)
        pending_df = checkpoint_table(
            assigned_df.join(oversized_df, "cell", "left_semi")
        )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Fingerprint each row and add the ``root`` node of its connected component."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    fingerprint_col = fingerprint_udf(F.col("text").cast("binary")).alias("fingerprint")
    fingerprints_df = materialize(
        select_texts(docs).select("doc_id", "row_key", fingerprint_col)
    )
    rank = F.coalesce(F.min("doc_id"), F.lit(_MAX_RANK)).alias("rank")
    distinct_df = checkpoint_table(fingerprints_df.groupBy("fingerprint").agg(rank))
    components_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance, cell_rows)
    )
    linked_df = components_df.selectExpr("node.name AS fingerprint", "root")
    root = F.coalesce(
        "root", F.struct("rank", F.col("fingerprint").alias("name"))
    ).alias("root")
    roots_df = distinct_df.join(linked_df, "fingerprint", "left").select(
        "fingerprint", root
    )
    return salted_join(fingerprints_df, roots_df, ["fingerprint"], "row_key")


def _assign_to_cells(pivots: Pivots, batches: Batches) -> Batches:
    for batch in batches:
        cells = (
            pivots.cells(batch["fingerprint"].to_numpy())
            + batch["cell"].to_numpy()[:, None]
        )
        replicated = batch.take(np.repeat(np.arange(len(batch)), cells.shape[1]))
        yield replicated.select(["rank", "fingerprint"]).add_column(
            0, "cell", cells.ravel()
        )


def _link_within_cells(pivots: Pivots, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "cell"):
        cell_sizes = np.diff(run_starts(batch["cell"].to_numpy()), append=len(batch))
        candidates = batch.filter(np.repeat(cell_sizes > 1, cell_sizes))
        cells, ranks, fingerprints = (
            column.to_numpy() for column in candidates.columns
        )
        nodes = np.column_stack([ranks, fingerprints])
        yield star_edges(nodes, *pivots.close_pairs(cells, fingerprints))
