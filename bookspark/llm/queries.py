"""Audit queries that run each operator on a full table and report counts and digests.

Every query takes a SparkSession and a folder containing the ``documents``, ``pages`` and
``benchmark`` tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.llm import bpe, warc
from bookspark.llm.corpus import in_fold, select_typed_columns
from bookspark.llm.decontamination import find_benchmark_overlaps
from bookspark.llm.exact_dedup import find_exact_duplicates
from bookspark.llm.language_id import fit_language_identifier, identify_languages
from bookspark.llm.language_model import score_documents
from bookspark.llm.license_scan import find_licenses
from bookspark.llm.secret_scan import STRONG_KINDS, find_secrets
from bookspark.llm.simhash import find_near_duplicates
from bookspark.llm.suffix_dedup import remove_repeated_passages
from bookspark.sources.scratch import new_scratch_path, materialize
from bookspark.sources.tables import read_table

# DuckDB reference SQL for two of the queries. The tests compare the Spark results against these.
EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(content) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY content)
"""
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS earlier FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND earlier IS NOT NULL, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 100, earlier, NULL) AS refers_to
FROM originals
"""


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the newest (largest ID) as kept."""
    documents_df = read_table(spark, folder, "documents")
    return find_exact_duplicates(documents_df, fold_case=True, keep_largest=True).drop(
        "row_key"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` fold from training."""
    raw_df = read_table(spark, folder, "documents")
    documents_df = select_typed_columns(
        raw_df, doc_id="long", text="string", lang="string"
    )
    is_held_out = in_fold(0)
    predictions_df = identify_languages(
        documents_df, fit_language_identifier(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes and return counts and a digest of the kept text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarize each page's capture."""

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0).fields["page-id"].cast("long")

    archive_path = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    records_df = warc.read_records(spark, archive_path).selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "fields",
        "CAST(octet_length(payload) AS long) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    captures_df = warc.resolve_revisits(
        materialize(warc.assemble_captures(materialize(records_df)))
    )
    resolved_response = F.coalesce("original.response", "response")
    return captures_df.select(
        extract_page_id("metadata").alias("page_id"),
        resolved_response.payload_bytes.alias("payload_bytes"),
        resolved_response.payload_digest.alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching spans and item IDs."""
    documents_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    spans = F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end))
    array_cols = {"item_ids": F.col("item_ids").cast("array<string>"), "spans": spans}
    overlaps_df = find_benchmark_overlaps(documents_df, benchmark_df)
    return overlaps_df.withColumns(
        {name: F.array_join(col, ",") for name, col in array_cols.items()}
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability, training without the 20% ``held_out`` fold."""
    return score_documents(read_table(spark, folder, "documents"), held_out=in_fold(1))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID among its near duplicates."""
    groups_df = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.from_file()
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2("packed_ids", 256),
    }
    encoded_df = bpe.encode(
        read_table(spark, folder, "documents"), vocabulary
    ).withColumns(summary_cols)
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=["doc_id", *summary_cols])
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license mentions, labels and highest detection confidence."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )
