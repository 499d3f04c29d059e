"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input table folder. All stages but
the last preserve their input columns, regardless of column names. Null and empty texts are dropped
in the first stage, and duplicate rows in the second; rows are never dropped for a null id or a null
in any other column. Long texts are not truncated, and empty input produces empty output at every
stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookspark.llm import bpe
from bookspark.llm.decontamination import drop_contaminated
from bookspark.llm.exact_dedup import drop_exact_duplicates
from bookspark.llm.language_id import drop_unidentified, fit_language_identifier
from bookspark.llm.simhash import drop_near_duplicates
from bookspark.sources.scratch import new_scratch_path, releasing_scratch, materialize
from bookspark.sources.tables import read_table, write_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or have no language with a probability above 0.5."""
    return drop_unidentified(docs, fit_language_identifier(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, fold_case=True, keep_largest=True)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 digest of the decoded text.

    The token ids are materialized before decoding. Otherwise each task would stream them all from
    one Python worker through a second, occupying both workers until the slower one finishes.
    """
    vocabulary = bpe.Vocabulary.from_file()
    encoded_df = materialize(bpe.encode(docs, vocabulary).select("doc_id", "token_ids"))
    return bpe.decode(encoded_df, vocabulary, keep=["doc_id", "token_ids"]).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_distinct),
    ("simhash_dedup", keep_dissimilar),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` and reading it back.

    ``output`` defaults to a path in the application's scratch folder.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with releasing_scratch(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), output, name)
    return docs
