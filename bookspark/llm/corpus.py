"""Input handling shared by all operators that read a document table.

A document table has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Ids may be null or duplicated, so rows are identified by ``row_key``, a composite of the id and a
text hash. Other columns are ignored, whatever their names, and filters pass them through unchanged.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookspark.schema import require_columns
from bookspark.session import apply_defaults
from bookspark.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Each Arrow batch is held twice in the JVM and twice in Python, all off-heap, and full documents
# quickly reach Spark's 64 MB default. This limit applies unless the session sets its own.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def select_typed_columns(input_df: DataFrame, **column_types: str) -> DataFrame:
    """Select and cast the named columns, even if other column names differ from them only in case.

    Every operator calls this first, so it also applies ``BATCH_DEFAULTS`` to the session.
    """
    apply_defaults(input_df.sparkSession, BATCH_DEFAULTS)
    require_columns(input_df, column_types, "input")
    return _rename_by_position(input_df).select(
        [
            _positional_column(input_df, name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )


def select_texts(docs_df: DataFrame, **extra_column_types: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns, and add ``row_key``."""
    selected_df = select_typed_columns(
        docs_df, doc_id="long", text="string", **extra_column_types
    )
    return selected_df.withColumns(
        {
            "text": F.coalesce("text", F.lit("")),
            "row_key": _row_key(selected_df.doc_id, selected_df.text),
        }
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return true if the CRC-32 of ``doc_id`` assigns the row to ``fold``; null ids match no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def stage_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id and materialize the result, so task retries cannot change the ids."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def filter_by_text(
    docs_df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the documents whose text satisfies a predicate, preserving all columns."""
    text = F.coalesce(_positional_column(docs_df, "text").cast("string"), F.lit(""))
    return _rename_by_position(docs_df).filter(predicate(text)).toDF(*docs_df.columns)


def drop_rows_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in ``keys_df``, preserving all columns."""
    remaining_df = _with_row_key(docs_df).join(
        keys_df.select("row_key"), "row_key", "left_anti"
    )
    return remaining_df.drop("row_key").toDF(*docs_df.columns)


def keep_one_row_per_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``row_key`` in ``keys_df``.

    The keys must be distinct. Ties between rows with the same id and text are broken by the other columns.
    """
    tiebreak_columns = [
        f"c{index}" for index, name in enumerate(docs_df.columns) if name != "text"
    ]
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.struct(*tiebreak_columns).cast("string")
    )
    return (
        _with_row_key(docs_df)
        .join(keys_df.select("row_key"), "row_key")
        .withColumn("turn", F.row_number().over(dedup_window))
        .filter("turn = 1")
        .drop("row_key", "turn")
        .toDF(*docs_df.columns)
    )


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build the row key with the exact type it has when read back, so joins keep its partitioning."""
    text_hash = F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))
    return F.struct(doc_id, text_hash).cast(ROW_KEY_TYPE)


def _with_row_key(docs_df: DataFrame) -> DataFrame:
    row_key = _row_key(
        _positional_column(docs_df, "doc_id"), _positional_column(docs_df, "text")
    )
    return _rename_by_position(docs_df).withColumn("row_key", row_key)


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def _positional_column(df: DataFrame, name: str) -> Column:
    return F.col(f"c{df.columns.index(name)}")
