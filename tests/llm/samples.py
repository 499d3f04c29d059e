"""Small synthetic corpora for the tests."""

import random
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

SYLLABLES = {
    "north": "th er an ing wh ou st ea".split(),
    "south": "ción ñ ado que ll os ja ez".split(),
    "east": "ша ко ни ёт за ры лю бо".split(),
}

# Names that collide with the operators' internal columns or make Spark's column resolution ambiguous.
CONFLICTING_COLUMN_NAMES = (
    "TEXT Doc_Id row row_key turn c0 c1 count score kept word words data source fingerprint "
    "held_out content digest a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, blank, non-ASCII and very long texts, and duplicate rows and ids."""
    rng = random.Random(3)
    duplicate_text = generate_text(rng, 90)
    null_id_text = generate_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "İSTANBUL ÉTÉ K 岚汀 x 🙂🙂 nul\0byte"),
        (9006, generate_text(rng, 30_000)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(rng, 20)),
        (None, null_id_text),
        (None, None),
        (None, generate_text(rng, 15)),
        (-(2**63), null_id_text),
        (2**63 - 1, "12345 ?!"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, adding the conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def assert_same_multiset(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows and their duplicate counts match, ignoring order."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    assert Counter(map(to_hashable, actual_df.collect())) == Counter(
        map(to_hashable, expected)
    )
