"""Tests for the wide-row Spark config defaults in an externally created SparkSession."""

import pytest

from bookspark.modeling.preprocessing import InputRoles, Preprocessor


@pytest.mark.parametrize(
    ("key", "is_chosen", "expected"),
    [
        ("spark.sql.maxConcurrentOutputFileWriters", False, "4"),
        ("spark.sql.codegen.hugeMethodLimit", False, "8000"),
        ("spark.sql.codegen.hugeMethodLimit", True, "20000"),
    ],
)
def test_preprocessing_applies_defaults_only_to_unset_configs(
    spark, setting, key, is_chosen, expected
):
    setting(key, expected)
    if not is_chosen:
        spark.conf.unset(key)
    df = spark.range(4).selectExpr(
        "id", "int(id % 2) AS is_canceled", "string(id % 3) AS meal"
    )
    Preprocessor.fit(df, InputRoles(["id"], [], ["meal"])).transform(df, ["id"])
    assert spark.conf.get(key) == expected
