"""Test the named queries and the corpus pipeline on standard, edge-case and empty tables."""

import hashlib
import inspect
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bookspark.llm import queries
from bookspark.sources.tables import read_table
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.llm.samples import assert_same_multiset, generate_text

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "row_key": "string",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def odd_corpus(tmp_path):
    texts = [None, "", "é" * 50, "É" * 50, "x" * 99, "Y" * 100, "y" * 100] * 3
    pages = [(n * 7 % 21, None, text) for n, text in enumerate(texts)]
    return write_corpus(tmp_path, documents=list(enumerate(texts)), pages=pages)


@pytest.mark.parametrize("tables", ["small_folder", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.exact_dedup, queries.EXACT_DEDUP_SQL, id="exact_dedup"),
        pytest.param(
            queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL, id="warc_round_trip"
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), run_sql(statement, folder))


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_counts_and_digests_match_hand_computed_values(spark, tmp_path):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def get_result_row(query, doc_id: int) -> tuple:
        result_df = query(spark, folder)
        assert {dtype for _, dtype in result_df.dtypes} <= {
            "bigint",
            "double",
            "boolean",
            "string",
        }
        return result_df.filter(F.col("doc_id") == doc_id).first()[1:]

    # The credential is fake test data.
    secret = f"é user=ann token={'0a' * 16}"
    license_notice = "See CC BY-NC or the MIT license."
    texts = [
        secret,
        license_notice,
        f"<{'x' * 401}>",
        "Hello world",
        " ",
        "a b c d e f g h i",
    ]
    folder = write_corpus(
        tmp_path, documents=enumerate(texts), benchmark=[(7, "B C D E F G H I")]
    )

    strong_matches = "assign:11:49,hex:17:49"
    assert get_result_row(queries.secret_scan, 0) == (
        1,
        0,
        1,
        sha256_hex(strong_matches.encode()),
        f"login:2:10,{strong_matches}",
    )
    assert get_result_row(queries.license_scan, 1) == (
        8,
        2,
        1,
        6,
        "cc-by,mit",
        "cc-by,cc-by-nc,mit",
        0.95,
    )
    assert get_result_row(queries.suffix_array_dedup, 2) == (
        403,
        401,
        1,
        sha256_hex(b"<>"),
    )
    packed_token_ids = struct.pack("<2I", 15496, 995)
    assert get_result_row(queries.bpe_round_trip, 3) == (
        2,
        sha256_hex(packed_token_ids),
        sha256_hex(b"Hello world"),
    )
    assert get_result_row(queries.simhash_dedup, 4) == ("0" * 16, 4)
    assert get_result_row(queries.benchmark_decontamination, 5) == (True, 8, "7", "1:9")


def test_language_id_is_accurate_on_held_out_documents(spark, medium_folder):
    predictions_df = queries.language_id(spark, medium_folder).filter(
        "held_out AND lang_pred != 'und'"
    )
    labeled_df = predictions_df.join(
        read_table(spark, medium_folder, "documents"), "doc_id"
    )
    assert labeled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    languages = ["north", "south"] * 15
    clean_rows = [
        (n, generate_text(rng, 40, language), language, "kept")
        for n, language in enumerate(languages)
    ]
    long_text = generate_text(rng, 3000)
    question = generate_text(rng, 20)
    injected_rows = [
        (100, None),
        (101, "12 ?!"),
        (102, clean_rows[0][1].upper()),
        (103, long_text),
        (103, long_text),
        (104, f"{long_text} ther"),
        (105, f"{generate_text(rng, 30)} {question}."),
        (None, generate_text(rng, 30)),
    ]
    folder = write_corpus(
        tmp_path, documents=clean_rows + injected_rows, benchmark=[(1, question)]
    )
    encoded_df = corpus_pipeline.run(spark, folder, f"{folder}/out")

    docs_df, dropped_ids = read_table(spark, folder, "documents"), []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = read_table(spark, f"{folder}/out", stage_name)
        assert output_df.schema == docs_df.schema
        dropped_ids.append(
            sorted(row.doc_id for row in docs_df.exceptAll(output_df).collect())
        )
        docs_df = output_df
    assert dropped_ids == [[100, 101], [0, 103], [104], [105]]
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *_ in docs_df.collect()
    ]
    assert_same_multiset(encoded_df.select("doc_id", "decoded_sha256"), digests)


def test_tokenize_uses_one_python_worker_per_task(spark, tmp_path):
    folder = write_corpus(tmp_path, documents=[(1, "Hello world")] * 2 + [(None, None)])
    tokenized_df = corpus_pipeline.tokenize(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert get_physical_plan(tokenized_df).count("MapInArrow") == 1
    expected_row = (1, 2, [15496, 995], hashlib.sha256(b"Hello world").hexdigest())
    assert_same_multiset(
        tokenized_df,
        [expected_row, expected_row, (None, 0, [], hashlib.sha256().hexdigest())],
    )
