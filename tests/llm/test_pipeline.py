"""The corpus pipeline from end to end. The address in it is made up for the test."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from factorlake.llm import bpe
from factorlake.llm.queries import CORPUS_TABLES, read_corpus_table
from tests.builders import make_arrow_table, column, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

CLEAN = generate_text(1, 200)
LEAK = generate_text(2, 30)
PRIVATE = generate_text(3, 40)
LONG = generate_text(4, 200_000)
RECORDS = [
    (0, " | ".join(CLEAN.split())),
    (1, CLEAN, "en", "web", 1),
    (1, CLEAN, "en", "web", 1),
    (2, CLEAN + " Extra words."),
    (3, f"{generate_text(5, 50)} {LEAK}"),
    (4, f"{PRIVATE} Write to jo@example.com soon."),
    (5, LONG),
    *enumerate(EDGE_CASE_TEXTS, 10),
]


@pytest.fixture
def folder(tmp_path):
    def write_corpus(records):
        for name, table_rows in {
            "documents": records,
            "benchmark": [(0, LEAK)],
            "labels": [],
        }.items():
            pq.write_table(
                make_arrow_table(CORPUS_TABLES[name], table_rows),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_corpus


def test_stages_transform_documents_and_preserve_extra_columns(spark, folder):
    data_dir = folder(RECORDS)
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), "kept", "spans", "item_id"
    )
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5],
        [1, 3, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
    ]
    input_dtypes = docs_df.dtypes
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert rows(docs_df, "doc_id", "kept", "spans", "item_id") == [
            (doc_id, "mine", "mine", "mine") for doc_id in expected_ids
        ]

    expected_texts = [CLEAN, f"{PRIVATE} Write to [EMAIL] soon.", LONG]
    decoded = bpe.load_tokenizer().decode(
        pa.array(column(docs_df, "token_ids", "doc_id"))
    )
    assert decoded.to_pylist() == [text.encode() for text in expected_texts]
    assert column(docs_df, "n_chars", "doc_id") == list(map(len, expected_texts))
    assert all(column(docs_df, "round_trips"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_empty_text_duplicates_and_conflicting_columns(
    spark, folder, name, stage
):
    data_dir = folder([(0, None), (1, ""), (2, CLEAN), (2, CLEAN), (None, LEAK)])
    conflicting_columns = ("decoded", "digest", "key", "weak", "count")
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"), *conflicting_columns
    )
    expected_ids_by_stage = {
        "quality": [None, 2, 2],
        "near_duplicates": [None, 0, 1, 2],
        "decontamination": [0, 1, 2, 2],
    }
    expected = [
        (doc_id, *["mine"] * len(conflicting_columns))
        for doc_id in expected_ids_by_stage.get(name, [None, 0, 1, 2, 2])
    ]
    assert (
        rows(stage(spark, docs_df, data_dir), "doc_id", *conflicting_columns)
        == expected
    )


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, folder):
    assert rows(corpus_pipeline.run(spark, folder(enumerate(EDGE_CASE_TEXTS)))) == []


def test_pipeline_on_sample_data(spark, sample):
    doc_ids, round_trips = zip(
        *rows(corpus_pipeline.run(spark, sample), "doc_id", "round_trips")
    )
    assert all(round_trips)
    assert (
        len(set(doc_ids))
        == len(doc_ids)
        > read_corpus_table(spark, sample, "documents").count() / 2
    )
