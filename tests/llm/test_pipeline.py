"""Corpus pipeline tests. The duplicates and low-quality documents are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_columns,
    documents,
    load_reference_tokenizer,
    serialize_token_ids,
    generate_text,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def test_pipeline_applies_every_stage(spark, corpus_of):
    footer = "Subscribe to our newsletter today."
    passage = generate_text("quoted", 100)
    original = generate_text("original", 700)
    texts = {
        1: generate_text("clean"),
        2: " | ".join(f"{n}$$$" for n in range(40)),
        **{n: f"{generate_text(n)}\n{footer}" for n in (3, 4, 5)},
        6: original,
        7: original.replace(" ", "  ", 1),
        **{n: f"{generate_text(n, 200)}{n}{passage}{n}." for n in (8, 9)},
    }
    expected_texts = {
        1: texts[1],
        3: generate_text(3),
        4: generate_text(4),
        5: texts[5],
        6: original,
    }
    expected_texts |= {n: f"{generate_text(n, 200)}{n}{n}." for n in (8, 9)}
    encode = load_reference_tokenizer()
    actual = dict.fromkeys(expected_texts, b"")
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_of(texts.items())), "doc_id", "piece", "ids"
    ):
        actual[doc_id] += ids
    assert actual == {
        doc_id: serialize_token_ids([*encode(text), 0])
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("rows", "survivors"), [(EDGE_CASE_ROWS, 6), ([], 0)], ids=["odd", "empty"]
)
def test_stages_handle_edge_cases_and_preserve_columns(
    spark, tmp_path, rows, survivors
):
    docs_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert_same_columns(docs_df, input_df)
    assert (
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)).filter("piece = 0").count()
        == survivors
    )


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES), [6, 12, 8, 12, 12], strict=True)),
)
def test_each_stage_handles_raw_edge_case_rows(spark, stage, rows):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents(spark, EDGE_CASE_ROWS[:-1]), ""
        ).count()
        == rows
    )


def test_cli_writes_assembled_sequences(spark, corpus_of, tmp_path):
    corpus_pipeline.main(
        [corpus_of([(1, generate_text(1))]), str(tmp_path / "sequences")]
    )
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert collect_sorted_rows(sequences_df) == [
        (
            0,
            serialize_token_ids([*load_reference_tokenizer()(generate_text(1)), 0]),
            [1],
            [0],
        )
    ]
