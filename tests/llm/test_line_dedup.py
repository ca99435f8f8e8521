import pytest

from clickweir.llm import line_dedup
from clickweir.llm.line_dedup import hash_lines, remove_common_lines
from clickweir.llm.line_index import LineIndex, anti_join_runs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_same_columns,
    documents,
    sort_rows,
)
from tests.support import (
    InjectedFailure,
    inject_rename_failure,
    get_physical_plan,
    collect_sorted_rows,
)

FOOTER = "all rights reserved."


def test_report_matches_reference_sql(spark, corpus_dir):
    report_df = line_dedup.common_line_report(spark, corpus_dir)
    assert_matches_reference_sql(
        report_df, line_dedup.COMMON_LINE_REPORT_SQL, "documents", corpus_dir
    )


@pytest.mark.parametrize("batches", [1, 7])
def test_line_shared_by_three_documents_is_kept_only_for_max_doc_id(spark, batches):
    short = "é" * 19
    rare = "only two documents say this"
    accented = "été comme hiver, toujours"
    rows = [
        (None, f"{FOOTER}\n{short}"),
        (2, f"\t{FOOTER.upper()} \r\n{short}\n\n{rare}\n{rare}\n{accented}\n{FOOTER}"),
        (3, FOOTER),
        (4, f"{short}\n{accented.upper()}"),
        *[(9, f"{FOOTER}\n{rare}\n{accented}\n{FOOTER}\n")] * 2,
    ]
    cleaned_df = remove_common_lines(
        documents(spark, rows), batches=batches, counts=True
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (None, short, 2, 1),
        (2, f"{short}\n\n{rare}\n{rare}\n{accented}", 7, 2),
        (3, "", 1, 1),
        (*rows[3], 2, 0),
        *[(*rows[4], 5, 0)] * 2,
    ]


def test_removes_frequent_line_and_preserves_edge_case_rows(spark):
    docs_df = documents(
        spark, EDGE_CASE_ROWS + [(n, f"{n}\n{FOOTER}") for n in range(100, 1100)]
    )
    cleaned_df = remove_common_lines(docs_df)
    expected = (
        EDGE_CASE_ROWS
        + [(n, str(n)) for n in range(100, 1099)]
        + [(1099, f"1099\n{FOOTER}")]
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(expected)
    assert_same_columns(cleaned_df, docs_df)


def test_line_removal_does_not_call_create_dataframe(spark, monkeypatch):
    docs_df = documents(spark, [(n, FOOTER) for n in range(3)])
    monkeypatch.setattr(spark, "createDataFrame", None)
    assert collect_sorted_rows(remove_common_lines(docs_df, batches=1), "text") == [
        ("",),
        ("",),
        (FOOTER,),
    ]


def batch(spark, doc_id):
    return hash_lines(
        documents(spark, [(doc_id, f"{FOOTER}\nthe own line of document {doc_id}")])
    )


def test_runs_are_compacted_by_level_and_deduplicated(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "it's an index"), fan_in=2)
    run_sizes = []
    for batch_id in range(5):
        index.add(batch_id, batch(spark, batch_id))
        run_sizes.append([len(run) for run in index.runs()])
    assert run_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_sorted_rows(index.common_lines(5), "keeper") == [(0,)]
    with index.opened(index.runs()) as (older_df, newer_df):
        assert (older_df.count(), newer_df.count()) == (5, 1)
        plan = get_physical_plan(anti_join_runs(newer_df, [older_df]))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Exchange" not in plan and "Sort [" not in plan


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_batch_retry_after_restart_is_idempotent(spark, tmp_path, monkeypatch, rename):
    LineIndex(spark, str(tmp_path), fan_in=2).add(0, batch(spark, 7))
    inject_rename_failure(monkeypatch, rename)
    with pytest.raises(InjectedFailure):
        LineIndex(spark, str(tmp_path), fan_in=2).add(1, batch(spark, 8))
    index = LineIndex(spark, str(tmp_path), fan_in=2)
    for _ in range(2):
        index.add(1, batch(spark, 8))
    assert [
        collect_sorted_rows(index.common_lines(min_docs), "keeper")
        for min_docs in (1, 2, 3)
    ] == [[(7,), (7,), (8,)], [(7,)], []]
