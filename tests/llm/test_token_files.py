from itertools import accumulate

import numpy as np
import pytest

from clickweir.llm.token_files import (
    DOCUMENT_DTYPE,
    read_token_files,
    token_file_readback,
    write_token_files,
)
from tests.llm.support import (
    checksum,
    documents,
    load_reference_tokenizer,
    sort_rows,
    serialize_token_ids,
    generate_text,
    saved,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def test_documents_round_trip_in_doc_id_order(spark, corpus_dir):
    encode = load_reference_tokenizer()
    encoded = [
        (doc_id, [*encode(text), 2]) for doc_id, text in saved(corpus_dir, "documents")
    ]
    rows = collect_sorted_rows(
        token_file_readback(spark, corpus_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
    )
    assert sort_rows(row[1:] for row in rows) == sort_rows(
        (doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded
    )
    assert [row[1:2] for row in rows] == sort_rows(row[1:2] for row in rows)
    assert [row[0] for row in rows] == list(
        accumulate((row[2] for row in rows), initial=0)
    )[:-1]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_are_readable_as_numpy_arrays(spark, tmp_path, end_id, dtype):
    output_dir = tmp_path / "with space"
    encode = load_reference_tokenizer()
    write_token_files(
        documents(spark, [(n, generate_text(n)) for n in range(30)]),
        str(output_dir),
        end_id=end_id,
        shards=3,
    )
    manifest = collect_sorted_rows(
        spark.read.parquet(str(output_dir / "manifest")), "shard", "name", "base"
    )
    expected_offset = 0
    assert len(manifest) == 3
    for _, name, base_offset in manifest:
        ids = np.memmap(output_dir / f"{name}.ids", dtype, "r")
        offsets = np.memmap(output_dir / f"{name}.offsets", "<u8", "r")
        for i, doc_id in enumerate(
            np.fromfile(output_dir / f"{name}.docs", DOCUMENT_DTYPE)["doc_id"].tolist()
        ):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == [
                *encode(generate_text(doc_id)),
                end_id,
            ]
        assert base_offset == expected_offset
        expected_offset += len(ids)


def test_orphaned_files_are_ignored_and_committed_output_is_not_overwritten(
    spark, tmp_path
):
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "shard-000000-lost.ids").write_bytes(b"\x01")
    write_token_files(documents(spark, [(1, None)]), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(2, None)]), str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, serialize_token_ids([2]))
    ]
