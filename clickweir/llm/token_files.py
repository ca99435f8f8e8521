"""Read and write token ids as flat binary files that can be memory-mapped for training.

A folder contains shards in ascending `doc_id` order. Each shard has three headerless little-endian files:

- `<name>.ids`: the token ids of its documents, as unsigned integers of 2 or 4 bytes;
- `<name>.offsets`: each document's start offset in tokens, plus the final end offset, as unsigned 64-bit integers;
- `<name>.docs`: a signed 64-bit `doc_id` and a one-byte flag (1 if the id is null) per document.

The Parquet table `manifest` lists each `shard` with its `name`, `id_bytes`, `n_docs`, `n_tokens` and
`base`, the number of tokens in all earlier shards. Files not in the manifest are ignored. Each task
attempt writes under a unique name, so failed or speculative attempts cannot corrupt the output.
"""

import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.numbers import floor_div
from clickweir.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    pack_binary,
    chunk_slices,
)
from clickweir.llm.corpus import select_id_and_text, read_documents, store
from clickweir.llm.tokenizing import (
    ID,
    TEXT_BYTES_PER_STEP,
    WORD_BPE,
    largest_id,
    read_vocabulary,
    text_encoder,
)
from clickweir.operators.ordering import with_prefix_sum
from clickweir.runtime import release_materialized, shuffle_width, create_temp_folder
from clickweir.storage.paths import Location

OFFSET_DTYPE = np.dtype("<u8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_SHARD_SCHEMA = "shard int, name string, id_bytes int, n_docs bigint, n_tokens bigint"
_SHARDS_PER_BLOCK = 4096
_IDS_PER_STEP = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str = WORD_BPE,
    end_id: int = 2,
    shards: int | None = None,
) -> None:
    """Tokenize documents, append `end_id` to each, and write them to a new folder accessible to all executors.

    Null or empty text is encoded as just `end_id`. Every row is a separate document: null ids sort first,
    and duplicate ids are ordered by text hash. Other columns are ignored. Empty input produces an empty
    manifest. `shards` defaults to the number of shuffle partitions, and a document is never split across
    shards.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer)
    folder = Location(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    folder.create_folder()
    uri = folder.uri
    id_bytes = 2 if max(largest_id(vocabulary), end_id) < 2**16 else 4

    def write_shard(batches: Batches) -> Batches:
        chunks = split_batches_by_size(batches, "text", TEXT_BYTES_PER_STEP)
        if (first_chunk := next(chunks, None)) is not None:
            yield _write_shard(
                chain([first_chunk], chunks), uri, vocabulary, end_id, id_bytes
            )

    # Including the source partition id lets range partitioning split identical rows across shards.
    tiebreakers = {
        "text_hash": F.xxhash64("text"),
        "source_task": F.spark_partition_id(),
    }
    partitioned = (
        select_id_and_text(docs)
        .withColumns(tiebreakers)
        .repartitionByRange(shards or shuffle_width(spark), "doc_id", *tiebreakers)
    )
    shard_metadata = store(
        map_batches(
            partitioned.sortWithinPartitions("doc_id", *tiebreakers),
            write_shard,
            _SHARD_SCHEMA,
        ),
        "shards",
    )
    block = floor_div(F.col("shard"), _SHARDS_PER_BLOCK)
    manifest = with_prefix_sum(
        shard_metadata, "base", F.col("n_tokens"), ["id_bytes"], ["shard"], block
    )
    (folder / "manifest").create_once(
        lambda staging: manifest.write.parquet(staging.path)
    )
    release_materialized(shard_metadata)


def _write_shard(
    batches: Batches, uri: str, vocabulary: str, end_id: int, id_bytes: int
) -> pa.RecordBatch:
    """Stream a partition into a shard's three files and return its manifest row."""
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06}-{uuid.uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    filesystem, stem = fs.FileSystem.from_uri(f"{uri}/{name}")
    with (
        filesystem.open_output_stream(f"{stem}.ids") as id_file,
        filesystem.open_output_stream(f"{stem}.offsets") as offset_file,
        filesystem.open_output_stream(f"{stem}.docs") as document_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_DTYPE).tobytes())
        for batch in batches:
            ids, offsets = text_encoder(vocabulary).encode(batch["text"], end_id)
            documents = np.empty(len(batch), DOCUMENT_DTYPE)
            documents["doc_id"], documents["is_null"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_null(),
            )
            id_file.write(ids.astype(f"<u{id_bytes}").tobytes())
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_DTYPE).tobytes())
            document_file.write(documents.tobytes())
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    return pa.record_batch(
        {
            "shard": np.int32([shard_id]),
            "name": [name],
            "id_bytes": np.int32([id_bytes]),
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


class TokenShard:
    """Random-access reader for a shard's documents. Local files are memory-mapped; remote files use range reads."""

    def __init__(self, uri: str, id_bytes: int):
        filesystem, stem = fs.FileSystem.from_uri(uri)
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        self.offsets = np.frombuffer(
            open_file(f"{stem}.offsets").read_buffer(), OFFSET_DTYPE
        )
        self.documents = np.frombuffer(
            open_file(f"{stem}.docs").read_buffer(), DOCUMENT_DTYPE
        )
        self._ids = open_file(f"{stem}.ids")
        self._id_bytes = id_bytes

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of the documents in the index range [`start`, `end`)."""
        self._ids.seek(int(self.offsets[start]) * self._id_bytes)
        content = self._ids.read_buffer(
            int(self.offsets[end] - self.offsets[start]) * self._id_bytes
        )
        return np.frombuffer(content, f"<u{self._id_bytes}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, and `ids` packed as unsigned 32-bit integers."""
    folder = Location(spark, path)
    uri = folder.uri

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{uri}/{entry['name']}", entry["id_bytes"])
            offsets = shard.offsets.astype(np.int64)
            for chunk in chunk_slices(np.diff(offsets), _IDS_PER_STEP):
                documents = shard.documents[chunk]
                bounds = offsets[chunk.start : chunk.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["is_null"].copy()
                        ),
                        "start": entry["base"] + bounds[:-1],
                        "ids": pack_binary(
                            shard.ids(chunk.start, chunk.stop).astype(ID),
                            bounds - bounds[0],
                        ),
                    }
                )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        (folder / "manifest").path
    )
    partitioned = manifest.repartitionByRange(shuffle_width(spark), "shard")
    return map_batches(
        partitioned, read_shards, "doc_id bigint, start bigint, ids binary"
    )


def token_file_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, token count and checksum."""
    path = create_temp_folder(spark, "token-files").path
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
