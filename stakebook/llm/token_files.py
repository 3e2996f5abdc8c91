"""Store a corpus as a single stream of token ids in random-access files.

A folder holds the token files (see ``addressable``) and ``manifest.parquet``, which records each
file's ``start`` offset in the stream. Files are named by content hash and committed by a rename,
so task retries are idempotent. The manifest is committed last, and unlisted files are ignored.

File systems limit the number of entries per folder, so each task writes to its own subfolders,
with up to ``FILES_PER_FOLDER`` files in each. Paths in the manifest are relative to the folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from stakebook.errors import OutputConflictError
from stakebook.llm.addressable import TokenFile, encode_file
from stakebook.llm.tables import select_texts
from stakebook.llm.tokens import BLOCK_BYTES, encoder_for, serialize_ids
from stakebook.llm.workers import ship_library, iter_text_blocks
from stakebook.operators.groups import get_shuffle_partitions
from stakebook.operators.ordered import Sliced
from stakebook.sources import files
from stakebook.sources.scratch import scratch_scope, stage
from stakebook.sources.versions import draft_of

MANIFEST_FILE = "manifest.parquet"
FILES_PER_FOLDER = 4096

_MANIFEST_SCHEMA = (
    "first_row long, file string, first_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_READ_BATCH_TOKENS = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_atomically(uri: str, content: bytes) -> None:
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, path)


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a single token file by URI, such as ``file:///tokens/rows-.../part-....dac``."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as source:
        yield TokenFile(source)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    text_bytes_per_file: int = 4 * BLOCK_BYTES,
    files_per_folder: int = FILES_PER_FOLDER,
) -> DataFrame:
    """Write the token ids of all documents in ascending ``doc_id`` order and return the manifest.

    Every document ends in ``end_id``, so a null or empty text yields only that id. No document
    spans two files. Rows with duplicate ids are all written, ordered by text hash, and rows with a
    null id come last. Other columns are ignored, and an empty input produces an empty manifest.
    Raises ``OutputConflictError`` if the folder already has a manifest.

    Executors write through Arrow's file systems, so ``folder`` must be accessible through them.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise OutputConflictError(f"{folder} already holds token files")
    ship_library(spark)
    block_bytes = min(BLOCK_BYTES, text_bytes_per_file)
    blocks_per_file = text_bytes_per_file // block_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_groups = batched(iter_text_blocks(batches, block_bytes), blocks_per_file)
        for file_index, blocks in enumerate(block_groups):
            encode = encoder_for(tokenizer_path).encode
            ids, bounds = zip(*(encode(block["text"], end_id) for block in blocks))
            ids = np.concatenate(ids)
            bounds = np.concatenate([[0], *map(np.diff, bounds)]).cumsum()
            doc_ids = pa.concat_arrays([block["doc_id"] for block in blocks])
            content = encode_file(doc_ids, bounds, ids)
            first_row = blocks[0]["row"][0].as_py()
            if file_index % files_per_folder == 0:
                subfolder = f"rows-{first_row:016x}"
            name = f"{subfolder}/part-{first_row:016x}-{xxhash.xxh3_64_hexdigest(content)}.dac"
            _write_atomically(f"{folder}/{name}", content)
            yield pa.record_batch(
                {
                    "first_row": [first_row],
                    "file": [name],
                    "first_doc_id": doc_ids[:1],
                    "n_documents": [len(doc_ids)],
                    "n_tokens": [len(ids)],
                }
            )

    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    written_files = (
        select_texts(docs)
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", monotonically_increasing_id().alias("row"))
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    with scratch_scope(spark), draft_of(
        spark, f"{folder}/{MANIFEST_FILE}"
    ) as temp_path:
        end_offsets = Sliced.cut(stage(written_files), [], ["first_row"]).running_sum(
            end=col("n_tokens")
        )
        manifest = end_offsets.withColumn("start", col("end") - col("n_tokens"))
        manifest.drop("first_row", "end").write.parquet(temp_path)
    return spark.read.parquet(f"{folder}/{MANIFEST_FILE}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for every document in a folder of token files.

    ``start`` is the document's offset in the token stream, and ``token_ids`` holds its ids as
    little-endian 32-bit integers.
    """
    ship_library(spark)
    folder = files.qualify_path(spark, folder)

    def read_file(name: str, start: int) -> Iterator[pa.RecordBatch]:
        with open_token_file(f"{folder}/{name}") as token_file:
            _, batch_starts = np.unique(
                token_file.bounds[:-1] // _READ_BATCH_TOKENS, return_index=True
            )
            for first, stop in pairwise([*batch_starts, len(token_file.doc_ids)]):
                bounds = token_file.bounds[first : stop + 1]
                ids = token_file.read(bounds[0], bounds[-1])
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[first:stop],
                        "start": start + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "token_ids": serialize_ids(ids, bounds - bounds[0]),
                    }
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*batch.to_pydict().values()):
                yield from read_file(name, start)

    manifest = spark.read.parquet(f"{folder}/{MANIFEST_FILE}").select("file", "start")
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
