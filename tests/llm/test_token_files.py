"""Check that token files round-trip every token ID and support random access without a full scan."""

import os
import subprocess
import sys
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import stakebook
from stakebook import OutputConflictError
from stakebook.llm.addressable import TokenFile, encode_file
from stakebook.llm.queries import TOKENIZER_FILE, addressable_tokens
from stakebook.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from stakebook.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    token_ids_to_bytes,
    generate_edge_case_rows,
    generate_text,
    token_ids,
    write_documents,
)
from tests.support import assert_same_rows

# The package is added to sys.path on the driver only, not on Spark's Python workers.
STANDALONE_READER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from stakebook import build_session
from stakebook.llm.token_files import read_token_files
spark = build_session("local[1]", {"spark.sql.shuffle.partitions": "1"})
print(read_token_files(spark, sys.argv[2]).first().token_ids.hex())
"""


class CountingReader(pa.BufferReader):
    fetched = 0

    def read_at(self, size, offset):
        self.fetched += size
        return super().read_at(size, offset)


def encode_single_document(ids: np.ndarray) -> bytes:
    return encode_file(pa.array([7]), np.array([0, len(ids)]), ids.astype(np.uint32))


@pytest.mark.parametrize("distinct", [1, 256, 257, 512, 70_000])
def test_range_reads_round_trip_with_one_to_three_levels(distinct):
    rng = np.random.default_rng(distinct)
    ids = rng.permutation(2**32 - 1 - np.arange(2 * distinct) % distinct)
    tokens = TokenFile(pa.BufferReader(encode_single_document(ids)))
    assert tokens.read(0, len(tokens)).tolist() == ids.tolist()
    for start, stop in np.sort(rng.integers(0, len(ids) + 1, (50, 2))):
        assert np.array_equal(tokens.read(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        tokens[len(ids)]


def test_lookup_reads_few_bytes_and_storage_is_under_two_bytes_per_token():
    ids = np.random.default_rng(0).zipf(1.2, 500_000) % 20_000
    content = encode_single_document(ids)
    assert len(content) < 1.7 * len(ids)
    reader = CountingReader(content)
    tokens = TokenFile(reader)
    assert tokens[0] == ids[0]
    for position in range(511, len(ids), 4_999):
        reader.fetched = 0
        assert tokens[position] == ids[position]
        assert reader.fetched <= 2 + 64 + 8


@pytest.mark.parametrize("kept", [slice(3), slice(1, None), slice(-1)])
def test_rejects_truncated_file(kept):
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(encode_single_document(np.arange(999))[kept]))


def test_corpus_round_trips_in_doc_id_order(
    spark, documents, chance, tmp_path, many_partitions
):
    rows = [
        (n, generate_text(chance, 60)) for n in chance.sample(range(9999), 200)
    ] + generate_edge_case_rows(chance)
    folder = str(tmp_path / "with space")
    tokenizer = vocabulary_path(TOKENIZER_FILE)
    manifest = write_token_files(
        documents(rows), folder, tokenizer, text_bytes_per_file=4000
    )
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )

    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in actual],
        [(doc_id, token_ids_to_bytes(token_ids(text))) for doc_id, text in rows],
    )

    stream = np.frombuffer(b"".join(row.token_ids for row in actual), "<u4")
    assert manifest.count() > 16
    for entry in manifest.collect():
        with open_token_file(f"file://{folder}/{entry.file}") as tokens:
            assert (
                tokens[entry.n_tokens // 2] == stream[entry.start + entry.n_tokens // 2]
            )
    with pytest.raises(OutputConflictError):
        write_token_files(documents(rows), folder, tokenizer)


def test_respects_files_per_folder_limit(spark, documents, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(60)]
    folder = tmp_path / "tokens"
    tokenizer = vocabulary_path(TOKENIZER_FILE)
    write_token_files(
        documents(rows),
        str(folder),
        tokenizer,
        text_bytes_per_file=1,
        files_per_folder=3,
    )
    file_counts = Counter(path.parent for path in folder.rglob("*.dac"))
    assert (
        file_counts.total() == len(rows)
        and max(file_counts.values()) == 3
        and folder not in file_counts
    )
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert [row.token_ids for row in actual] == [
        token_ids_to_bytes(token_ids(text)) for _, text in rows
    ]


def test_report_ignores_stale_files_from_failed_run(spark, tmp_path):
    folder = write_documents(tmp_path, [(9, "Two words"), (4, None)])
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0-stale.dac").write_bytes(
        encode_single_document(np.arange(5))
    )
    assert_same_rows(
        addressable_tokens(spark, folder, str(tmp_path / "out")),
        [
            (4, 0, 1, zlib.crc32(token_ids_to_bytes([1]))),
            (9, 1, 3, zlib.crc32(token_ids_to_bytes(token_ids("Two words")))),
        ],
    )


def test_new_session_reads_files_without_package_installed(documents, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(
        documents([(1, "Two words")]), folder, vocabulary_path(TOKENIZER_FILE)
    )
    stdout = subprocess.check_output(
        [
            sys.executable,
            "-c",
            STANDALONE_READER_SCRIPT,
            str(Path(stakebook.__file__).parent.parent),
            folder,
        ],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        text=True,
        timeout=300,
    )
    assert stdout.split()[-1] == token_ids_to_bytes(token_ids("Two words")).hex()


def test_empty_input_returns_empty_token_stream(spark, tmp_path):
    assert addressable_tokens(spark, write_documents(tmp_path, [])).isEmpty()
