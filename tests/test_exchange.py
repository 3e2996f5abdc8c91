"""Tests for bulk-load text dump and restore, using synthetic edge cases and malformed files."""

import csv
from math import inf, nan

import pytest
from pyspark.sql.functions import spark_partition_id

from stakebook import OutputConflictError, UnreadableTextError
from stakebook.plans.writes.exchange import register_dump, register_restore
from stakebook.sources.bulk_text import read_fields
from stakebook.sources.schemas import STORED_TABLES
from tests.support import (
    assert_same_rows,
    make_lot_json,
    read_table,
    collect_rows,
    write_register,
)

EDGE_CASE_STRINGS = [
    "",
    " a ",
    "NULL",
    "null",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "{x}",
    "back\\",
    "\\.",
    "#c",
]
EDGE_CASE_STRINGS += [
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\t\x0b",
    "\x00z",
    "\ufeffé😀",
    "$1",
    "x" * 70_000,
]


def read_part_files(folder) -> str:
    return "".join(path.read_bytes().decode() for path in sorted(folder.glob("part-*")))


def test_dump_writes_database_bulk_load_format(spark, tmp_path):
    director_ids = ["p", None, "", "nUlL", "a b", 'q"\\', "é"]
    source = write_register(
        tmp_path / "in",
        board_companies=[("X", "", None, director_ids)],
        company_industries=[("X", None), ("Y", [])],
        share_prices=[("X", 0.5)],
    )
    assert_same_rows(
        register_dump(spark, source, tmp_path / "out"),
        [
            (
                "board_companies",
                "X",
                "",
                None,
                None,
                r'{p,NULL,"","nUlL","a b","q\"\\",é}',
                7,
            ),
            ("company_industries", "X", None, None, None, None, None),
            ("company_industries", "Y", None, None, None, "{}", 0),
            ("share_prices", "X", None, None, 0.5, None, None),
        ],
    )
    expected_line = r'X,"",,"{p,NULL,"""",""nUlL"",""a b"",""q\""\\"",é}"'
    assert read_part_files(tmp_path / "out/board_companies") == f"{expected_line}\n"
    assert read_part_files(tmp_path / "out/share_prices") == "X,0.5\n"
    with pytest.raises(OutputConflictError):
        register_dump(spark, source, tmp_path / "out")


def test_round_trip_preserves_all_values(spark, tmp_path):
    prices = [0.1, -0.0, 1e-45, 3.4028235e38, 16_777_215.0, nan, inf, -inf, None]
    source = write_register(
        tmp_path / "in",
        persons=[*((text, text) for text in EDGE_CASE_STRINGS), (None, None)],
        plain_companies=[("\ufeffA", "a", 2**63 - 1), ("B", None, -(2**63))],
        board_companies=[
            ("C", "c", 1, [*EDGE_CASE_STRINGS, None]),
            ("D", "d", 1, [""]),
            ("E", "e", 1, [None]),
        ],
        share_prices=[(str(i), price) for i, price in enumerate(prices)],
        company_industries=[(text, [text]) for text in EDGE_CASE_STRINGS],
        portfolios=[
            ("p", [make_lot_json('"\\\n', n) for n in range(12_000)]),
            ("q", ['\\"' * 9000]),
        ],
    )
    register_dump(spark, source, tmp_path / "text")
    row_counts = dict(
        collect_rows(register_restore(spark, tmp_path / "text", tmp_path / "back"))
    )
    for table in STORED_TABLES:
        restored_rows = read_table(f"{tmp_path}/back/version-00000001", table)
        assert sorted(map(repr, restored_rows)) == sorted(
            map(repr, read_table(source, table))
        )
        assert row_counts[table] == len(restored_rows)


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    # Cover input splits with plain lines, with quoted newlines, and entirely inside one record.
    names = [f"Name {n}" for n in range(3000)] + [
        *EDGE_CASE_STRINGS,
        'a,"\n\n"b',
        "\r\n",
    ] * 60
    names[1500] = 'p9,"not a record"\n' * 900
    persons = [(f"p{i}", name) for i, name in enumerate(names)]
    (tmp_path / "persons").mkdir()
    with open(tmp_path / "persons/all.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(persons)
    fields_df = read_fields(spark, "persons", str(tmp_path / "persons"))
    assert_same_rows(fields_df, persons)
    assert fields_df.select(spark_partition_id()).distinct().count() > 8


@pytest.mark.parametrize(
    "table, line",
    [
        ("persons", "p,Pat,extra"),
        ("persons", "p"),
        ("persons", 'p,"Pa"t'),
        ("persons", 'p,"cut off'),
        ("plain_companies", "X,Ex,12.5"),
        ("share_prices", "X,cheap"),
        ("company_industries", 'X,"{a,,b}"'),
        ("portfolios", 'p,"{""open}"'),
    ],
)
def test_restore_rejects_malformed_input_without_publishing(
    spark, tmp_path, table, line
):
    for name in STORED_TABLES:
        (tmp_path / "text" / name).mkdir(parents=True)
    (tmp_path / "text" / table / "part-0.txt").write_text(f"{line}\n")
    with pytest.raises(UnreadableTextError):
        register_restore(spark, tmp_path / "text", tmp_path / "back")
    assert not list(tmp_path.glob("back/version-*"))
