"""Test column expressions against pure Python reference implementations."""

import random

from pyspark.sql.functions import col

from stakebook.functions.fractions import as_rounded_percentage, scale_units
from stakebook.functions.lots import parse_json_fields, lot_to_json, parse_lot
from stakebook.functions.names import name_key
from tests.support import (
    make_lot_json,
    read_lot,
    collect_rows,
    parse_strict_json_object,
)


def generate_malformed_elements() -> list[str | None]:
    """Generate fuzz inputs by deleting, inserting or replacing characters in valid lot JSON."""
    rng = random.Random(7)
    valid_lots = [
        make_lot_json("k7Qw2", 1250),
        make_lot_json("a:b}c", "-30"),
        make_lot_json("x", 999_999_999_999_999_999),
        '{"CompanyId":"é","SharesOwned":10}',
        '{"SharesOwned": 1, "SharesOwned": 20, "Via": {"CompanyId": "n"}, "CompanyId": "q"}',
    ]
    tokens = [*"{}[]\",:\\ \t\n0-+.e'", "null", "\\u0041", '},{"CompanyId":"z"}', "}]"]
    texts = [None, *valid_lots]
    for _ in range(4000):
        text = rng.choice(valid_lots)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def test_lot_parsing_matches_strict_json_parser(spark):
    df = spark.createDataFrame(
        [(text,) for text in generate_malformed_elements()], "text string"
    )
    outcomes = set()
    for text, parsed, fields in df.select(
        "*", parse_lot("text"), parse_json_fields("text")
    ).collect():
        assert (parsed.problem or (parsed.company_id, parsed.shares)) == read_lot(
            text
        ), text
        keys = None if fields is None else sorted(field.key for field in fields)
        assert keys == (
            None
            if parse_strict_json_object(text) is None
            else sorted(parse_strict_json_object(text))
        ), text
        outcomes.add(parsed.problem)
    assert outcomes == {None, "not_object", "no_company", "bad_shares"}


def test_lot_json_round_trip(spark):
    lots = [('q"u\\o', 5), ("名\n", -7), ("", 0), ("x", None)]
    serialized_df = spark.createDataFrame(
        lots, "company_id string, shares bigint"
    ).select(lot_to_json(col("company_id"), col("shares")).alias("text"))
    parsed_df = serialized_df.select(parse_lot("text").alias("lot")).select("lot.*")
    assert collect_rows(parsed_df) == [(*lot, None) for lot in lots]


def test_scale_units_is_exact_at_all_magnitudes(spark):
    rng = random.Random(3)
    cases = [(1, 1, 2), (1, 1, 3), (3, 1, 2)]
    cases += [(2**63 - 1, 10**18 - 1, 2**63 - 1), (10**18, 10**18, 1)]
    cases += [
        tuple(rng.randint(1, 10 ** rng.randint(1, 18)) for _ in range(3))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(cases, "units bigint, shares bigint, num_shares bigint")
    for units, shares, num_shares, scaled in df.select("*", scale_units()).collect():
        exact = (2 * units * shares + num_shares) // (2 * num_shares)
        assert scaled == (exact if exact < 9.2e18 else None)


def test_percentages_are_rounded_half_up(spark):
    units_df = spark.sql(
        "SELECT explode(array(10000049L, 10000050L, 10000250L)) AS units"
    )
    rounded_df = units_df.select(as_rounded_percentage(col("units")))
    assert collect_rows(rounded_df) == [(10.0,), (10.0001,), (10.0003,)]


def test_normalize_name_ignores_case_accents_punctuation_and_word_order(spark):
    names = ["Zo\u00eb Ash", " ZOE\u0308\u00a0 ash", "Ash, Zoe", "Zoa Ash", "名 前"]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    assert collect_rows(df.select(name_key("name"))) == [("ash zoe",)] * 3 + [
        ("ash zoa",),
        ("前 名",),
    ]
