"""Parse raw portfolio JSON into typed rows and monitor it for schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    substring_index,
)

from stakebook.functions.lots import (
    COMPANY_KEY,
    SHARES_KEY,
    is_canonical_lot,
    parse_json_fields,
    parse_portfolio,
    filter_valid_lots,
)
from stakebook.operators.nested import flatten_json
from stakebook.sources.buckets import Bucketed
from stakebook.sources.register import (
    Register,
    Source,
    open_register,
    explode_portfolios,
)
from stakebook.sources.schemas import BUCKET_KEYS
from stakebook.sources.scratch import stage
from stakebook.sources.versions import Output, publish


def table_roundtrip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse the portfolios once, publish them as ``typed_portfolios`` and return the exploded lots.

    Elements that are not valid lots go to the ``quarantine`` table with their owner, position, raw
    text and rejection reason. Arrays are converted in place, without exploding and regrouping, and
    the output is bucketed and sorted by owner.
    """
    register = open_register(spark, source)

    def build_outputs() -> dict[str, Output]:
        invalid_elements_sql = """transform(
            filter(parsed, element -> element.problem IS NOT NULL),
            element -> struct(
                element.element_no AS element_no,
                company_wise_shares[element.element_no - 1] AS element_text,
                element.problem AS reason)) AS unreadable"""
        parsed = stage(
            register.portfolios.withColumn(
                "parsed", parse_portfolio("company_wise_shares")
            ).select(
                "owner_id",
                filter_valid_lots("parsed").alias("lots"),
                expr(invalid_elements_sql),
            )
        )
        typed_portfolios = parsed.select("owner_id", "lots")
        input_size = register.size_of("portfolios")
        return {
            "typed_portfolios": Bucketed(
                typed_portfolios, BUCKET_KEYS["typed_portfolios"], input_size
            ),
            "quarantine": parsed.select("owner_id", inline("unreadable")),
        }

    change_id = register.change_id("table_roundtrip", ["portfolios"])
    version = publish(spark, output_dir, change_id, build_outputs)
    return Register(spark, version.locations).lots


def lot_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per top-level field of each JSON object element, with its value as text."""
    return (
        open_register(spark, source)
        .portfolios.selectExpr(
            "owner_id", "posexplode(company_wise_shares) AS (place, text)"
        )
        .select("owner_id", "place", inline(parse_json_fields("text")))
        .selectExpr(
            "owner_id",
            "place + 1 AS element_no",
            "key AS field_name",
            "value AS field_value",
        )
    )


def lot_field_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the objects, null values and distinct owners for each top-level key."""
    return (
        lot_fields(spark, source)
        .groupBy("field_name")
        .agg(
            count("*").alias("object_count"),
            count_if(isnull("field_value")).alias("null_count"),
            count_distinct("owner_id").alias("owner_count"),
        )
    )


def lot_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return lot attributes other than company and shares, such as a custodian, one row per value.

    Values may be nested at any depth. Each has a JSON Pointer as its ``field_path``, its JSON
    ``value_type``, and a ``text_value`` or a ``number_value``. Invalid elements are skipped.
    """
    elements = explode_portfolios(open_register(spark, source).portfolios, "owner_id")
    non_canonical_lots = elements.filter(
        isnull("problem") & ~is_canonical_lot("element_text")
    )
    leaves = flatten_json(
        non_canonical_lots.select("owner_id", "element_no", "element_text"),
        "element_text",
    )
    top_level_key = substring_index("field_path", "/", 2)
    return leaves.filter(~top_level_key.isin(f"/{COMPANY_KEY}", f"/{SHARES_KEY}"))
