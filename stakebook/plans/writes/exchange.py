"""Export and import the register as text files in a relational database's bulk-load format."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from stakebook.errors import UnreadableTextError
from stakebook.operators.groups import union_all
from stakebook.plans.integrity.rules import TABLE_FIELDS
from stakebook.session import map_concurrently
from stakebook.sources import bulk_text, files
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import COLUMNS, LIST_COLUMNS, STORED_TABLES
from stakebook.sources.scratch import new_scratch_path
from stakebook.sources.versions import draft_of, publish

_PARSE_ERROR_PATTERN = f"{bulk_text.PARSE_ERROR_MESSAGE}[^\n]*"


def _listing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    raw_df = bulk_text.read_fields(spark, table, f"{folder}/{table}")
    columns = [lit(table).alias("table_name")]
    for name, field in zip(COLUMNS[table], TABLE_FIELDS[table]):
        value = bulk_text.cast_field(table, name)
        if name == LIST_COLUMNS.get(table):
            columns += [
                col(name).alias("list_text"),
                array_size(value).alias("element_count"),
            ]
        else:
            columns.append(value.alias(field))
    return raw_df.select(columns)


def register_dump(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the six stored tables as bulk-load text, unvalidated, and return the exported rows.

    ``output_dir`` must not exist. It is created atomically, with one folder per table.
    """
    register = open_register(spark, source)
    folder = files.qualify_path(spark, str(output_dir or new_scratch_path(spark)))
    with draft_of(spark, folder) as staging_dir:

        def export_table(table: str) -> None:
            bulk_text.write_text(
                register.spread_table(table), table, f"{staging_dir}/{table}"
            )

        map_concurrently(spark, export_table, STORED_TABLES)
    exported_dfs = map_concurrently(
        spark, lambda table: _listing(spark, folder, table), STORED_TABLES
    )
    return union_all(exported_dfs).selectExpr(
        "table_name",
        "row_id AS row_key",
        "entity_name",
        "num_shares",
        "share_price",
        "list_text",
        "element_count",
    )


def register_restore(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Import a folder of bulk-load text as a register version, and return row counts per table.

    Large files are split across tasks. Malformed text raises ``UnreadableTextError``, and nothing
    is published.
    """
    folder = open_register(spark, source).folder

    def read_typed_table(table: str) -> DataFrame:
        raw_df = bulk_text.read_fields(spark, table, f"{folder}/{table}")
        return raw_df.select(
            *(bulk_text.cast_field(table, name) for name in COLUMNS[table])
        )

    def build_outputs() -> dict[str, DataFrame]:
        return dict(
            zip(STORED_TABLES, map_concurrently(spark, read_typed_table, STORED_TABLES))
        )

    change_id = f"register_restore:{files.fingerprint(spark, [folder])}"
    try:
        version = publish(spark, output_dir, change_id, build_outputs)
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(_PARSE_ERROR_PATTERN, str(error)):
            raise UnreadableTextError(f"{folder}: {match[0]}") from error
        raise
    restored_register = Register(spark, version.locations)
    return union_all(
        restored_register.table(table).selectExpr(
            f"'{table}' AS table_name", "count(*) AS row_count"
        )
        for table in STORED_TABLES
    )
