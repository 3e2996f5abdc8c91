"""Daily versions of the register, and the change history of each row across them."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from stakebook.operators.groups import get_latest_records, union_all
from stakebook.plans.writes.merges import with_lots_appended, upsert_prices
from stakebook.plans.writes.publishing import (
    Outputs,
    check_output_differs_from_input,
    build_outputs_concurrently,
    partition_table,
    publish_register,
)
from stakebook.session import run_concurrently
from stakebook.sources import files
from stakebook.sources.feeds import (
    QUOTE_ORDER,
    filter_pending_quotes,
    filter_valid_quotes,
    filter_valid_filings,
)
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import INCOMING_TABLES, STORED_TABLES, get_schema_ddl
from stakebook.sources.scratch import new_scratch_path, scratch_scope, stage
from stakebook.sources.versions import Version, pin_input, publish, iter_versions

_JOB_NAME = "register_history"
_DAY_PREFIX = "day "
_DAILY_TABLES = ("share_prices", "portfolios")


def get_version_date(version: Version) -> date | None:
    """Return the date whose changes a version commits, or None for the initial version."""
    change_id = version.change or ""
    return (
        date.fromisoformat(change_id.removeprefix(_DAY_PREFIX))
        if change_id.startswith(_DAY_PREFIX)
        else None
    )


def read_register_as_of(spark: SparkSession, folder: str, day: date) -> Register:
    """Read the register as of the end of ``day`` from a folder of daily versions."""
    for version in iter_versions(spark, files.qualify_path(spark, str(folder))):
        if (get_version_date(version) or date.min) <= day:
            return Register.read(spark, version.folder)
    raise FileNotFoundError(f"{folder} holds no version of the register")


def _build_initial_tables(register: Register) -> Outputs:
    """Partition the tables that change daily up front, so the first daily commit is cheap too."""
    outputs = {}
    for table in _DAILY_TABLES:
        if register.partitions_of(table) is None:
            outputs |= partition_table(register, table, register.table(table))
    return outputs


def _with_day(state: Register, quotes: DataFrame, filings: DataFrame) -> Outputs:
    return build_outputs_concurrently(
        state,
        lambda: upsert_prices(state, quotes.drop("day"), layered=True),
        lambda: with_lots_appended(state, filings.drop("day"), layered=True),
    )


def _commit_new_days(register: Register, folder: str) -> None:
    spark = register.spark
    latest_version = next(iter_versions(spark, folder))
    feeds = {
        name: df for name, df in register.frames.items() if name in INCOMING_TABLES
    }
    state = replace(
        register,
        locations={**register.locations, **latest_version.locations},
        frames=feeds,
    )

    quotes = filter_valid_quotes(state.table("price_updates")).withColumn(
        "day", to_date("quoted_at")
    )
    quotes = filter_pending_quotes(
        state, get_latest_records(quotes, ["company_id", "day"], QUOTE_ORDER)
    )
    filings = filter_valid_filings(state, state.pending("lot_filings"))
    filings = filings.withColumn("day", to_date("filed_at"))
    quotes, filings = run_concurrently(
        spark, lambda: stage(quotes), lambda: stage(filings)
    )
    days_df = quotes.select("day").union(filings.select("day")).distinct()
    days = sorted(
        day
        for (day,) in days_df.collect()
        if not get_version_date(latest_version)
        or day > get_version_date(latest_version)
    )
    if not days:
        return

    def stage_by_day(df: DataFrame, key_column: str) -> DataFrame:
        """Stage the rows sorted by date, so that each commit reads only its own rows."""
        return stage(
            df.repartitionByRange("day", key_column).sortWithinPartitions("day")
        )

    commit_day = greatest("day", lit(days[0]))
    quotes, is_first_day = quotes.withColumn("day", commit_day), col("day") == days[0]
    closing_quotes_df = get_latest_records(
        quotes.filter(is_first_day), ["company_id", "day"], QUOTE_ORDER
    )
    closing_quotes_df = closing_quotes_df.union(quotes.filter(~is_first_day))
    staged_dfs = run_concurrently(
        spark,
        lambda: stage_by_day(closing_quotes_df, "update_id"),
        lambda: stage_by_day(filings.withColumn("day", commit_day), "filing_id"),
    )
    for day in days:
        state = Register(spark, latest_version.locations)
        build_outputs = partial(
            _with_day, state, *(df.filter(col("day") == day) for df in staged_dfs)
        )
        latest_version = publish(
            spark,
            folder,
            f"{_DAY_PREFIX}{day}",
            build_outputs,
            state.stored_locations(),
        )


def _read_written_rows(
    versions: list[Version], table: str, annotation_ddl: str
) -> DataFrame:
    """Read the partitions each version wrote, with the annotation columns and ``version``."""
    folders = [version.locations[table] for version in versions if version.wrote(table)]
    reader = versions[0].spark.read.schema(f"{get_schema_ddl(table)}, {annotation_ddl}")
    version_sql = (
        r"int(regexp_extract(_metadata.file_path, r'.*/version-(\d+)/')) AS version"
    )
    return reader.parquet(*folders, recursiveFileLookup=True).selectExpr(
        "*", version_sql
    )


def build_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per range of versions in which a price or portfolio was unchanged (SCD2)."""
    *daily_versions, initial_version = iter_versions(
        spark, files.qualify_path(spark, str(folder))
    )
    prices_df, portfolios_df = (
        Register(spark, initial_version.locations)
        .table(table)
        .withColumn("version", lit(0))
        for table in _DAILY_TABLES
    )
    portfolios_df = portfolios_df.withColumn("layer", lit(0))
    if daily_versions:
        price_changes_df = _read_written_rows(
            daily_versions, "share_prices", "outcome string"
        ).filter("outcome != 'kept'")
        portfolio_writes_df = _read_written_rows(
            daily_versions, "portfolios", "lots_added int, layer int"
        )
        prices_df = union_all([prices_df, price_changes_df])
        portfolios_df = union_all(
            [portfolios_df, portfolio_writes_df.filter("lots_added > 0")]
        )
    portfolio_sizes_df = portfolios_df.withColumn(
        "element_count", array_size("company_wise_shares")
    )
    states_df = union_all(
        [
            prices_df.selectExpr(
                "'share_prices' AS table_name", "company_id AS row_key", "*"
            ),
            portfolio_sizes_df.selectExpr(
                "'portfolios' AS table_name", "owner_id AS row_key", "*"
            ),
        ]
    )
    # A row has at most one state per version, so the window partitions are small.
    history_window = Window.partitionBy("table_name", "row_key").orderBy("version")
    # A delta layer holds only the new lots, so add its count to that of the last full row.
    is_delta = expr("coalesce(layer, 0) > 0")
    element_count = col("element_count")
    running_delta_count = F.sum(when(is_delta, element_count).otherwise(0)).over(
        history_window
    )
    base_count = last(
        when(~is_delta, element_count - col("laid")), ignorenulls=True
    ).over(history_window)
    total_count = when(is_delta, coalesce(base_count, lit(0)) + col("laid")).otherwise(
        element_count
    )
    states_df = states_df.withColumn("laid", running_delta_count).withColumn(
        "element_count", total_count.cast("int")
    )
    state = struct("share_price", "element_count")
    version_dates = array(
        *(
            lit(get_version_date(version)).cast("date")
            for version in (initial_version, *daily_versions[::-1])
        )
    )
    return (
        states_df.withColumn(
            "unchanged", state.eqNullSafe(lag(state).over(history_window))
        )
        .filter("NOT unchanged")
        .select(
            "table_name",
            "row_key",
            col("version").alias("first_version"),
            get(version_dates, "version").alias("first_day"),
            lead("version").over(history_window).alias("next_version"),
            "share_price",
            "element_count",
        )
    )


def register_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Commit each day's prices and filed lots as a version, and return every row's history.

    Version 0 is the stored register. Each date with a valid quote or filing adds a version that
    writes only that date's rows, as a delta layer. Open a version by number with ``Register.read``
    or by date with ``read_register_as_of``. A result row is valid from ``first_version`` until
    ``next_version``; a quote that repeats the current price does not start a new row.

    Reruns are incremental and add only the dates after the last commit. Versions are immutable, so
    late-arriving rows for an already committed date are included in the next date's commit.
    """
    register = open_register(spark, source)
    check_output_differs_from_input(register, output_dir)
    folder = files.qualify_path(spark, str(output_dir or new_scratch_path(spark)))
    pin_input(spark, folder, register.change_id(_JOB_NAME, STORED_TABLES))
    publish_register(
        register,
        folder,
        _JOB_NAME,
        [],
        partial(_build_initial_tables, register),
        first_number=0,
    )
    with scratch_scope(spark):
        _commit_new_days(register, folder)
    return build_row_history(spark, folder)
