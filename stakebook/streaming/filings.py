"""Streaming jobs that maintain tables derived from the lot filings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from stakebook.functions.fractions import wide_sum
from stakebook.operators.groups import lookup_join, union_all
from stakebook.operators.ordered import Sliced
from stakebook.plans.holdings.shareholders import LONG_SHARES_SQL, SHORT_SHARES_SQL
from stakebook.sources.feeds import FILING_ORDER
from stakebook.sources.register import Register, Source
from stakebook.sources.schemas import get_schema_ddl
from stakebook.sources.scratch import stage
from stakebook.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream
from stakebook.streaming.tables import BucketLayout

ALERTS_SCHEMA = (
    "owner_id string, company_id string, filing_id bigint, filed_at timestamp_ntz,"
    " shares_after bigint"
)
INSIDER_DAYS_SCHEMA = (
    "company_id string, filing_day date, filings bigint, directors bigint, long_shares bigint,"
    " short_shares bigint"
)
_HOLDING_KEY_COLUMNS = ["owner_id", "company_id"]


def _find_threshold_crossings(register: Register, totals_df: DataFrame) -> DataFrame:
    """Return known owner-company pairs whose ``filed`` shares take ``opening`` above 10%."""
    crossings_df = (
        lookup_join(totals_df, register.issuers, "company_id")
        .selectExpr(
            *_HOLDING_KEY_COLUMNS,
            "filed",
            "nvl(opening, 0) AS opening",
            "num_shares div 10 AS tenth"
        )
        .filter("opening <= tenth AND opening + filed > tenth")
    )
    return lookup_join(crossings_df, register.owner_ids(), "owner_id", "left_semi")


def _build_alerts(crossings_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Return the filing that takes each holding above the threshold, given all of its filings."""
    return (
        Sliced.cut(
            filings_df.join(crossings_df, _HOLDING_KEY_COLUMNS),
            _HOLDING_KEY_COLUMNS,
            FILING_ORDER,
        )
        .running_sum(so_far=col("shares").cast("decimal(19, 0)"))
        .withColumn("shares_after", expr("opening + so_far"))
        .filter("shares_after > tenth AND shares_after - shares <= tenth")
        .select(
            *_HOLDING_KEY_COLUMNS,
            "filing_id",
            "filed_at",
            col("shares_after").try_cast("bigint")
        )
    )


def stream_stake_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``alerts`` for filings that take an owner's direct holding above 10% of a company.

    Each holding's opening and filed totals are kept in Spark's state store, where a micro-batch
    updates only its own keys. The totals identify the holdings that cross the threshold. A late
    filing can move a crossing to an earlier filing, so the history of just those holdings is reread
    from the ``filings`` table. The stream can resume only on the register snapshot it started from.
    """
    job = StreamJob(spark, source, output_dir, pace)
    job.pin_register()
    register = job.register
    filings_log = job.indexed_log(
        "filings", get_schema_ddl("lot_filings"), BucketLayout(*_HOLDING_KEY_COLUMNS)
    )
    alerts_table = job.keyed_table("alerts", ALERTS_SCHEMA, _HOLDING_KEY_COLUMNS)

    filings_df = job.feed("lot_filings").filter("shares > 0 AND filed_at IS NOT NULL")
    filings_df = register.pending("lot_filings", filings_df)
    filed_df = deduplicate_stream(
        filings_df.selectExpr("filing_id", *_HOLDING_KEY_COLUMNS, "shares filed"),
        "filing_id",
    )
    opening_df = job.seed(
        "opening", register.wide_holdings.withColumnRenamed("shares", "opening")
    )
    totals_df = (
        union_all([opening_df, filed_df])
        .groupBy(_HOLDING_KEY_COLUMNS)
        .agg(wide_sum("opening"), wide_sum("filed"))
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        filings_log.write(
            batch_id,
            batch_df.filter("filing_id IS NOT NULL").select(filings_df.columns),
        )
        crossings_df = stage(
            _find_threshold_crossings(register, batch_df.filter("filed IS NOT NULL"))
        )
        alerts_table.write(
            batch_id,
            _build_alerts(crossings_df, filings_log.matching(crossings_df).distinct()),
        )

    job.run(
        union_all([filings_df, totals_df.filter("filed IS NOT NULL")]), process_batch
    )
    return alerts_table.read()


def stream_insider_filings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``insider_days``: daily totals of the lots filed in each company by its directors."""
    job = StreamJob(spark, source, output_dir, pace)
    insider_days_table = job.keyed_table(
        "insider_days", INSIDER_DAYS_SCHEMA, ["company_id", "filing_day"]
    )
    directors_df = job.register.directorships.selectExpr(
        "person_id AS owner_id", "company_id"
    )
    valid_filings_df = job.feed("lot_filings").filter(
        "shares IS NOT NULL AND filed_at IS NOT NULL"
    )
    daily_totals_df = (
        deduplicate_stream(
            valid_filings_df.join(directors_df, _HOLDING_KEY_COLUMNS), "filing_id"
        )
        .groupBy("company_id", expr("date(filed_at) AS filing_day"))
        .agg(
            count("*").alias("filings"),
            # The set is bounded by the company's board, which already fits in a single row.
            expr("bigint(size(collect_set(owner_id))) AS directors"),
            expr(LONG_SHARES_SQL),
            expr(SHORT_SHARES_SQL),
        )
    )
    job.run(daily_totals_df, insider_days_table.write)
    return insider_days_table.read()
