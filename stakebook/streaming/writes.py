"""Streaming validation of write statements as their rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stakebook.operators.groups import union_all
from stakebook.plans.integrity import rules
from stakebook.sources.register import Source
from stakebook.sources.schemas import STORED_TABLES, get_schema_ddl
from stakebook.sources.scratch import stage
from stakebook.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream

VERDICTS_SCHEMA = (
    "statement_id bigint, row_count bigint, bad_rows bigint, first_bad_request bigint,"
    " passed boolean"
)
BAD_ROWS_SCHEMA = f"{get_schema_ddl('write_requests')}, broken_rules array<string>"
_REQUEST_KEY_COLUMNS = ["statement_id", "request_id"]


def stream_write_validation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate insert and update statements, maintaining ``verdicts`` and logging ``bad_rows``.

    No writes are applied. Rows are validated against the stored tables using every rule that is
    independent of other requests, so only key conflicts go unchecked.
    """
    job = StreamJob(spark, source, output_dir, pace)
    verdicts_table = job.keyed_table("verdicts", VERDICTS_SCHEMA, ["statement_id"])
    bad_rows_table = job.log_table("bad_rows", BAD_ROWS_SCHEMA)

    def validate_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        violations_df = rules.find_violations(
            job.register, batch_df, STORED_TABLES, _REQUEST_KEY_COLUMNS
        )
        broken_rules_df = stage(rules.broken_rules(violations_df))
        bad_rows_table.write(
            batch_id, batch_df.join(broken_rules_df, _REQUEST_KEY_COLUMNS)
        )
        row_counts_df = batch_df.groupBy("statement_id").agg(
            count("*").alias("row_count")
        )
        partial_aggregates = [
            verdicts_table.read(before=batch_id).join(
                row_counts_df, "statement_id", "left_semi"
            ),
            row_counts_df,
            broken_rules_df.selectExpr(
                "statement_id", "1L AS bad_rows", "request_id AS first_bad_request"
            ),
        ]
        totals_df = (
            union_all(partial_aggregates)
            .groupBy("statement_id")
            .agg(
                F.sum("row_count").alias("row_count"),
                expr("coalesce(sum(bad_rows), 0) AS bad_rows"),
                F.min("first_bad_request").alias("first_bad_request"),
            )
        )
        verdicts_table.write(
            batch_id, totals_df.selectExpr("*", "bad_rows = 0 AS passed")
        )

    requests_df = rules.filter_requests(
        job.feed("write_requests"), rules.WRITE_OPS, STORED_TABLES
    )
    job.run(deduplicate_stream(requests_df, "request_id"), validate_batch)
    return verdicts_table.read()
