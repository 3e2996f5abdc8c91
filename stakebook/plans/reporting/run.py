"""Publish the five ownership reports from a single snapshot of the register."""

from pyspark.sql import DataFrame, SparkSession

from stakebook.errors import OutputConflictError
from stakebook.operators.groups import union_all
from stakebook.plans.boards.dominance import board_dominance
from stakebook.plans.boards.insiders import insider_owned_companies, top_board_holders
from stakebook.plans.control.stakes import control_percentage
from stakebook.plans.holdings.valuation import net_worth
from stakebook.session import map_concurrently
from stakebook.sources import files
from stakebook.sources.register import Source, open_register
from stakebook.sources.schemas import STORED_TABLES
from stakebook.sources.scratch import new_scratch_path
from stakebook.sources.versions import draft_of

RUN_RECORD_FILE = "_run.json"

# Maps each report name to its query function and output schema.
REPORTS = {
    "insider_owned_companies": (insider_owned_companies, "company string"),
    "net_worth": (net_worth, "person string, net_worth double"),
    "top_board_holders": (top_board_holders, "company string, top_board_member string"),
    "board_dominance": (board_dominance, "company1 string, company2 string"),
    "control_percentage": (
        control_percentage,
        "person string, company string, percentage double",
    ),
}


def _listing(spark: SparkSession, output_path: str, report: str) -> DataFrame:
    """Read a published report into the common schema ``report, subject, counterpart, amount``."""
    df = spark.read.schema(REPORTS[report][1]).parquet(f"{output_path}/{report}")
    (subject_col, _), *other_dtypes = df.dtypes
    column_by_type = {data_type: name for name, data_type in other_dtypes}
    return df.selectExpr(
        f"'{report}' AS report",
        f"{subject_col} AS subject",
        f"string({column_by_type.get('string', 'NULL')}) AS counterpart",
        f"double({column_by_type.get('double', 'NULL')}) AS amount",
    )


def register_report_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each report, sorted, to a directory named after it, and return all written rows.

    The JSON is parsed once for all five reports, and ``_run.json`` records the number of malformed
    elements. Each report is written atomically, and a failure in one does not block the others.
    A rerun writes only the missing reports, provided the register has not changed.
    """
    register = open_register(spark, source)
    output_path = files.qualify_path(spark, str(output_dir or new_scratch_path(spark)))
    change_id = register.change_id("register_report_run", STORED_TABLES)
    record_path = f"{output_path}/{RUN_RECORD_FILE}"
    is_rerun = files.exists(spark, record_path)
    if is_rerun and (
        change_id is None
        or files.read_json(spark, record_path)["register"] != change_id
    ):
        raise OutputConflictError(
            f"{output_path} holds reports on another state of the register"
        )

    missing_reports = [
        report
        for report in REPORTS
        if not files.exists(spark, f"{output_path}/{report}")
    ]
    if missing_reports:
        staged_register, malformed_count = register.with_staged_lots()
        if not is_rerun:
            run_record = {"register": change_id, "unreadable_elements": malformed_count}
            with draft_of(spark, record_path) as temp_path:
                files.write_json(spark, temp_path, run_record)

        def write_report(report: str) -> None:
            df = REPORTS[report][0](spark, staged_register)
            with draft_of(spark, f"{output_path}/{report}") as temp_path:
                df.write.parquet(temp_path)

        map_concurrently(spark, write_report, missing_reports)
    return union_all(_listing(spark, output_path, report) for report in REPORTS)
