"""Period close: apply all four feeds in one run and publish them as a single version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from stakebook.functions.lots import sum_long_shares
from stakebook.operators.groups import union_all
from stakebook.plans.entities.hierarchy import apply_board_appointments
from stakebook.plans.integrity.rules import to_write_requests
from stakebook.plans.writes.merges import with_filed_lots, with_newest_prices
from stakebook.plans.writes.publishing import Outputs, publish_register
from stakebook.plans.writes.replay import replay_statements
from stakebook.session import run_concurrently, map_concurrently
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import (
    COLUMNS,
    ENTITY_TABLES,
    INCOMING_TABLES,
    LIST_COLUMNS,
    STORED_TABLES,
)
from stakebook.sources.scratch import stage


def _apply_new_boards(register: Register) -> dict[str, DataFrame]:
    companies_df, rejected_df = apply_board_appointments(register)
    companies_df = stage(companies_df)
    return {
        "board_companies": companies_df.filter("person_ids IS NOT NULL"),
        "plain_companies": companies_df.filter("person_ids IS NULL").drop("person_ids"),
        "quarantine": rejected_df,
    }


def _build_closing_outputs(register: Register) -> Outputs:
    outputs = replay_statements(register)
    outputs["rejected_statements"] = outputs.pop("rejected")
    # Materialize the entity tables, because all the other feeds look up ids in them.
    entity_dfs = map_concurrently(
        register.spark, lambda table: stage(outputs[table]), ENTITY_TABLES
    )
    outputs.update(zip(ENTITY_TABLES, entity_dfs))
    state = register.with_tables(
        **{t: outputs[t].select(*COLUMNS[t]) for t in STORED_TABLES}
    )

    merge_tasks = {
        "rejected_appointments": lambda: _apply_new_boards(state),
        "rejected_price_updates": lambda: with_newest_prices(state),
        "rejected_filings": lambda: with_filed_lots(state),
    }
    for rejected_table, merge_outputs in zip(
        merge_tasks, run_concurrently(register.spark, *merge_tasks.values())
    ):
        outputs[rejected_table] = merge_outputs.pop("quarantine")
        outputs.update(merge_outputs)
    return outputs


def _listing(register: Register, table: str) -> DataFrame:
    df = to_write_requests(table, register.table(table))
    if table == "portfolios":
        df = df.withColumn("long_shares", sum_long_shares(LIST_COLUMNS[table]))
    if table in LIST_COLUMNS:
        df = df.withColumn("element_count", array_size(LIST_COLUMNS[table]))
    return df


def register_close(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the write log, then apply board appointments, prices and filings, as one version.

    The last three feeds are validated against the state after the replay, regardless of their
    timestamps. A company ends up in ``board_companies`` if and only if it has a director. Each
    feed's rejected rows are written, with the reason, to a ``rejected_...`` table. Returns a
    summary of every row written.
    """
    register = open_register(spark, source)
    version = publish_register(
        register,
        output_dir,
        "register_close",
        INCOMING_TABLES,
        lambda: _build_closing_outputs(register),
    )
    closed_register = Register(spark, version.locations)
    return union_all(
        _listing(closed_register, table) for table in STORED_TABLES
    ).selectExpr(
        "target_table AS table_name",
        "row_id AS row_key",
        "entity_name",
        "num_shares",
        "share_price",
        "element_count",
        "long_shares",
    )
