"""The three-level entity hierarchy: every board company is a company, and every company an owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, sort_array

from stakebook.operators.groups import flag_members, union_all, with_group_aggregates
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import (
    COLUMNS,
    COMPANY_TABLES,
    ENTITY_KINDS,
    ENTITY_TABLES,
    get_schema_ddl,
)
from stakebook.sources.scratch import stage
from stakebook.sources.versions import Output, publish

# The tables included in each level, with the level's own table first.
HIERARCHY_LEVELS = {
    "owner": ENTITY_TABLES,
    "company": COMPANY_TABLES,
    "board": ("board_companies",),
}


def to_entity_rows(table: str, df: DataFrame) -> DataFrame:
    """Rename an entity table's columns to match ``entities`` and add ``entity_kind``."""
    renamed = df.toDF(*list(COLUMNS["entities"])[: len(df.columns)])
    return renamed.selectExpr(f"'{ENTITY_KINDS[table]}' AS entity_kind", "*")


def scan_level(register: Register, level: str, only: bool = False) -> DataFrame:
    """Read a level and, unless ``only`` is set, its sublevels, using that level's columns."""
    tables = HIERARCHY_LEVELS[level][:1] if only else HIERARCHY_LEVELS[level]
    dfs = [to_entity_rows(table, register.table(table)) for table in tables]
    return union_all(df.select(dfs[0].columns) for df in dfs)


def boardless_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies stored without a board: the company level excluding its sublevels."""
    return scan_level(open_register(spark, source), "company", only=True)


def scan_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of every level, with ``own_row`` marking those from the level's own table."""
    register = open_register(spark, source)

    def explode_by_level(table: str) -> DataFrame:
        levels_sql = ", ".join(
            f"('{level}', {table == tables[0]})"
            for level, tables in HIERARCHY_LEVELS.items()
            if table in tables
        )
        entities = to_entity_rows(table, register.table(table))
        return entities.selectExpr(
            "*", f"inline(array({levels_sql})) AS (scan_level, own_row)"
        )

    return union_all(map(explode_by_level, ENTITY_TABLES)).selectExpr(
        "scan_level",
        "entity_kind",
        "entity_id",
        "entity_name",
        "if(scan_level = 'owner', NULL, num_shares) AS num_shares",
        "if(scan_level = 'board', array_size(person_ids), NULL) AS seat_count",
        "own_row",
    )


def apply_board_appointments(register: Register) -> tuple[DataFrame, DataFrame]:
    """Return companies with updated ``person_ids`` (null if none), and the rejected appointments."""
    appointments = register.table("board_appointments").distinct()
    flagged = flag_members(
        appointments, register.companies.select("company_id"), "known_company"
    )
    validated = stage(
        flag_members(flagged, register.person_ids(), "known_person").selectExpr(
            "company_id",
            "person_id",
            """CASE WHEN NOT known_company THEN 'unknown_company'
                    WHEN NOT known_person THEN 'unknown_person' END AS reason""",
        )
    )
    boards = (
        register.directorships.select("company_id", "person_id")
        .union(validated.filter("reason IS NULL").drop("reason"))
        .groupBy("company_id")
        .agg(sort_array(collect_set("person_id")).alias("person_ids"))
    )
    return register.companies.join(boards, "company_id", "left"), validated.filter(
        "reason IS NOT NULL"
    )


def _build_appointment_outputs(register: Register) -> dict[str, Output]:
    companies, rejected = apply_board_appointments(register)
    companies = companies.selectExpr(
        "if(person_ids IS NULL, 'company', 'board_company') AS entity_kind",
        "company_id AS entity_id",
        "company_name AS entity_name",
        "num_shares",
        "person_ids",
    )
    entities = union_all([companies, to_entity_rows("persons", register.persons)])
    return {
        "entities": entities.write.partitionBy("entity_kind"),
        "quarantine": rejected,
    }


def build_hierarchy(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the board appointments and publish a single ``entities`` table, partitioned by kind.

    A company is a ``board_company`` if and only if it has a director afterwards. Appointments that
    reference an unknown company or person go to ``quarantine``.
    """
    register = open_register(spark, source)
    change_id = register.change_id(
        "build_hierarchy", [*ENTITY_TABLES, "board_appointments"]
    )
    unchanged_locations = {
        t: path
        for t, path in register.stored_locations().items()
        if t not in ENTITY_TABLES
    }
    version = publish(
        spark,
        output_dir,
        change_id,
        lambda: _build_appointment_outputs(register),
        unchanged_locations,
    )
    return version.read("entities", get_schema_ddl("entities")).selectExpr(
        "entity_id",
        "entity_kind",
        "entity_name",
        "num_shares",
        "array_join(person_ids, ',') AS board",
    )


def get_entity_names(register: Register) -> DataFrame:
    """Return ``entity_kind, entity_id, entity_name``, one row per ``person`` and ``company``."""
    persons = to_entity_rows("persons", register.persons)
    return persons.union(
        register.companies.selectExpr("'company'", "company_id", "company_name")
    )


def namesake_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return entities of the same kind that share a name, which reports keyed by name conflate."""
    return with_group_aggregates(
        get_entity_names(open_register(spark, source)),
        ["entity_kind", "entity_name"],
        bearers=(F.sum, lit(1)),
        first_id=(F.min, "entity_id"),
    ).filter("bearers > 1")
