"""Export the register as numbered vertices and typed edges for loading into graph tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_sum

from stakebook.operators.groups import lookup_join, union_all
from stakebook.operators.ordered import Sliced
from stakebook.plans.entities.hierarchy import get_entity_names
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import ENTITY_TABLES
from stakebook.sources.scratch import stage
from stakebook.sources.versions import publish

VERTICES_SCHEMA = "vertex_no bigint, vertex_id string, name string, kind string"
EDGES_SCHEMA = "edge_type string, source_no bigint, target_no bigint, shares bigint"


def _build_vertices(register: Register) -> DataFrame:
    entities = (
        get_entity_names(register)
        .groupBy(col("entity_id").alias("vertex_id"))
        .agg(
            expr("max_by(entity_name, entity_kind) AS name"),
            expr(
                "if(min(entity_kind) = max(entity_kind), min(entity_kind), 'both') AS kind"
            ),
        )
    )
    numbered = Sliced.cut(entities, [], ["vertex_id"]).running_sum(place=lit(1))
    return numbered.selectExpr("place - 1 AS vertex_no", "vertex_id", "name", "kind")


def _build_edges(register: Register, vertices: DataFrame) -> DataFrame:
    edge_type = expr("if(shares > 0, 'holds', 'shorts') AS edge_type")
    positions = register.lots.filter("shares != 0").groupBy(
        edge_type, "owner_id", "company_id"
    )
    director_edges = register.directorships.selectExpr(
        "'directs' AS edge_type", "person_id AS owner_id", "company_id"
    )
    edges = union_all(
        [positions.agg(try_sum(F.abs("shares")).alias("shares")), director_edges]
    )
    sources = vertices.selectExpr(
        "vertex_id AS owner_id", "vertex_no AS source_no", "kind"
    )
    targets = vertices.filter("kind != 'person'")
    targets = targets.selectExpr("vertex_id AS company_id", "vertex_no AS target_no")
    edges = lookup_join(edges, sources, "owner_id").filter(
        "edge_type != 'directs' OR kind != 'company'"
    )
    return lookup_join(edges, targets, "company_id").select(
        "edge_type", "source_no", "target_no", "shares"
    )


def ownership_graph_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ``vertices`` and ``edges`` together, and return the edges with their endpoint ids.

    Persons and companies are numbered from 0 in id order; a vertex of kind ``both`` uses the
    person's name. ``holds`` and ``shorts`` edges carry the total of an owner's long and short lots
    in a company respectively, or null on 64-bit overflow. ``directs`` edges link a person to each
    company whose board they sit on. Lots and seats that reference an unknown id are dropped.
    """
    register = open_register(spark, source)

    def build_outputs() -> dict[str, DataFrame]:
        vertices = stage(_build_vertices(register))
        return {"vertices": vertices, "edges": _build_edges(register, vertices)}

    change_id = register.change_id(
        "ownership_graph_export", [*ENTITY_TABLES, "portfolios"]
    )
    version = publish(spark, output_dir, change_id, build_outputs)
    vertex_ids = version.read("vertices", VERTICES_SCHEMA).select(
        "vertex_no", "vertex_id"
    )
    edges = version.read("edges", EDGES_SCHEMA)
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, vertex_ids.toDF(f"{endpoint}_no", f"{endpoint}_id"), f"{endpoint}_no"
        )
    return edges.select(
        "edge_type", "source_no", "target_no", "source_id", "target_id", "shares"
    )
