"""Flatten JSON with an unknown schema into typed leaf values using Spark's variant type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stakebook.operators.groups import union_all
from stakebook.session import session_setting
from stakebook.sources.scratch import checkpoint_counted

_LEVELS_PER_JOB = 6

# Maps each non-numeric variant type to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT<>": "object",
    "ARRAY<VOID>": "array",
}


def _expand_json_nodes(nodes: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode each object or array into its children, keeping childless nodes as leaves."""
    children = nodes.sparkSession.tvf.variant_explode_outer(col("_node").outer())
    path_segment = "coalesce(replace(replace(member.key, '~', '~0'), '/', '~1'), string(member.pos))"
    return nodes.lateralJoin(children.alias("member")).selectExpr(
        *passthrough_cols,
        f"concat_ws('/', field_path, {path_segment}) AS field_path",
        "if(member.pos IS NULL, _node, member.value) AS _node",
        "member.pos IS NULL AS _leaf",
    )


def flatten_json(df: DataFrame, json_col: str) -> DataFrame:
    """Flatten a column of valid JSON to one row per scalar, empty object or empty array.

    ``json_col`` is replaced by ``field_path`` (an RFC 6901 JSON Pointer), the JSON ``value_type``,
    ``text_value`` (for strings and booleans) and ``number_value`` (for numbers). Any nesting depth
    is supported. If an object has duplicate keys, the last value is used. No shuffle is needed,
    and each document is parsed once.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    leaves, pending = [], True
    with session_setting(
        df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        nodes = df.selectExpr(
            *passthrough_cols, "'' AS field_path", f"parse_json({json_col}) AS _node"
        )
        while pending:
            for _ in range(_LEVELS_PER_JOB):
                nodes = _expand_json_nodes(nodes, passthrough_cols)
            nodes, pending = checkpoint_counted(nodes, where="NOT _leaf")
            leaves.append(nodes.filter("_leaf"))
            nodes = nodes.filter("NOT _leaf")
    cases = " ".join(
        f"WHEN '{variant_type}' THEN '{name}'"
        for variant_type, name in _JSON_TYPES.items()
    )
    value_type = expr(f"CASE schema_of_variant(_node) {cases} ELSE 'number' END")
    return (
        union_all(leaves)
        .withColumn("value_type", value_type)
        .selectExpr(
            *passthrough_cols,
            "field_path",
            "value_type",
            "if(value_type IN ('string', 'boolean'), string(_node), NULL) AS text_value",
            "if(value_type = 'number', double(_node), NULL) AS number_value",
        )
    )
