r"""Read and write a relational database's bulk-load format: headerless CSV with array literals.

Null is an empty field, and an empty string is ``""``. An array looks like ``{a,NULL,"b \"c\""}``: an
element is quoted if it is empty, spells NULL, or contains a brace, comma, quote, backslash or space.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    every,
    explode,
    expr,
    format_string,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from stakebook.operators.groups import broadcast_if_small, union_all
from stakebook.sources.schemas import COLUMNS
from stakebook.sources.scratch import stage, stage_counted

PARSE_ERROR_MESSAGE = "unreadable bulk-load text"

_UNQUOTED_PATTERN = r'[^{},"\\\s]++'
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NULL_PATTERN = r"\A(?i:null)\z"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'

_SPLIT_KEY_COLUMNS = ["file", "split"]


def _format_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike(r"\A[\w.+-]++\z"), text).otherwise(quoted), lit(""))


def format_array_literal(elements: Column) -> Column:
    def format_element(element: Column) -> Column:
        can_omit_quotes = element.rlike(rf"\A{_UNQUOTED_PATTERN}\z") & ~element.rlike(
            _NULL_PATTERN
        )
        escaped = regexp_replace(element, r'["\\]', r"\\$0")
        return when(can_omit_quotes, element).otherwise(
            concat(lit('"'), escaped, lit('"'))
        )

    joined = array_join(
        transform(elements, format_element), ",", null_replacement="NULL"
    )
    return concat(lit("{"), joined, lit("}"))


def parse_array_literal(literal: Column) -> Column:
    """Parse an array literal, returning null if it is malformed."""

    def parse_element(element: Column) -> Column:
        inner = substr(element, lit(2), length(element) - 2)
        unescaped = regexp_replace(inner, r"(?s)\\(.)", "$1")
        return when(element.startswith('"'), unescaped).when(
            ~element.rlike(_NULL_PATTERN), element
        )

    def parse_if_well_formed(elements: Column) -> Column:
        rebuilt = concat(lit("{"), array_join(elements, ","), lit("}"))
        return when(rebuilt == literal, transform(elements, parse_element))

    tokens = regexp_extract_all(
        literal, lit(f"(?s){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN}"), 0
    )
    return transform(array(tokens), parse_if_well_formed)[0]


def write_text(df: DataFrame, table: str, path: str) -> None:
    """Write the rows of a stored table as text files in a new directory."""
    fields = (
        (
            format_array_literal(col(name))
            if "array" in data_type
            else col(name).cast("string")
        )
        for name, data_type in COLUMNS[table].items()
    )
    df.select(concat_ws(",", *map(_format_csv_field, fields))).write.text(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file`` and ``split``. ``flips`` is 1 if the quote count is odd."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )


def _find_multiline_splits(lines: DataFrame) -> DataFrame:
    """Find splits with multiline records; ``before`` sums ``flips`` over the file's earlier splits.

    Fails the job if a file is not valid UTF-8 or ends inside a quoted field.
    """
    splits = lines.groupBy(_SPLIT_KEY_COLUMNS).agg(
        F.sum("flips").alias("flips"), every(is_valid_utf8("value")).alias("valid")
    )
    file_window = Window.partitionBy("file")
    is_well_formed = col("valid") & (F.sum("flips").over(file_window) % 2 == 0)
    error_message = format_string(
        f"{PARSE_ERROR_MESSAGE}: %s is not UTF-8, or ends inside quotes", "file"
    )
    preceding_flips = F.sum("flips").over(file_window.orderBy("split")) - col("flips")
    validated_splits = splits.withColumn(
        "before",
        when(is_well_formed, preceding_flips).otherwise(raise_error(error_message)),
    )
    return validated_splits.filter("before % 2 + flips > 0").drop("flips", "valid")


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record in a directory's files into a ``value`` column, split by split.

    A line ends a record if the file's running quote count is even. One pass counts quotes per
    split. Only splits with a line break inside quotes are then shuffled to reassemble records.
    """
    lines = _read_lines(spark, path)
    multiline_splits, split_count = stage_counted(_find_multiline_splits(lines))
    if not split_count:
        return lines.select("value")
    multiline_splits = broadcast_if_small(multiline_splits, split_count)
    running_flips = F.sum("flips").over(
        Window.partitionBy(_SPLIT_KEY_COLUMNS).orderBy("line")
    )
    fragments = stage(
        lines.withColumn("line", monotonically_increasing_id())
        .join(multiline_splits, _SPLIT_KEY_COLUMNS)
        .withColumn("before", col("before") + running_flips - col("flips"))
    )
    is_complete = expr("before % 2 + flips = 0")
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    fragments_by_record = fragments.filter(~is_complete).groupBy(
        "file", expr("before div 2")
    )
    multiline_records = fragments_by_record.agg(
        array_join(sorted_lines, "\n").alias("value")
    )
    single_line_records = lines.join(multiline_splits, _SPLIT_KEY_COLUMNS, "left_anti")
    return union_all(
        df.select("value")
        for df in (
            single_line_records,
            fragments.filter(is_complete),
            multiline_records,
        )
    )


def read_fields(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table's text files into string columns without CSV quoting. Empty lines are skipped."""
    column_names = list(COLUMNS[table])
    record_pattern = rf"\A{','.join([_CSV_FIELD_PATTERN] * len(column_names))}\z"
    error_template = f"{PARSE_ERROR_MESSAGE}: {table} has {len(column_names)} fields, unlike the record %.60s"
    fields = array(
        *(
            regexp_extract("value", record_pattern, 1 + i)
            for i in range(len(column_names))
        )
    )
    fields = when(col("value").rlike(record_pattern), fields)
    fields = coalesce(fields, raise_error(format_string(error_template, "value")))

    def unquote(field: Column) -> Column:
        inner = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).when(field != "", field)

    # Wrapping in explode stops Spark from re-parsing the record for each output column.
    parsed_fields = explode(array(transform(fields, unquote))).alias("fields")
    records = _read_records(spark, path).filter("value != ''").select(parsed_fields)
    return records.select(
        *(col("fields")[i].alias(name) for i, name in enumerate(column_names))
    )


def cast_field(table: str, column_name: str) -> Column:
    """Cast a field to its declared type. An invalid value fails the job and reports its row key."""
    data_type = COLUMNS[table][column_name]
    field = col(column_name)
    value = (
        parse_array_literal(field)
        if "array" in data_type
        else field.try_cast(data_type)
    )
    error_prefix = lit(
        f"{PARSE_ERROR_MESSAGE}: {table}.{column_name} is no {data_type} in row"
    )
    cast_error = raise_error(concat_ws(" ", error_prefix, next(iter(COLUMNS[table]))))
    return when(field.isNotNull(), coalesce(value, cast_error)).alias(column_name)
