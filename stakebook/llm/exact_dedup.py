"""Sort-based exact deduplication. Equality is always decided on the full text, never on a hash.

Normalised texts are range partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one. The range key uses only a
prefix and the length, which keeps the sample small regardless of text size.

A heavily duplicated text would skew one partition, so skewed sort keys are salted by document and
by input partition ID; the latter spreads out even identical copies of a single row. The first copy
from each salt bucket (``part``) then goes through a second, small sort that merges the buckets.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lag,
    least,
    left,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from stakebook.llm.tables import or_empty, select_texts, tie_breaker
from stakebook.operators.groups import lookup_join, get_shuffle_partitions
from stakebook.sources.scratch import (
    stage,
    stage_counted,
    stage_with_metrics,
    stage_result,
)

KeepStrategy = Literal["smallest", "largest"]

_PREFIX_LENGTH = 48
_ROW_OVERHEAD_BYTES = 64
_PARTS_PER_TASK = 4
_MIN_ROWS_PER_PART = 64
_SORT_KEY = ["lead", "bytes", "part"]
_KEEP_ORDERING = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII A-Z only, and replace null with an empty string."""
    return translate(or_empty(text), string.ascii_uppercase, string.ascii_lowercase)


def _find_skewed_keys(keyed: DataFrame) -> DataFrame:
    """Return ``key, parts`` for sort keys holding over a quarter of the average bytes per task.

    The number of skewed keys is therefore less than four times the number of tasks.
    """
    key_sizes = keyed.groupBy("key").agg(
        count("*").alias("rows"),
        F.sum(col("bytes") + _ROW_OVERHEAD_BYTES).alias("load"),
    )
    key_sizes, metrics = stage_with_metrics(key_sizes, total=F.sum("load"))
    skew_threshold = (metrics["total"] or 1) / (
        get_shuffle_partitions(keyed) * _PARTS_PER_TASK
    )
    num_parts = ceil(
        least(col("load") / skew_threshold, col("rows") / _MIN_ROWS_PER_PART)
    )
    return key_sizes.select("key", num_parts.alias("parts")).filter("parts > 1")


def _range_partition(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Return the range-partitioned documents, as ``row`` structs, and whether any key was salted.

    Unsalted keys have a null ``part``.
    """
    keyed = docs.select(
        struct("*").alias("row"),
        normalize_text(left("text", lit(_PREFIX_LENGTH))).alias("lead"),
        octet_length(or_empty("text")).cast("long").alias("bytes"),
    ).withColumn("key", xxhash64("lead", "bytes"))
    skewed_keys, num_skewed = stage_counted(
        stage_result(docs.sparkSession, lambda: _find_skewed_keys(keyed))
    )
    # Unlike a row number, this salt is stable if a retried task reads its rows in a different order.
    salt = xxhash64("row.doc_id", "row.text") % col("parts") + spark_partition_id()
    partitioned = (
        keyed.join(broadcast(skewed_keys), "key", "left")
        .withColumn("part", pmod(salt, col("parts")))
        .select("row", *_SORT_KEY)
        .repartitionByRange(*_SORT_KEY)
    )
    return partitioned.withColumn("content", normalize_text("row.text")), num_skewed > 0


def _mark_duplicate_runs(df: DataFrame, *order: Column) -> DataFrame:
    """Sort by ``content``, number each ``run`` of equal values, and flag its ``first`` row."""
    sort_window = Window.partitionBy(*_SORT_KEY).orderBy("content", *order)
    running_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = df.withColumn(
        "first", ~lag("content").over(sort_window).eqNullSafe(col("content"))
    )
    return marked.withColumn("run", count_if("first").over(running_window))


def _unsalt_sort_keys(first_rows: DataFrame) -> DataFrame:
    """Select the salted rows and replace the salt with a content hash to colocate equal texts."""
    return first_rows.filter("part IS NOT NULL").withColumn("part", xxhash64("content"))


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    Texts are compared after normalisation, so null and empty texts form one group. The row with the
    smallest or largest ID is kept; a null ID is chosen only if the group has no other. Exactly one
    row per group is marked ``kept``, even if its ID is duplicated. The digest covers the full
    normalised text. Extra columns are ignored, and empty input produces empty output.
    """
    keep_order = _KEEP_ORDERING[keep]("doc_id")
    run_window = Window.partitionBy(*_SORT_KEY, "run")

    def add_group_stats(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "keep_id": F.max(when(col("first"), col("doc_id"))).over(run_window),
                "group_size": F.sum("group_size").over(run_window),
            }
        )

    partitioned, has_skew = _range_partition(select_texts(docs))
    runs = _mark_duplicate_runs(
        partitioned.select("row.doc_id", "content", *_SORT_KEY), keep_order
    ).selectExpr(
        "* EXCEPT (content)",
        "sha2(content, 256) AS text_sha256",
        "if(first AND part IS NOT NULL, content, NULL) AS content",
        "if(part IS NOT NULL, struct(lead, bytes, part, run), NULL) AS split_run",
        "1L AS group_size",
    )
    result = add_group_stats(runs)
    if has_skew:
        partial = stage(result)
        merged = add_group_stats(
            _mark_duplicate_runs(
                _unsalt_sort_keys(partial.filter("first")), keep_order, col("split_run")
            )
        )
        merged = merged.selectExpr(
            "split_run", "keep_id", "group_size", "first AS leads"
        )
        salted = partial.filter("part IS NOT NULL").drop(
            "keep_id", "group_size", "content"
        )
        salted = lookup_join(salted, merged, "split_run").withColumn(
            "first", expr("first AND leads")
        )
        result = partial.filter("part IS NULL").unionByName(
            salted, allowMissingColumns=True
        )
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "first AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate ``docs`` to the rows that ``find_exact_duplicates`` keeps, with all columns."""
    order = _KEEP_ORDERING[keep]("row.doc_id"), col("row.text"), tie_breaker(docs)
    partitioned, has_skew = _range_partition(docs)
    first_rows = _mark_duplicate_runs(partitioned, *order).filter("first")
    if has_skew:
        merged = _mark_duplicate_runs(_unsalt_sort_keys(first_rows), *order).filter(
            "first"
        )
        first_rows = first_rows.filter("part IS NULL").unionByName(merged)
    return first_rows.select("row.*")
