"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each of its documents is emitted
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from stakebook.llm.tables import or_empty
from stakebook.operators.groups import broadcast_if_small, lookup_join
from stakebook.operators.ordered import Sliced
from stakebook.sources.scratch import stage, stage_with_metrics

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace; a null text counts as 0."""
    return regexp_count(or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default_weight`` for unlisted and null sources."""
    weight_map = create_map(
        *(lit(v) for name, w in weights.items() for v in (name, float(w)))
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("last", isnull("source"))
        ordered = Sliced.cut(flagged, [], ["last", "source"])
        index = ((col("place") - 1) % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), index).alias("weight")
        return ordered.running_sum(place=lit(1)).select(*sources.columns, weight)

    return assign_weights


@dataclass(frozen=True)
class SourceMix:
    """Allocates ``budget`` times the corpus size to sources in proportion to their ``weights``.

    No source is repeated more than ``max_repeats`` times; any shortfall is redistributed to the
    others by weight. A source with size 0 or without a positive weight is excluded. Rows with a
    null source are treated as one source. A null or empty text has size 0 and is sampled like any
    other, long texts are never truncated, and empty input produces an empty mix.

    Each document gets one Bernoulli trial whose probability is the fractional part of its rate, so
    a source meets its target in expectation, and more closely the more documents it has. Sampling
    depends only on the ``seed``, id and text, so reruns and duplicate rows get the same result.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    size: Callable[[], Column] = word_count

    def copies(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, rate, copies`` for every row."""
        doc_sizes = self._sized(docs)
        return self._with_copies(doc_sizes, self._plan(doc_sizes)).select(
            "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, with all its columns, once per sampled copy."""
        rows = docs.select(struct("*").alias("row"), *_source_key_and_sample_hash())
        with_copies = self._with_copies(rows, self._plan(self._sized(docs)))
        return with_copies.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )

    def _sized(self, docs: DataFrame) -> DataFrame:
        size = coalesce(self.size().cast("long"), lit(0)).alias("size")
        return stage(docs.select("doc_id", size, *_source_key_and_sample_hash()))

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Return the sampling plan: ``origin, source_size, target, rate`` for each source."""
        source_sizes = doc_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        sources = self.weights(source_sizes).selectExpr(
            "struct(source) AS origin",
            "source_size",
            "greatest(nanvl(double(weight), 0D), 0D) AS weight",
            f"double(source_size) * {self.max_repeats} AS most",
        )
        sources, metrics = stage_with_metrics(
            sources, count=count("*"), size=F.sum("source_size")
        )
        level = _compute_water_fill_level(sources, self.budget * (metrics["size"] or 0))
        rates = (
            sources.withColumn("target", least("most", col("weight") * level))
            .withColumn("rate", expr("coalesce(try_divide(target, source_size), 0D)"))
            .drop("weight", "most")
        )
        return broadcast_if_small(rates, metrics["count"])

    def _with_copies(self, rows: DataFrame, plan: DataFrame) -> DataFrame:
        return lookup_join(rows, plan, "origin").withColumn(
            "copies", _sample_copy_count(self.seed)
        )


def _source_key_and_sample_hash() -> tuple[Column, Column]:
    """Return the source join key, wrapped in a struct so nulls match, and the sampling hash."""
    sample_hash = xxhash64(col("doc_id").cast("long"), or_empty("text"))
    return expr("struct(string(source) AS source) AS origin"), sample_hash.alias("lot")


def _sample_copy_count(seed: int) -> Column:
    uniform = shiftrightunsigned(xxhash64(lit(seed).cast("long"), "lot"), 11) / float(
        1 << 53
    )
    base_copies = floor("rate")
    return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast("int")


def _compute_water_fill_level(sources: DataFrame, total: float) -> float:
    """Return the size per unit of weight at which targets, capped at ``most``, sum to ``total``.

    Each iteration redistributes the remaining budget among the uncapped sources, until no more
    sources reach their cap.
    """
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = col("most") <= col("weight") * level
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return level
        level = max(level, (total - (capped_size or 0)) / uncapped_weight)
        prev_capped_count = capped_count
