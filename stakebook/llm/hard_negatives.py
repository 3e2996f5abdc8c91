"""Hard negative mining: build (anchor, positive, negative) triplets for contrastive training.

A hard negative has a different label from the anchor and scores within a band below the positive.
Candidates above the band are too likely to be mislabelled, and those below it provide little
training signal. Vectors are quantised to integers, so scores and ties are deterministic across
machines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, struct

from stakebook.llm.inner_products import VectorIndex
from stakebook.sources.scratch import stage_with_metrics, stage_result

TILE_VALUES = 1 << 19

_LOWEST, _HIGHEST = -(2**63) + 1, 2**63 - 1
# The inner product of two vectors with at most this L2 norm cannot overflow 64 bits.
_MAX_VECTOR_NORM = 3e9


def _percent_of(score: str, percent: int, round_up: bool) -> Column:
    return expr(
        f"(CAST({score} AS decimal(19, 0)) * {percent} + {99 * round_up}) div 100"
    )


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines hard negatives by inner product, quantising each component x to ``floor(scale * x)``.

    For each anchor, selects the top ``positives`` other rows with the same label. For each positive,
    selects the top ``negatives`` rows with a different label that score between ``least_percent``
    and ``most_percent`` of the positive's score. Returns fewer if there are not enough candidates,
    and none for a positive that scores below 0.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        is_valid_band = 0 <= self.least_percent < self.most_percent
        if min(self.positives, self.negatives) < 1 or not is_valid_band:
            raise ValueError(
                "ask for at least one positive and negative, in a band of some width"
            )

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

        ``embeddings`` has integer ``vec_id`` and ``label`` columns and an ``embedding`` column. Rows
        where ``is_anchor`` is true are matched against all rows by exact search, with ties broken
        by the smaller ID. Rows with a null ID, label or vector, or with a null or non-finite
        component, are excluded. Rows that share an ID are deduplicated, keeping the smallest label
        and vector. Shorter vectors are zero-padded, extra columns are ignored, and empty input
        produces no triplets. Raises ``ValueError`` if a vector's norm is large enough for scores to
        overflow 64 bits.
        """
        return stage_result(
            embeddings.sparkSession, lambda: self._triples(embeddings, is_anchor)
        )

    def _quantised(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        is_finite_sql = (
            "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
        )
        # Any vector clamped here far exceeds the maximum norm and is rejected by the norm check.
        scaled_sql = f"least(greatest({self.scale}D * double(x), -1e18D), 1e18D)"
        vector = expr(f"transform(embedding, x -> floor({scaled_sql})) AS vector")
        row = struct(
            col("label").cast("long").alias("label"), vector, is_anchor.alias("anchor")
        )
        squared_norm_sql = (
            "aggregate(row.vector, 0D, (total, x) -> total + double(x) * x)"
        )
        return (
            embeddings.filter(
                f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite_sql}"
            )
            .groupBy(col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(row).alias("row"))
            .selectExpr("vec_id", "row.*", f"sqrt({squared_norm_sql}) AS length")
        )

    def _triples(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        vectors, metrics = stage_with_metrics(
            self._quantised(embeddings, is_anchor),
            count=count("*"),
            dimensions=F.max(size("vector")),
            longest=F.max("length"),
        )
        if (metrics["longest"] or 0) > _MAX_VECTOR_NORM:
            raise ValueError(
                "scores could exceed 64 bits; shorten the vectors or lower the scale"
            )
        dimensions = metrics["dimensions"] or 1
        tile_rows = max(1, TILE_VALUES // max(dimensions, 64))
        index = VectorIndex.build(
            vectors.drop("anchor"), metrics["count"], dimensions, tile_rows
        )

        full_score_range = {"least": lit(_LOWEST), "most": lit(_HIGHEST)}
        positive_pairs = (
            index.search(
                vectors.filter("anchor").withColumns(full_score_range),
                self.positives,
                True,
            )
            .withColumnsRenamed({"found_id": "positive_id", "score": "positive_score"})
            .withColumn(
                "least", _percent_of("positive_score", self.least_percent, True)
            )
            .withColumn("most", _percent_of("positive_score", self.most_percent, False))
            .filter("positive_score >= 0 AND least <= most")
            .drop("rank")
        )
        return index.search(
            positive_pairs, self.negatives, same_label=False
        ).selectExpr(
            "vec_id AS anchor_id",
            "positive_id",
            "rank",
            "found_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
