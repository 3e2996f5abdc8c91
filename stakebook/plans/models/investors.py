"""Investor segmentation by portfolio features, and similarity search over holdings."""

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, count, lit, size

from stakebook.errors import NotSettledError
from stakebook.functions.prices import is_valid_price, market_value
from stakebook.operators.groups import lookup_join
from stakebook.operators.similarity import find_similar_sets
from stakebook.sources.register import Source, open_register
from stakebook.sources.scratch import stage, stage_with_metrics

_FEATURES = {"size": "ln(net_worth)", "breadth": "ln(companies)", "focus": "top_weight"}

# A standard deviation this small is rounding noise, so the feature is treated as constant.
_VARIATION_EPSILON = 1e-12
# K-means tolerance per attempt, in standard deviations: training stops once no centroid moves more.
_SETTLED_MOVES = (0.02, 0.002, 0.0002, 0.0)
# Convergence requires at least this fraction of persons to be nearest their own segment's centroid.
_SETTLED_SHARE = 0.97


def _has_converged(assignments: DataFrame, segments: int) -> bool:
    """Return whether nearly all assignments are stable and no segment is empty.

    Empty segments are allowed if every point already coincides with a centroid.
    """
    feature_means = (avg(col("point")[axis]) for axis in range(len(_FEATURES)))
    centroids = dict(
        assignments.groupBy("segment").agg(array(*feature_means)).collect()
    )

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )

    distances_sql = ", ".join(
        f"({squared_distance_sql(centroids[segment])} AS gap, {segment} AS segment)"
        for segment in centroids
    )
    stable_fraction, max_squared_distance = (
        assignments.selectExpr(
            "segment", f"array_min(array({distances_sql})) AS nearest"
        )
        .selectExpr("avg(int(segment = nearest.segment))", "max(nearest.gap)")
        .first()
    )
    return stable_fraction >= _SETTLED_SHARE and (
        len(centroids) == segments or max_squared_distance < _VARIATION_EPSILON
    )


def investor_segments(
    spark: SparkSession, source: Source, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster persons with k-means on portfolio size, breadth and concentration.

    If the clustering does not converge, it is retried with a new seed, a tighter tolerance and
    more iterations. Raises ``NotSettledError`` if no attempt converges.
    """
    register = open_register(spark, source)
    investors, metrics = stage_with_metrics(
        lookup_join(
            register.long_lots, register.prices.filter(is_valid_price()), "company_id"
        )
        .groupBy("owner_id", "company_id")
        .agg(F.sum(market_value()).alias("position"))
        .groupBy(col("owner_id").alias("person_id"))
        .agg(
            F.sum("position").alias("net_worth"),
            count("*").alias("companies"),
            F.expr("max(position) / sum(position) AS top_weight"),
        )
        .join(register.person_ids(), "person_id"),
        investors=count("*"),
        **{f"mean_{name}": F.expr(f"avg({expr})") for name, expr in _FEATURES.items()},
        **{
            f"spread_{name}": F.expr(f"stddev_pop({expr})")
            for name, expr in _FEATURES.items()
        },
    )
    if metrics["investors"] < 2:
        return investors.withColumn("segment", lit(0))

    standardized = [
        (
            (F.expr(expr) - metrics[f"mean_{name}"]) / stddev
            if (stddev := metrics[f"spread_{name}"]) > _VARIATION_EPSILON
            else lit(0.0)
        )
        for name, expr in _FEATURES.items()
    ]
    points = investors.withColumn("point", array(*standardized))
    points = points.withColumn("features", array_to_vector("point"))
    for attempt, tolerance in enumerate(_SETTLED_MOVES):
        kmeans = KMeans(
            k=segments, seed=seed + attempt, tol=tolerance, maxIter=100 << attempt
        )
        assignments = kmeans.setPredictionCol("segment").fit(points).transform(points)
        if _has_converged(assignments, segments):
            return assignments.drop("point", "features")
    raise NotSettledError(f"k-means found no stable {segments} segments")


def similar_portfolios(
    spark: SparkSession, source: Source, similarity: float = 0.8, min_companies: int = 5
) -> DataFrame:
    """Return owner pairs whose long-held companies have a Jaccard index >= ``similarity``.

    Small portfolios overlap by chance, so only those with at least ``min_companies`` are compared.
    """
    company_sets = stage(
        open_register(spark, source)
        .long_lots.groupBy(col("owner_id").alias("id"))
        .agg(collect_set("company_id").alias("items"))
        .filter(size("items") >= min_companies)
    )
    pairs = find_similar_sets(
        company_sets, Fraction(similarity).limit_denominator(10_000)
    )
    return pairs.toDF("owner1_id", "owner2_id", "common_companies", "similarity")
