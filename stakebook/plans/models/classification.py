"""Predict a company's industry from its directors and shareholders.

Each *backer* of a company (a director or long holder) votes for the highest-weighted industry
among their other companies. Weights are aggregated once per backer, and the company's own
contribution is then subtracted. This leave-one-out approach prevents label leakage and avoids a
pairwise join of companies.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
)

from stakebook.operators.groups import lookup_join
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import COMPANY_TABLES
from stakebook.sources.scratch import stage, stage_with_metrics
from stakebook.sources.versions import publish

logger = logging.getLogger(__name__)

PREDICTIONS_SCHEMA = (
    "company_id string, labelled boolean, predicted_industry string, confidence double"
)
EVALUATION_SCHEMA = "labelled bigint, predicted_rightly bigint, accuracy double"

# Weights are fixed-point integers at this scale, so subtracting one from a sum is exact.
_WEIGHT_SCALE = 1_000_000


def _build_backer_features(register: Register) -> tuple[DataFrame, DataFrame, int]:
    """Return the backer-company edges, company features and maximum label count per company.

    Edges are ``backer, company_id`` pairs, and the features are ``labels`` and ``weight``.
    Widely held companies are down-weighted because they say little about their holders' industry.
    """
    backer_edges = stage(
        register.long_lots.selectExpr("owner_id AS backer", "company_id")
        .union(register.directorships.select("person_id", "company_id"))
        .distinct()
    )
    companies, metrics = stage_with_metrics(
        register.companies.join(
            backer_edges.groupBy("company_id").count(), "company_id", "left"
        )
        .join(register.industry_lists, "company_id", "left")
        .selectExpr(
            "company_id",
            "coalesce(industries, array()) AS labels",
            f"ceil({_WEIGHT_SCALE} / sqrt(count)) AS weight",
        ),
        most_labels=F.max(size("labels")),
    )
    return backer_edges, companies, metrics["most_labels"] or 0


def _predict_industries(register: Register) -> DataFrame:
    backer_edges, companies, max_labels = _build_backer_features(register)
    backer_degrees = backer_edges.groupBy("backer").agg(count("*").alias("breadth"))
    backer_edges = backer_edges.join(companies, "company_id")
    # Leaving out one company lowers the totals of at most `max_labels` industries, so the best
    # remaining industry is always in the top `max_labels + 1`.
    rank_window = Window.partitionBy("backer").orderBy(desc("tally"), desc("industry"))
    top_industries = (
        backer_edges.select("backer", "weight", explode("labels").alias("industry"))
        .groupBy("backer", "industry")
        .agg(F.sum("weight").alias("tally"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {max_labels + 1}")
        .groupBy("backer")
        .agg(collect_list(struct("tally", "industry")).alias("leanings"))
        .join(backer_degrees, "backer")
    )
    vote_sql = """array_max(transform(leanings, leaning -> struct(
        leaning.tally - if(array_contains(labels, leaning.industry), weight, 0) AS tally,
        leaning.industry AS industry))) AS vote"""
    predictions = (
        lookup_join(backer_edges, top_industries, "backer")
        .selectExpr("company_id", "breadth", vote_sql)
        .groupBy("company_id", "vote.industry")
        .agg(expr("sum(ceil(vote.tally / breadth)) AS votes"))
        .filter("votes > 0")
        .groupBy("company_id")
        .agg(
            F.max(struct("votes", "industry")).alias("winner"),
            F.sum("votes").alias("votes"),
        )
    )
    return companies.join(predictions, "company_id", "left").selectExpr(
        "company_id",
        "size(labels) > 0 AS labelled",
        "winner.industry AS predicted_industry",
        "winner.votes / votes AS confidence",
        "array_contains(labels, winner.industry) AS confirmed",
    )


def industry_prediction(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each company's predicted industry, using its vote share as the confidence.

    The ``evaluation`` table reports how many labelled companies have a prediction that matches
    one of their labels.
    """
    register = open_register(spark, source)

    def build_outputs() -> dict[str, DataFrame]:
        predictions = stage(_predict_industries(register))
        evaluation = predictions.selectExpr(
            "count_if(labelled) AS labelled",
            "count_if(confirmed) AS predicted_rightly",
            "try_divide(count_if(confirmed), count_if(labelled)) AS accuracy",
        )
        return {"predictions": predictions.drop("confirmed"), "evaluation": evaluation}

    inputs = [*COMPANY_TABLES, "company_industries", "portfolios"]
    version = publish(
        spark,
        output_dir,
        register.change_id("industry_prediction", inputs),
        build_outputs,
    )
    logger.info(
        "industries predicted: %s",
        version.read("evaluation", EVALUATION_SCHEMA).first(),
    )
    return version.read("predictions", PREDICTIONS_SCHEMA)
