"""Recommend the companies that each person is likely to buy next.

Persons are grouped into *communities* with similar holdings. Scores blend a company's popularity
within the community with its global popularity. A score depends only on community and company, so
the exact top-k comes from one ranked list per community, without scoring every company.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, count, expr, lit

from stakebook.operators.communities import detect_communities
from stakebook.operators.groups import lookup_join
from stakebook.operators.ordered import Sliced
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.schemas import ENTITY_TABLES
from stakebook.sources.scratch import stage, stage_counted
from stakebook.sources.versions import publish

logger = logging.getLogger(__name__)

PICKS_SCHEMA = "person_id string, pick_rank int, company_id string, score double"
EVALUATION_SCHEMA = "test_pairs bigint, hit_by_picks bigint, hit_by_most_held bigint"


def _build_interactions(register: Register) -> tuple[DataFrame, DataFrame, int]:
    """Return the ``member, item`` interactions, the item lookup table and the interaction count.

    An item id is the company's popularity rank by number of holders.
    """
    pairs, num_interactions = stage_counted(
        register.personal_lots.filter("shares > 0")
        .join(register.company_ids(), "company_id", "left_semi")
        .groupBy(col("owner_id").alias("member"))
        .agg(collect_set("company_id").alias("held"))
        .selectExpr(
            "member", "size(held) AS member_degree", "explode(held) AS company_id"
        )
    )
    holder_counts = pairs.groupBy("company_id").agg(count("*").alias("item_degree"))
    holder_counts = holder_counts.selectExpr("*", "-item_degree AS rarity")
    items = stage(
        Sliced.cut(holder_counts, [], ["rarity", "company_id"]).running_sum(item=lit(1))
    )
    return (
        stage(pairs.join(items, "company_id").drop("company_id", "rarity")),
        items,
        num_interactions,
    )


def _rank_community_candidates(
    interactions: DataFrame,
    communities: DataFrame,
    items: DataFrame,
    score_sql: str,
    picks: int,
) -> DataFrame:
    """Stage each community's candidate companies with their ``score`` and rank (``place``).

    Candidates are the community's own popular items plus enough globally popular ones to leave
    ``picks`` unheld items even for the member with the most holdings.
    """
    # A single holder within a community is mostly noise, so the first one is not counted.
    community_votes = interactions.groupBy("community", "item").agg(
        expr("count(*) - 1 AS votes")
    )
    popular_items = communities.groupBy("community").agg(
        F.max("degree").alias("most_held")
    )
    popular_items = popular_items.selectExpr(
        "community", f"explode(sequence(1L, most_held + {picks}))", "0"
    )
    candidates = community_votes.filter("votes > 0").union(popular_items)
    votes = candidates.groupBy("community", "item").agg(F.sum("votes").alias("votes"))
    scored = votes.join(items, "item").selectExpr(
        "community",
        "item",
        "company_id",
        f"{score_sql} AS score",
        "-score AS weakness",
    )
    ranked = Sliced.cut(scored, ["community"], ["weakness", "item"]).running_sum(
        place=lit(1)
    )
    return stage(ranked.drop("weakness"))


def _available_ranks_sql(held_rank_col: str, picks: int) -> str:
    """Return a SQL aggregate for the first ``picks`` ranks not present in ``held_rank_col``."""
    ranks_sql = f"sequence(1L, count({held_rank_col}) + {picks})"
    return (
        f"slice(array_except({ranks_sql}, collect_list({held_rank_col})), 1, {picks})"
    )


def _select_top_picks(
    interactions: DataFrame,
    items: DataFrame,
    num_interactions: int,
    picks: int,
    market_weight: float,
) -> DataFrame:
    communities = detect_communities(interactions, num_interactions)
    interactions = interactions.join(communities, "member")
    score_sql = f"votes / {market_weight}D + item_degree / {num_interactions}D"
    candidates = _rank_community_candidates(
        interactions, communities, items, score_sql, picks
    )
    return (
        interactions.join(candidates, ["community", "item"], "left")
        .groupBy("member", "community")
        .agg(expr(_available_ranks_sql("place", picks)).alias("free"))
        .selectExpr("member", "community", "posexplode(free) AS (earlier_picks, place)")
        .join(candidates, ["community", "place"])
        .selectExpr(
            "member AS person_id",
            "earlier_picks + 1 AS pick_rank",
            "company_id",
            "score",
        )
    )


def _evaluate_picks(
    register: Register,
    interactions: DataFrame,
    items: DataFrame,
    top_picks: DataFrame,
    picks: int,
) -> DataFrame:
    """Count hits on later purchases for the recommendations and for a popularity baseline."""
    purchases = register.table("lot_filings").filter("shares > 0")
    purchases = purchases.selectExpr("owner_id AS member", "company_id").distinct()
    test_pairs = purchases.join(items, "company_id").join(
        interactions, ["member", "item"], "left_anti"
    )
    baseline_cutoff = array_max(expr(_available_ranks_sql("item", picks)))
    cutoffs = interactions.groupBy("member").agg(baseline_cutoff.alias("last_offered"))
    return (
        lookup_join(test_pairs, cutoffs, "member")
        .join(
            top_picks.withColumnRenamed("person_id", "member"),
            ["member", "company_id"],
            "left",
        )
        .selectExpr(
            "count(*) AS test_pairs",
            "count(pick_rank) AS hit_by_picks",
            "count_if(item <= last_offered) AS hit_by_most_held",
        )
    )


def holding_recommendations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    picks: int = 10,
    market_weight: float = 30.0,
) -> DataFrame:
    """Publish the top ``picks`` companies that each investing person does not already hold.

    Global popularity has a total weight equal to ``market_weight`` holdings within a community.
    ``lot_filings`` is held out from training and only used to compute the ``evaluation`` table.
    """
    register = open_register(spark, source)

    def build_outputs() -> dict[str, DataFrame]:
        interactions, items, num_interactions = _build_interactions(register)
        top_picks = stage(
            _select_top_picks(
                interactions, items, num_interactions, picks, market_weight
            )
        )
        return {
            "picks": top_picks,
            "evaluation": _evaluate_picks(
                register, interactions, items, top_picks, picks
            ),
        }

    inputs = [*ENTITY_TABLES, "portfolios", "lot_filings"]
    change_id = register.change_id(f"{picks} picks at {market_weight}", inputs)
    version = publish(spark, output_dir, change_id, build_outputs)
    logger.info(
        "purchases foreseen: %s", version.read("evaluation", EVALUATION_SCHEMA).first()
    )
    return version.read("picks", PICKS_SCHEMA)
