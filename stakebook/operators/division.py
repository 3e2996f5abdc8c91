"""Relational division with quantities: find the providers that meet all of a seeker's needs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from stakebook.operators.groups import lookup_join
from stakebook.operators.tiles import tiled_join
from stakebook.sources.scratch import stage

_PAIR_COLUMNS = ["provider", "seeker"]


def find_covering_pairs(
    seekers: DataFrame,
    needs: DataFrame,
    providers: DataFrame,
    offers: DataFrame,
    eligible: str,
) -> DataFrame:
    """Return the ``provider, seeker`` pairs in the same pool where the provider meets every need.

    ``seekers`` has ``seeker, pool`` and ``providers`` has ``provider, pool``; the SQL predicate
    ``eligible`` may reference their other columns. ``needs`` has ``seeker, item, needed`` and
    ``offers`` has ``provider, item, offered``, one row per party and item. A need is met by an
    offer of at least that amount. Seekers with no needs, which match trivially, are excluded.

    This avoids a cross join within each pool. A provider can only cover a seeker if it meets the
    seeker's scarcest need, so candidates come from a join on the pool and that one item.
    """
    offer_counts = offers.groupBy("item").agg(count("*").alias("supply"))
    scarcest_needs = (
        lookup_join(needs, offer_counts, "item", "left")
        .groupBy("seeker")
        .agg(
            expr("min(struct(supply, item, needed)) AS need"), count("*").alias("needs")
        )
        .select("seeker", "need.item", "need.needed", "needs")
    )
    seeker_needs = stage(lookup_join(seekers, scarcest_needs, "seeker"))
    candidates = stage(
        tiled_join(seeker_needs, providers.join(offers, "provider"), ["pool", "item"])
        .filter(f"offered >= needed AND ({eligible})")
        .select(*_PAIR_COLUMNS, "needs")
        .distinct()
    )
    verified = (
        tiled_join(candidates.filter("needs > 1"), needs, ["seeker"])
        .join(offers, ["provider", "item"])
        .filter("offered >= needed")
        .groupBy(*_PAIR_COLUMNS, "needs")
        .count()
        .filter("count = needs")
    )
    return (
        candidates.filter("needs = 1")
        .select(_PAIR_COLUMNS)
        .union(verified.select(_PAIR_COLUMNS))
    )
