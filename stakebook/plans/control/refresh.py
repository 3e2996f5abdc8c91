"""Incremental maintenance of the stored stakes as the register changes.

Stakes depend only on the long lots and the issued shares. Each version is keyed by a *fingerprint*
of those inputs: a sum of row hashes, so the hashes of new filings can simply be added to it. This
lets the next run find the previous result and continue from it.

Filings only add stakes, so ``control_refresh`` propagates just the delta. Any other change may
remove stakes, and in a cycle stale stakes would keep deriving each other. ``control_changes``
therefore deletes and recomputes all stakes of the owners that a change can affect.
"""

from contextlib import suppress
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, xxhash64

from stakebook.errors import NotSettledError
from stakebook.functions.fractions import as_percentage, percent_to_units, unit_sum
from stakebook.operators.fixpoint import Links
from stakebook.operators.groups import flag_members, lookup_join, union_all
from stakebook.operators.sieves import Sieve
from stakebook.plans.control.stakes import (
    CONTROL_PERCENT,
    MAX_HOPS,
    close_stakes,
    compute_direct_stakes,
    build_hop_step,
    join_issued_shares,
    stage_onward_lots,
)
from stakebook.plans.writes.changes import resolve_later_state
from stakebook.session import run_concurrently
from stakebook.sources.feeds import filter_valid_filings
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from stakebook.sources.versions import publish, get_or_build_version

# `depth` is an upper bound on a stake's hop count; `is_new` marks stakes not in the prior version.
STAKES_SCHEMA = (
    "owner_id string, company_id string, units bigint, depth int, is_new boolean"
)
_STAKE_COLUMNS = ["owner_id", "company_id", "units"]


class _StagedLots:
    """Lots staged with their issued shares, plus their fingerprint, direct stakes and links."""

    def __init__(self, register: Register, lots: DataFrame):
        issued_lots = join_issued_shares(register, lots)
        row_hash = xxhash64(*issued_lots.columns).cast("decimal(20, 0)")
        self.issued, metrics = stage_with_metrics(
            issued_lots, total=F.sum(row_hash).cast("string")
        )
        self.register = register
        self.fingerprint = int(metrics["total"] or 0)
        self.direct = compute_direct_stakes(self.issued)

    @cached_property
    def onward(self) -> Links:
        return stage_onward_lots(
            Sieve.of(self.register.company_ids()).matching(self.issued, "owner_id")
        )


def _get_or_publish_stakes(
    spark: SparkSession, folder: str, stored: _StagedLots
) -> DataFrame:
    """Return the stakes of the stored lots, publishing them first if no version has them."""

    def build_outputs() -> dict[str, DataFrame]:
        stakes = close_stakes(stored.direct, build_hop_step(stored.onward))
        return {"stakes": stakes.withColumn("is_new", lit(False))}

    version = get_or_build_version(
        spark, folder, f"stakes {stored.fingerprint}", build_outputs
    )
    return version.read("stakes", STAKES_SCHEMA)


def _flag_new_stakes(stakes: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``is_new`` to the output of ``close_stakes``, reusing its existing partitioning."""
    previous_stakes = before.select(_STAKE_COLUMNS).repartition(
        "owner_id", "company_id"
    )
    return (
        union_all([stakes, previous_stakes])
        .groupBy(_STAKE_COLUMNS)
        .agg(
            F.min("depth").alias("depth"), expr("bool_and(depth IS NOT NULL) AS is_new")
        )
        .filter("depth IS NOT NULL")
    )


def _refresh_stakes(
    before: DataFrame, stored: _StagedLots, filings: _StagedLots
) -> DataFrame:
    """Return the stakes after applying the filings, computed incrementally where possible."""
    hop = build_hop_step(stored.onward.union(filings.onward))
    seed = filings.direct.union(
        build_hop_step(filings.onward)(before.select(_STAKE_COLUMNS))
    )
    # A seed stake may be one hop deeper than the deepest stored stake.
    seed_depth = 1 + (before.agg(F.max("depth")).first()[0] or 0)
    if seed_depth <= MAX_HOPS:
        with suppress(NotSettledError):
            after = close_stakes(
                seed, hop, known=before, max_hops=MAX_HOPS - seed_depth
            )
            return after.withColumns(
                {"depth": col("depth") + seed_depth, "is_new": col("depth") >= 0}
            )
    # The depth bound is conservative, so fall back to a full recompute from the direct stakes.
    return _flag_new_stakes(
        close_stakes(stored.direct.union(filings.direct), hop), before
    )


def control_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    threshold: float = CONTROL_PERCENT,
) -> DataFrame:
    """Apply the valid filings to the stored stakes and report the resulting control changes.

    The ``stakes`` of the stored portfolios are published as one version, unless an earlier run
    already wrote them to the same folder, and the refreshed stakes as the next. The outcome is
    ``gained`` if a person crosses ``threshold`` percent, or ``raised`` if already above it.
    """
    register = open_register(spark, source)
    folder = str(output_dir or new_scratch_path(spark))
    stored, filings = run_concurrently(
        spark,
        lambda: _StagedLots(register, register.lots),
        lambda: _StagedLots(
            register, filter_valid_filings(register, register.pending("lot_filings"))
        ),
    )
    before = _get_or_publish_stakes(spark, folder, stored)
    change_id = (
        f"stakes {stored.fingerprint + filings.fingerprint} from {stored.fingerprint}"
    )
    version = publish(
        spark,
        folder,
        change_id,
        lambda: {"stakes": _refresh_stakes(before, stored, filings)},
    )

    limit = percent_to_units(threshold)
    stake_units = (
        version.read("stakes", STAKES_SCHEMA)
        .repartition("owner_id", "company_id")
        .selectExpr("*", "if(is_new, 0, units) AS before", "units AS after")
    )
    return (
        lookup_join(
            _get_totals_above_limit(stake_units, limit),
            register.person_ids(),
            "person_id",
            "left_semi",
        )
        .filter("after != before")
        .select(
            "person_id",
            "company_id",
            as_percentage(col("before")).alias("percentage_before"),
            as_percentage(col("after")).alias("percentage_after"),
            expr(f"if(before > {limit}, 'raised', 'gained') AS outcome"),
        )
    )


def _symmetric_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    tagged = first.withColumn("side", lit(1)).union(second.withColumn("side", lit(2)))
    side_masks = tagged.groupBy(first.columns).agg(bit_or("side").alias("sides"))
    return side_masks.filter("sides != 3").drop("sides")


def _compare_portfolios(earlier: Register, later: Register) -> DataFrame:
    """Stage each portfolio ``owner_id`` in either state, with whether the portfolio ``differs``."""
    digests = union_all(
        state.table("portfolios").selectExpr(
            "owner_id", "xxhash64(company_wise_shares) AS digest", f"{side} AS side"
        )
        for side, state in enumerate((earlier, later))
    )
    differs_sql = "min(digest) != max(digest) OR min(side) = max(side) AS differs"
    return stage(digests.groupBy("owner_id").agg(expr(differs_sql)))


def _find_owners_with_changed_lots(
    earlier: _StagedLots, later: _StagedLots, portfolio_diff: DataFrame
) -> DataFrame:
    """Return each ``owner_id`` whose lots differ due to a changed portfolio or issued shares."""
    issuer_diff = _symmetric_difference(
        earlier.register.issuers, later.register.issuers
    )
    changed_portfolios, changed_issuers = run_concurrently(
        portfolio_diff.sparkSession,
        lambda: Sieve.of(portfolio_diff.filter("differs").select("owner_id")),
        lambda: Sieve.of(issuer_diff.select("company_id")),
    )

    def filter_candidate_lots(lots: _StagedLots) -> DataFrame:
        flagged = changed_portfolios.flag(lots.issued, "traded", "owner_id")
        flagged = changed_issuers.flag(flagged, "reissued", "company_id")
        return flagged.filter("traded OR reissued").select(lots.issued.columns)

    return (
        _symmetric_difference(
            filter_candidate_lots(earlier), filter_candidate_lots(later)
        )
        .select("owner_id")
        .distinct()
    )


def _recompute_affected_stakes(
    stakes: DataFrame, earlier: _StagedLots, later: _StagedLots
) -> dict[str, DataFrame]:
    """Return the later state's ``stakes`` and, as ``redone``, the owners that were recomputed.

    An owner is recomputed if their own lots changed or they had a stake in a company whose lots
    changed. All other ownership chains pass only through unchanged lots, so their stakes are reused.
    """
    portfolio_diff = _compare_portfolios(earlier.register, later.register)
    changed_owners = Sieve.of(
        _find_owners_with_changed_lots(earlier, later, portfolio_diff)
    )
    upstream_stakes = changed_owners.matching(stakes, "company_id")
    affected_owners = Sieve.of(
        changed_owners.keys.union(upstream_stakes.select("owner_id")).distinct()
    )
    unaffected_owners = Sieve.of(
        lookup_join(
            portfolio_diff.select("owner_id"),
            affected_owners.keys,
            "owner_id",
            "left_anti",
        )
    )

    lots = affected_owners.rather_than(
        unaffected_owners, later.issued.filter("owner_id IS NOT NULL"), "owner_id"
    )
    recomputed_stakes = close_stakes(
        compute_direct_stakes(lots), build_hop_step(later.onward)
    )
    recomputed_stakes = _flag_new_stakes(
        recomputed_stakes, affected_owners.sift(stakes, "owner_id")
    )
    unchanged_stakes = unaffected_owners.rather_than(
        affected_owners, stakes, "owner_id"
    ).withColumn("is_new", lit(False))
    return {
        "stakes": unchanged_stakes.unionByName(recomputed_stakes),
        "redone": affected_owners.keys,
    }


def _get_totals_above_limit(stake_units: DataFrame, limit: int) -> DataFrame:
    """Sum ``before`` and ``after`` per owner and company; keep rows where either exceeds ``limit``."""
    return (
        stake_units.groupBy(col("owner_id").alias("person_id"), "company_id")
        .agg(unit_sum("before"), unit_sum("after"))
        .filter(f"greatest(before, after) > {limit}")
    )


def control_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    after: Source | None = None,
    threshold: float = CONTROL_PERCENT,
) -> DataFrame:
    """Update the stored stakes to a later register state and report the control changes.

    The later state is the register ``after``, by default the snapshot in the ``later_`` tables.
    Any lots, issued shares, companies and persons may have been inserted, updated or deleted. The
    stakes of both states are published as in ``control_refresh``.

    The outcome is ``gained`` or ``lost`` if a person crosses ``threshold`` percent, and ``raised``
    or ``lowered`` if they stay above it. An owner counts as 0 in a state where they are not a
    person. Raises ``NotSettledError`` if the stakes do not converge.
    """
    register = open_register(spark, source)
    later_register = resolve_later_state(register, after)
    folder = str(output_dir or new_scratch_path(spark))
    earlier, later = run_concurrently(
        spark,
        lambda: _StagedLots(register, register.lots),
        lambda: _StagedLots(later_register, later_register.lots),
    )
    stakes = _get_or_publish_stakes(spark, folder, earlier)
    change_id = f"stakes {later.fingerprint} from {earlier.fingerprint}, by owner"
    version = publish(
        spark,
        folder,
        change_id,
        lambda: _recompute_affected_stakes(stakes, earlier, later),
    )

    person_ids_by_state = {
        "before": register.person_ids(),
        "after": later_register.person_ids(),
    }
    affected_owners = version.read("redone", "owner_id string")
    # False positives from this filter have equal totals in both states and are dropped below.
    owner_filter = Sieve.of(
        affected_owners.union(_symmetric_difference(*person_ids_by_state.values()))
    )
    # Units are always positive, so the sign can encode the state during the shuffle.
    signed_stakes = stakes.selectExpr("owner_id", "company_id", "-units AS units")
    signed_stakes = signed_stakes.union(
        version.read("stakes", STAKES_SCHEMA).select(_STAKE_COLUMNS)
    )
    stake_units = (
        owner_filter.sift(signed_stakes, "owner_id")
        .repartition("owner_id", "company_id")
        .selectExpr("*", "greatest(-units, 0) AS before", "greatest(units, 0) AS after")
    )
    limit = percent_to_units(threshold)
    totals = _get_totals_above_limit(stake_units, limit)
    for state, person_ids in person_ids_by_state.items():
        totals = flag_members(totals, person_ids.distinct(), "is_person")
        totals = totals.withColumn(state, expr(f"if(is_person, {state}, 0)")).drop(
            "is_person"
        )
    return totals.filter(
        f"greatest(before, after) > {limit} AND before != after"
    ).select(
        "person_id",
        "company_id",
        as_percentage(col("before")).alias("percentage_before"),
        as_percentage(col("after")).alias("percentage_after"),
        expr(
            f"""CASE WHEN before <= {limit} THEN 'gained' WHEN after <= {limit} THEN 'lost'
                            WHEN after > before THEN 'raised' ELSE 'lowered' END AS outcome"""
        ),
    )
