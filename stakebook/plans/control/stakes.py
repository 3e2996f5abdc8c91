"""Direct and indirect stakes, as exact fractions with 8 decimal places.

A *stake* is a triple of owner, company and fraction. Every long lot is a direct stake, and a
stake in a company extends through each long lot of that company, rounded half up at every hop.
Stakes are deduplicated: two chains that yield the same fraction count once, and a cycle is
followed until its rounded fractions repeat or reach zero. ``look_through_stakes`` is the
alternative that counts every chain and does not follow cycles.

Units are bigints, which can represent 92 billion times a company's issued shares. For lots that
may exceed that, ``wide`` uses decimals. Overflow fails the job; stakes are never truncated.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, raise_error, try_sum, xxhash64

from stakebook.errors import NotSettledError
from stakebook.functions.fractions import (
    as_fraction,
    as_percentage,
    as_rounded_percentage,
    percent_to_units,
    scale_units,
    shares_to_units,
    unit_sum,
    scale_units_decimal,
    shares_to_units_decimal,
    wide_sum,
)
from stakebook.operators.fixpoint import Links, Step, fixpoint
from stakebook.operators.groups import lookup_join
from stakebook.operators.sieves import Sieve
from stakebook.operators.tiles import tiled_join
from stakebook.session import run_concurrently
from stakebook.sources.register import Register, Source, open_register
from stakebook.sources.scratch import checkpoint_counted, stage

CONTROL_PERCENT = 10.0
MAX_HOPS = 100

_OVERFLOW_MESSAGE = (
    "an ownership fraction overflows; look for a cycle that holds more than was issued"
)


def _raise_on_overflow(units: Column) -> Column:
    return coalesce(units, raise_error(_OVERFLOW_MESSAGE))


@contextmanager
def _translate_overflow_error() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if _OVERFLOW_MESSAGE in str(error) and "USER_RAISED_EXCEPTION" in str(error):
            raise NotSettledError(_OVERFLOW_MESSAGE) from error
        raise


def join_issued_shares(register: Register, lots: DataFrame) -> DataFrame:
    """Join long ``lots`` to issuers, returning ``owner_id, company_id, shares, num_shares``."""
    issued_lots = lookup_join(lots.filter("shares > 0"), register.issuers, "company_id")
    return issued_lots.select("owner_id", "company_id", "shares", "num_shares")


def compute_direct_stakes(issued_lots: DataFrame, wide: bool = False) -> DataFrame:
    """Return ``owner_id, company_id, units`` for the ``issued_lots`` that do not round to zero."""
    units = _raise_on_overflow(
        shares_to_units_decimal() if wide else shares_to_units()
    ).alias("units")
    return issued_lots.select("owner_id", "company_id", units).filter("units > 0")


def stage_onward_lots(issued_lots: DataFrame) -> Links:
    """Stage ``via_id, company_id, shares, num_shares`` for the distinct ``issued_lots``."""
    return Links.stage(issued_lots.withColumnRenamed("owner_id", "via_id").distinct())


def build_hop_step(onward_lots: Links, wide: bool = False) -> Step:
    """Build the fixpoint step that extends stakes by one hop through ``onward_lots``."""
    units = _raise_on_overflow(scale_units_decimal() if wide else scale_units()).alias(
        "units"
    )

    def extend_stakes(stakes: DataFrame, size: float = math.inf) -> DataFrame:
        extended = onward_lots.follow(stakes, "company_id", size)
        return extended.select("owner_id", "company_id", units).filter("units > 0")

    return extend_stakes


def close_stakes(
    stakes: DataFrame,
    hop: Step,
    known: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
    seed_size: int | None = None,
) -> DataFrame:
    """Compute the transitive closure of ``stakes``, with each stake's ``depth`` in hops.

    Raises ``NotSettledError`` instead of returning a result that has not converged.
    """
    with _translate_overflow_error():
        return fixpoint(
            stakes,
            hop,
            origin="owner_id",
            known=known,
            max_depth=max_hops,
            seed_size=seed_size,
            together=["owner_id", "company_id"],
        )


def compute_owner_stakes(
    register: Register,
    owner_ids: DataFrame | None = None,
    max_hops: int = MAX_HOPS,
    wide: bool = False,
) -> DataFrame:
    """Compute all direct and indirect stakes of the given owners.

    A hop never changes the owner, so other owners' stakes need not be computed. Decimals are slow,
    so even with ``wide`` they are used only as a fallback after bigints overflow.
    """
    if wide:
        try:
            return compute_owner_stakes(register, owner_ids, max_hops)
        except NotSettledError as error:
            if _OVERFLOW_MESSAGE not in str(error):
                raise
    direct_stakes = compute_direct_stakes(
        join_issued_shares(register, register.lots_of(owner_ids)), wide
    )

    def stage_corporate_lots() -> Links:
        lots = register.lots_of(Sieve.of(register.company_ids()))
        return stage_onward_lots(join_issued_shares(register, lots))

    with _translate_overflow_error():
        (seed, seed_size), onward_lots = run_concurrently(
            register.spark,
            lambda: checkpoint_counted(direct_stakes),
            stage_corporate_lots,
        )
    return close_stakes(
        seed, build_hop_step(onward_lots, wide), max_hops=max_hops, seed_size=seed_size
    )


def sum_stakes(stakes: DataFrame) -> DataFrame:
    """Return ``owner_id, company_id, units`` with the exact total per owner and company."""
    sum_fn = unit_sum if ("units", "bigint") in stakes.dtypes else wide_sum
    return stakes.groupBy("owner_id", "company_id").agg(sum_fn("units"))


def _compute_direct_fractions(register: Register, issuers: DataFrame) -> DataFrame:
    """Return long lots with their ``fraction`` and ``units``, the latter null on overflow.

    A fraction that overflows units is too large to have 8 decimal places of precision anyway.
    """
    fraction = coalesce(as_fraction(col("units")), expr("shares / num_shares"))
    return (
        lookup_join(register.long_lots, issuers, "company_id")
        .withColumn("units", shares_to_units())
        .withColumn("fraction", fraction)
    )


def direct_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Return each long lot as a fraction of its company's issued shares (may be 0 or exceed 1)."""
    register = open_register(spark, source)
    fractions = _compute_direct_fractions(register, register.issuers)
    return fractions.select("owner_id", "element_no", "company_id", "fraction")


def extend_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct stakes held through exactly one intermediary, ``via_id``."""
    register = open_register(spark, source)
    onward_lots = stage_onward_lots(
        join_issued_shares(register, register.corporate_lots)
    ).rows
    intermediaries = register.issuers.join(
        onward_lots.selectExpr("via_id AS company_id").distinct(),
        "company_id",
        "left_semi",
    )
    direct_stakes = _compute_direct_fractions(register, intermediaries)
    direct_stakes = stage(
        direct_stakes.selectExpr(
            "owner_id", "company_id AS via_id", "units", "fraction"
        )
    )
    fallback_fraction = expr("round(fraction * shares / num_shares, 8)")
    return (
        tiled_join(direct_stakes, onward_lots, ["via_id"])
        .withColumn("fraction", coalesce(as_fraction(scale_units()), fallback_fraction))
        .filter("fraction > 0")
        .select("owner_id", "via_id", "company_id", "fraction")
        .distinct()
    )


def ownership_closure(
    spark: SparkSession, source: Source, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return every distinct direct and indirect stake of every owner."""
    stakes = compute_owner_stakes(open_register(spark, source), max_hops=max_hops)
    return stakes.select(
        "owner_id", "company_id", as_fraction(col("units")).alias("fraction")
    )


def _build_duplicate_name_filter(entities: DataFrame) -> Sieve:
    """Build a filter that passes every id with a duplicate name, given ``(id, name)`` rows."""
    id_col, name_col = entities.columns
    name_hashes = entities.select(id_col, xxhash64(name_col).alias("name"))
    duplicate_hashes = Sieve.of(
        name_hashes.groupBy("name").count().filter("count > 1").select("name")
    )
    return Sieve.of(duplicate_hashes.sift(name_hashes, "name").select(id_col))


def control_percentage(
    spark: SparkSession, source: Source, threshold: float = CONTROL_PERCENT
) -> DataFrame:
    """Report the person-company pairs whose total stake exceeds ``threshold`` percent.

    The report is grouped and sorted by name, so entities with the same name are summed together.
    """
    register = open_register(spark, source)
    stakes, duplicate_person_filter, duplicate_company_filter = run_concurrently(
        spark,
        lambda: compute_owner_stakes(register, register.person_ids("owner_id")),
        lambda: _build_duplicate_name_filter(register.persons),
        lambda: _build_duplicate_name_filter(
            register.companies.select("company_id", "company_name")
        ),
    )
    total_units = _raise_on_overflow(try_sum("units")).alias("units")
    totals = stakes.groupBy("owner_id", "company_id").agg(total_units)
    totals = duplicate_person_filter.flag(totals, "shared_person", "owner_id")
    totals = duplicate_company_filter.flag(totals, "shared_company", "company_id")
    # Totals within the threshold only need the name joins if a duplicate name could add to them.
    return (
        totals.filter(
            f"units > {percent_to_units(threshold)} OR shared_person OR shared_company"
        )
        .join(
            register.companies.selectExpr("company_id", "company_name AS company"),
            "company_id",
        )
        .join(register.persons.toDF("owner_id", "person"), "owner_id")
        .groupBy("person", "company")
        .agg(total_units)
        .filter(f"units > {percent_to_units(threshold)}")
        .select(
            "person", "company", as_rounded_percentage(col("units")).alias("percentage")
        )
        .orderBy("person", "company")
    )


def find_large_personal_stakes(
    register: Register, threshold: float, wide: bool = False
) -> DataFrame:
    """Return ``person_id, company_id, percentage`` for total stakes above ``threshold`` percent."""
    return (
        sum_stakes(
            compute_owner_stakes(register, register.person_ids("owner_id"), wide=wide)
        )
        .filter(f"units > {percent_to_units(threshold)}")
        .select("owner_id", "company_id", as_percentage(col("units")))
        .toDF("person_id", "company_id", "percentage")
    )


def approx_control_screen(
    spark: SparkSession, source: Source, threshold: float = CONTROL_PERCENT
) -> DataFrame:
    """Return the persons, by id, whose total stake in a company exceeds ``threshold`` percent.

    Estimates would suffice for screening, but these results are exact. Pruning small stakes has no
    safe error bound, because a lot larger than the issued shares amplifies any upstream stake.
    """
    return find_large_personal_stakes(open_register(spark, source), threshold)
