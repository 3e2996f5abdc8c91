"""Identify each company's beneficial owners: the natural persons that disclosure rules require."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.groups import lookup_join, union_all
from stakebook.plans.control.majority import majority_control
from stakebook.plans.control.stakes import find_large_personal_stakes
from stakebook.session import run_concurrently
from stakebook.sources.register import Source, open_register
from stakebook.sources.scratch import stage

DISCLOSURE_PERCENT = 25.0


def beneficial_owners(
    spark: SparkSession, source: Source, threshold: float = DISCLOSURE_PERCENT
) -> DataFrame:
    """Return the persons to disclose for each company, with the ``basis`` for each disclosure.

    ``ownership``: their direct and indirect stakes exceed ``threshold`` percent, and
    ``percentage`` gives the sum. ``control``: they own less, but have a voting majority through
    companies they control. ``board``: nobody qualifies on either basis, so the directors are listed.
    If none of the directors is a known person either, the company gets one row with basis ``none``.

    A lot that far exceeds the issued shares still counts in full. An ownership cycle whose stakes
    do not converge raises ``NotSettledError``.
    """
    register, _ = open_register(spark, source).with_staged_lots()
    large_stakes, controllers = run_concurrently(
        spark,
        lambda: find_large_personal_stakes(register, threshold, wide=True),
        lambda: majority_control(spark, register).selectExpr(
            "owner_id AS person_id", "company_id"
        ),
    )

    def filter_known_persons(df: DataFrame) -> DataFrame:
        return lookup_join(df, register.person_ids(), "person_id", "left_semi")

    qualified_owners = stage(
        union_all([large_stakes, filter_known_persons(controllers)])
        .groupBy("company_id", "person_id")
        .agg(F.max("percentage").alias("percentage"))
        .selectExpr("*", "if(percentage IS NULL, 'control', 'ownership') AS basis")
    )
    directors = register.directorships.selectExpr(
        "company_id", "person_id", "'board' AS basis"
    )
    companies_with_owners = qualified_owners.select("company_id").distinct()
    fallback_directors = filter_known_persons(
        lookup_join(directors, companies_with_owners, "company_id", "left_anti")
    )
    disclosures = stage(union_all([qualified_owners, fallback_directors]))
    unmatched_companies = register.companies.join(
        disclosures.select("company_id").distinct(), "company_id", "left_anti"
    )
    return union_all(
        [disclosures, unmatched_companies.selectExpr("company_id", "'none' AS basis")]
    ).select("company_id", "person_id", "basis", "percentage")
