"""Row validation for the price and filing feeds.

Feeds can deliver rows late and more than once. Rows that share an id are identical, so ``distinct``
deduplicates them, and does so before the shuffle regardless of the number of copies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from stakebook.functions.prices import is_valid_price
from stakebook.operators.groups import flag_members, get_latest_records, lookup_join
from stakebook.sources.register import Register
from stakebook.sources.schemas import QUOTE_LEDGER
from stakebook.sources.scratch import stage

QUOTE_ORDER = ["quoted_at", "update_id"]
FILING_ORDER = ["filed_at", "filing_id"]


def filter_valid_quotes(updates: DataFrame) -> DataFrame:
    """Return the price updates that pass all row-level checks, without consulting other tables."""
    return updates.filter(is_valid_price()).filter(
        "company_id IS NOT NULL AND quoted_at IS NOT NULL"
    )


def get_latest_quotes(updates: DataFrame, every_id: bool = False) -> DataFrame:
    """Return the latest valid update for each id; on a stream, the result updates as rows arrive.

    Callers drop unknown companies afterwards, once hot keys are reduced to one row each. With
    ``every_id``, ids with no valid update also get a row, which ``filter_valid_quotes`` drops.
    """
    if every_id:
        # An update with a null timestamp is ordered before all others.
        candidates = updates.withColumn(
            "quoted_at", when(is_valid_price(), col("quoted_at"))
        )
    else:
        candidates = filter_valid_quotes(updates)
    return get_latest_records(candidates, ["company_id"], QUOTE_ORDER)


def filter_pending_quotes(register: Register, quotes: DataFrame) -> DataFrame:
    """Return the ``quotes`` for known companies that are newer than their last merged quote."""
    known_quotes = quotes.join(register.company_ids(), "company_id", "left_semi")
    if QUOTE_LEDGER not in register.locations:
        return known_quotes
    sort_key_sql = f"struct({', '.join(QUOTE_ORDER)})"
    last_merged = register.table(QUOTE_LEDGER).selectExpr(
        "company_id", f"{sort_key_sql} AS merged"
    )
    joined_df = known_quotes.join(last_merged, "company_id", "left")
    return joined_df.filter(f"merged IS NULL OR {sort_key_sql} > merged").drop("merged")


def validate_quotes(
    register: Register, updates: DataFrame, quoted_ids: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column to ``updates`` with the first check that the row fails, or null.

    The feed is joined to its unknown ids rather than to the companies. These are usually few
    enough to broadcast, which avoids shuffling the feed. A caller that already has the feed's
    distinct ids can pass them as ``quoted_ids`` to save a scan of the feed.
    """
    quoted_ids = (
        updates.select("company_id").distinct() if quoted_ids is None else quoted_ids
    )
    unknown_ids = stage(
        quoted_ids.join(register.company_ids(), "company_id", "left_anti")
    )
    reason = (
        when(isnull("company_id"), "null_company")
        .when(col("is_unknown"), "unknown_company")
        .when(isnull("share_price"), "null_price")
        .when(~is_valid_price(), "bad_price")
        .when(isnull("quoted_at"), "null_time")
    )
    flagged_df = flag_members(updates, unknown_ids, "is_unknown")
    return flagged_df.select(*updates.columns, reason.alias("reason"))


def filter_valid_filings(register: Register, filings: DataFrame) -> DataFrame:
    """Return the deduplicated ``filings`` with all required fields and a known owner and company."""
    complete_df = filings.filter("shares IS NOT NULL AND filed_at IS NOT NULL")
    known_company_df = complete_df.join(
        register.company_ids(), "company_id", "left_semi"
    )
    valid_df = lookup_join(
        known_company_df, register.owner_ids(), "owner_id", "left_semi"
    )
    return valid_df.select(filings.columns).distinct()


def validate_filings(register: Register) -> DataFrame:
    """Deduplicate pending filings and add a ``reason`` column: the first failed check, or null."""
    filings = register.pending("lot_filings").distinct()
    flagged_df = flag_members(filings, register.owner_ids().distinct(), "known_owner")
    flagged_df = flag_members(
        flagged_df, register.companies.select("company_id"), "known_company"
    )
    reason_sql = """CASE WHEN NOT known_owner THEN 'unknown_owner'
                     WHEN NOT known_company THEN 'unknown_company'
                     WHEN shares IS NULL THEN 'null_shares'
                     WHEN filed_at IS NULL THEN 'null_time' END AS reason"""
    return flagged_df.selectExpr(*filings.columns, reason_sql)
