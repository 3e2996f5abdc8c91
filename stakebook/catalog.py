"""Registry of the library's queries and jobs, keyed by function name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stakebook.plans.boards import dominance, insiders, network, seating
from stakebook.plans.control import (
    beneficial,
    consolidation,
    look_through,
    majority,
    refresh,
    stakes,
)
from stakebook.plans.entities import hierarchy, resolution
from stakebook.plans.holdings import formats, shareholders, valuation
from stakebook.plans.industries import peers, totals
from stakebook.plans.integrity import audits, references
from stakebook.plans.market import comparables, history, spikes
from stakebook.plans.models import classification, investors, recommendations
from stakebook.plans.reporting import run
from stakebook.plans.screens import companies, people, positions
from stakebook.plans.structure import export, links
from stakebook.plans.writes import (
    batches,
    changes,
    closing,
    daily,
    exchange,
    load,
    merges,
    repair,
    replay,
)
from stakebook.streaming import filings, prices, writes

_QUERY_FUNCTIONS = (
    dominance.board_dominance,
    dominance.covered_directors,
    insiders.insider_owned_companies,
    insiders.board_holdings,
    insiders.max_board_holding,
    insiders.top_board_holders,
    insiders.insider_stakes,
    insiders.board_portfolio,
    network.person_board_index,
    seating.boards_seating_all,
    network.board_interlocks,
    network.director_network_rank,
    beneficial.beneficial_owners,
    look_through.look_through_stakes,
    majority.majority_control,
    majority.ultimate_parents,
    consolidation.group_consolidation,
    refresh.control_refresh,
    refresh.control_changes,
    stakes.direct_ownership,
    stakes.extend_ownership,
    stakes.ownership_closure,
    stakes.control_percentage,
    stakes.approx_control_screen,
    hierarchy.boardless_companies,
    hierarchy.scan_hierarchy,
    hierarchy.build_hierarchy,
    hierarchy.namesake_report,
    resolution.entity_resolution,
    formats.table_roundtrip,
    formats.lot_fields,
    formats.lot_field_census,
    formats.lot_attributes,
    shareholders.shareholder_index,
    shareholders.top_shareholders,
    shareholders.ownership_concentration,
    shareholders.share_reconciliation,
    shareholders.free_float,
    shareholders.approx_widely_held,
    valuation.position_values,
    valuation.net_worth,
    valuation.wealth_ranking,
    valuation.approx_net_worth_quantiles,
    peers.industry_peers,
    peers.director_rival_holdings,
    peers.peer_common_ownership,
    totals.industry_market_value,
    totals.industry_exposure,
    totals.approx_industry_holders,
    audits.check_primary_key,
    audits.check_not_null,
    audits.check_positive,
    audits.check_max_length,
    audits.check_price_company,
    audits.check_industry_company,
    audits.check_board_persons,
    audits.check_ownership_owner,
    audits.check_holding_company,
    audits.check_lot_format,
    audits.check_delete_blockers,
    audits.integrity_summary,
    references.integrity_changes,
    history.daily_closing_prices,
    history.net_worth_history,
    history.filing_values_as_of,
    spikes.price_spikes,
    comparables.comparable_companies,
    classification.industry_prediction,
    investors.investor_segments,
    investors.similar_portfolios,
    recommendations.holding_recommendations,
    run.register_report_run,
    companies.company_directory,
    companies.industry_tags,
    companies.industry_directory,
    companies.market_caps,
    companies.market_weights,
    companies.quoted_companies,
    companies.unpriced_companies,
    companies.undeletable_company_ids,
    companies.companies_with_blocks,
    companies.fully_invested_boards,
    companies.reciprocal_holdings,
    people.persons_by_name,
    people.investing_persons,
    people.person_roles,
    people.named_seats,
    people.directors_without_shares,
    people.unknown_appointees,
    positions.block_filings,
    positions.treasury_lots,
    positions.short_positions,
    positions.named_positions,
    positions.top_up_filings,
    positions.portfolio_breadths,
    positions.long_share_totals,
    positions.largest_lots,
    positions.largest_lot_holders,
    positions.summed_direct_stakes,
    positions.direct_percentages,
    positions.large_direct_stakes,
    positions.disclosure_bands,
    positions.filed_fractions,
    positions.portfolio_readability,
    positions.raw_lot_fields,
    positions.share_count_spellings,
    links.ownership_cycles,
    links.corporate_groups,
    links.corporate_reach,
    links.shortest_ownership_chains,
    links.corporate_footprints,
    export.ownership_graph_export,
    batches.validated_insert,
    batches.validated_insert_entities,
    batches.validated_insert_prices,
    batches.validated_insert_industries,
    batches.validated_insert_portfolios,
    batches.validated_update,
    batches.validated_update_entities,
    batches.validated_update_prices,
    batches.validated_update_industries,
    batches.validated_update_portfolios,
    batches.guarded_delete,
    load.register_load,
    merges.price_feed_upsert,
    merges.append_filed_lots,
    replay.write_log_replay,
    repair.register_repair,
    changes.register_changes,
    changes.snapshot_changes,
    closing.register_close,
    daily.register_history,
    exchange.register_dump,
    filings.stream_stake_alerts,
    filings.stream_insider_filings,
    prices.stream_current_prices,
    prices.stream_price_rejects,
    prices.stream_hourly_price_bars,
    prices.stream_net_worth,
    writes.stream_write_validation,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}

# The CLI also exposes the restore job, whose input is a dump rather than a register.
COMMANDS = {**QUERIES, "register_restore": exchange.register_restore}
