"""Explicit schemas for all tables. Schemas are never inferred from files."""

from typing import NamedTuple

ENTITY_TABLES = ("persons", "plain_companies", "board_companies")
COMPANY_TABLES = ("plain_companies", "board_companies")
STORED_TABLES = (*ENTITY_TABLES, "share_prices", "company_industries", "portfolios")
INCOMING_TABLES = (
    "write_requests",
    "price_updates",
    "lot_filings",
    "board_appointments",
)

# Each version keeps a ledger of processed feed rows so that it can detect redeliveries.
# The price feed only needs the latest quote for each company.
LEDGERS = {"write_requests": "settled_requests", "lot_filings": "settled_filings"}
QUOTE_LEDGER = "settled_quotes"
LEDGER_TABLES = (*LEDGERS.values(), QUOTE_LEDGER)

# The `entity_kind` discriminator value for each entity table in the combined `entities` table.
ENTITY_KINDS = {
    "persons": "person",
    "plain_companies": "company",
    "board_companies": "board_company",
}

# The array column of each stored table that has one.
LIST_COLUMNS = {
    "board_companies": "person_ids",
    "company_industries": "industry_names",
    "portfolios": "company_wise_shares",
}

# The first column of a stored table is its primary key.
COLUMNS = {
    "persons": {"person_id": "string", "person_name": "string"},
    "plain_companies": {
        "company_id": "string",
        "company_name": "string",
        "num_shares": "bigint",
    },
    "board_companies": {
        "company_id": "string",
        "company_name": "string",
        "num_shares": "bigint",
        "person_ids": "array<string>",
    },
    "share_prices": {"company_id": "string", "share_price": "float"},
    "company_industries": {"company_id": "string", "industry_names": "array<string>"},
    "portfolios": {"owner_id": "string", "company_wise_shares": "array<string>"},
    "write_requests": {
        "request_id": "bigint",
        "statement_id": "bigint",
        "op": "string",
        "target_table": "string",
        "row_id": "string",
        "entity_name": "string",
        "num_shares": "bigint",
        "person_ids": "array<string>",
        "share_price": "float",
        "industry_names": "array<string>",
        "company_wise_shares": "array<string>",
    },
    "price_updates": {
        "update_id": "bigint",
        "company_id": "string",
        "share_price": "float",
        "quoted_at": "timestamp_ntz",
    },
    "lot_filings": {
        "filing_id": "bigint",
        "owner_id": "string",
        "company_id": "string",
        "shares": "bigint",
        "filed_at": "timestamp_ntz",
    },
    "board_appointments": {"company_id": "string", "person_id": "string"},
    "settled_requests": {
        "request_id": "bigint",
        "statement_id": "bigint",
        "op": "string",
        "target_table": "string",
    },
    "settled_filings": {"filing_id": "bigint"},
    "settled_quotes": {
        "company_id": "string",
        "quoted_at": "timestamp_ntz",
        "update_id": "bigint",
    },
    # In a loaded register, these two tables replace the entity tables and `portfolios`.
    "entities": {
        "entity_id": "string",
        "entity_name": "string",
        "num_shares": "bigint",
        "person_ids": "array<string>",
        "entity_kind": "string",
    },
    "typed_portfolios": {
        "owner_id": "string",
        "lots": "array<struct<element_no: int, company_id: string, shares: bigint>>",
    },
    # A loaded register also stores the lots flattened, for joins on both owner and company.
    "typed_lots": {
        "owner_id": "string",
        "element_no": "int",
        "company_id": "string",
        "shares": "bigint",
    },
}

# The bucketing and sort columns of the typed tables.
BUCKET_KEYS = {
    "typed_portfolios": ["owner_id"],
    "typed_lots": ["company_id", "owner_id"],
}


class LengthLimits(NamedTuple):
    """Maximum lengths of ids and names, in characters."""

    id_length: int = 5
    name_length: int = 50


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def get_key_column(table: str) -> str:
    """Return the name of a stored table's primary key column."""
    return next(iter(COLUMNS[table]))
