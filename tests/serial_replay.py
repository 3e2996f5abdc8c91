"""Serial statement replay in plain Python, used as the reference for the distributed replay."""

import math
from collections import defaultdict

from stakebook.sources.schemas import COLUMNS, STORED_TABLES
from tests.support import read_lot, read_table

_PAYLOAD = {
    "persons": ["entity_name"],
    "plain_companies": ["entity_name", "num_shares"],
    "board_companies": ["entity_name", "num_shares", "person_ids"],
    "share_prices": ["share_price"],
    "company_industries": ["industry_names"],
    "portfolios": ["company_wise_shares"],
}


class SerialRegister:
    def __init__(self, folder: str):
        self.tables = {
            table: {row[0]: row for row in read_table(folder, table)}
            for table in STORED_TABLES
        }
        statements = defaultdict(dict)
        for values in read_table(folder, "write_requests"):
            row = dict(zip(COLUMNS["write_requests"], values))
            statements[row["statement_id"]][row["request_id"]] = row
        self.verdicts = []
        for statement_id, rows in sorted(statements.items()):
            rows_affected = self._apply([row for _, row in sorted(rows.items())])
            self.verdicts.append(
                (statement_id, rows_affected is not None, rows_affected or 0)
            )

    def _is_company(self, key: str) -> bool:
        return (
            key in self.tables["plain_companies"]
            or key in self.tables["board_companies"]
        )

    def _is_entity(self, key: str) -> bool:
        return key in self.tables["persons"] or self._is_company(key)

    def _field_is_good(self, field: str, value) -> bool:
        if value is None:
            return field in ("num_shares", "industry_names")
        if field == "entity_name":
            return len(value) <= 50
        if field == "person_ids":
            return all(
                person_id in self.tables["persons"] and len(person_id) <= 5
                for person_id in value
            )
        if field == "industry_names":
            return all(len(name or "") <= 50 for name in value)
        if field == "company_wise_shares":
            lots = map(read_lot, value)
            return all(
                isinstance(lot, tuple) and self._is_company(lot[0]) for lot in lots
            )
        return math.isfinite(value) and value > 0

    def _is_good(self, target_table: str, row: dict) -> bool:
        key = row["row_id"]
        return (
            key is not None
            and len(key) <= 5
            and (
                target_table not in ("share_prices", "company_industries")
                or self._is_company(key)
            )
            and (target_table != "portfolios" or self._is_entity(key))
            and all(
                self._field_is_good(field, row[field])
                for field in _PAYLOAD[target_table]
            )
        )

    def _apply(self, rows: list[dict]) -> int | None:
        """Apply one statement and return the number of affected rows, or None if it is rejected."""
        (op, target_table), *other_operations = {
            (row["op"], row["target_table"]) for row in rows
        }
        if (
            other_operations
            or op not in ("insert", "update", "delete")
            or target_table not in _PAYLOAD
        ):
            return None
        table = self.tables[target_table]
        if op != "insert":
            rows = [row for row in rows if row["row_id"] in table]
        keys = {row["row_id"] for row in rows}

        if op == "delete":
            referenced_keys = {
                *self.tables["share_prices"],
                *self.tables["company_industries"],
            }
            if target_table.endswith("_companies") and keys & referenced_keys:
                return None
            for key in keys:
                del table[key]
            return len(keys)

        key_exists = (
            self._is_entity
            if "entity_name" in _PAYLOAD[target_table]
            else table.__contains__
        )
        if op == "insert" and (len(keys) < len(rows) or any(map(key_exists, keys))):
            return None
        if not all(self._is_good(target_table, row) for row in rows):
            return None
        for row in rows:
            table[row["row_id"]] = (
                row["row_id"],
                *(row[field] for field in _PAYLOAD[target_table]),
            )
        return len(keys)
