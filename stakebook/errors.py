"""Errors that callers are expected to handle."""


class NotSettledError(RuntimeError):
    """An iterative computation did not converge."""


class OutputConflictError(RuntimeError):
    """The output directory contains data that this run must not overwrite or add to."""


class UnreadableTextError(ValueError):
    """The text being imported is not in the expected format."""


class IntegrityError(ValueError):
    """An entire write was rejected because at least one row violates an integrity rule."""

    def __init__(self, table: str, rows_by_rule: dict[str, int]):
        self.table = table
        self.rows_by_rule = rows_by_rule
        violations = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(rows_by_rule.items())
        )
        super().__init__(f"write to {table} refused; rows break: {violations}")
