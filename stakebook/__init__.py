"""Ownership analytics and validated writes for a share register, on Apache Spark."""

from stakebook.errors import (
    IntegrityError,
    NotSettledError,
    OutputConflictError,
    UnreadableTextError,
)
from stakebook.session import build_session
from stakebook.sources.register import Register

__all__ = [
    "IntegrityError",
    "NotSettledError",
    "OutputConflictError",
    "Register",
    "UnreadableTextError",
    "build_session",
]
