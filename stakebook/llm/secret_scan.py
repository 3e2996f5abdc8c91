"""Detect credentials in text using known patterns and a characters-per-token heuristic.

A vocabulary trained on natural language averages three or four characters per token on words,
names and code, but only one or two on a random key. Digests and generated identifiers are just as
random but harmless, so they are excluded by an allowlist first.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from stakebook.llm.workers import apply_text_udf

RANDOM_KIND = "random"

# Known secret formats: kind -> (regex whose first group captures the secret, minimum length).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}

# Strings that look random but are not sensitive.
_WORD_PATTERN = "(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z]))"
_ALLOWLIST_PATTERNS = {
    "hex digest": "|".join(
        f"(?:0x)?[0-9a-fA-F]{{{n}}}" for n in (32, 40, 56, 64, 96, 128)
    ),
    "named digest": "(?i:md5|sha-?(?:1|224|256|384|512))[-_].+",
    "content address": "Qm[1-9A-HJ-NP-Za-km-z]{44}|baf[a-z2-7]{56}",
    "UUID": "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": "[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "object id": "[0-9a-f]{24}",
    "number or time": "[0-9TZ+/_-]+",
    "name in code": f"(?![A-Z]?[a-z]+$|[A-Z]+$)(?:{_WORD_PATTERN}*+[0-9]{{0,8}}+(?:[+/_-]++|$))++",
}
_IS_ALLOWLISTED = re.compile(
    "|".join(f"(?:{pattern})" for pattern in _ALLOWLIST_PATTERNS.values())
).fullmatch

# The pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_KEY_CHARACTERS = "A-Za-z0-9+/_-"
_ACCENTED_LETTERS = "À-ɏ"
# BPE merging is quadratic in the length of a run, so long runs are tokenized in chunks.
_RUN_CHUNK_SIZE = 512
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@lru_cache(maxsize=1)
def _load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        path, pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for known secret patterns and random-looking strings.

    A run of at least ``min_length`` key characters is flagged as random if it averages fewer than
    ``max_ratio`` characters per token. ``vocabulary_path`` is a tiktoken rank file that must be
    readable from the executors.
    """

    vocabulary_path: str
    min_length: int = 20
    max_ratio: float = 1.8

    def characters_per_token(self, candidate: str) -> float:
        # Vocabularies contain few uppercase words, so all-caps text would otherwise look random.
        candidate = (
            candidate.lower()
            if candidate.isalpha() and candidate.isupper()
            else candidate
        )
        encode = _load_encoding(self.vocabulary_path).encode_ordinary
        chunks = (
            candidate[i : i + _RUN_CHUNK_SIZE]
            for i in range(0, len(candidate), _RUN_CHUNK_SIZE)
        )
        return len(candidate) / sum(len(encode(chunk)) for chunk in chunks)

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return all findings sorted by start, then ``SECRET_PATTERNS`` order, random strings last.

        An assignment span starts at its keyword, or at the assigned value if ``values_only``.
        """
        findings = [
            Span(kind, *match.span(1 if values_only else 0))
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        findings += [
            span for span in self._random(text) if 0 in covered[span.start : span.end]
        ]
        return sorted(findings, key=lambda span: span.start)

    def redacted(self, text: str, mask: str) -> str:
        """Replace each secret value with ``mask``, merging overlapping spans into one."""
        parts, cursor = [], 0
        for _, start, end in self.spans(text, values_only=True):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _random(self, text: str) -> Iterator[Span]:
        adjacent_char = f"[{_ACCENTED_LETTERS}{_KEY_CHARACTERS}]"
        run_pattern = f"(?<!{adjacent_char})([{_KEY_CHARACTERS}]{{{self.min_length},}}+)(?!{adjacent_char})"
        for match in re.finditer(f"{run_pattern}(?:==?(?!{adjacent_char}))?", text):
            if (
                not _IS_ALLOWLISTED(match[1])
                and self.characters_per_token(match[1]) < self.max_ratio
            ):
                yield Span(RANDOM_KIND, *match.span())


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id, spans`` for every row; a span is ``kind, start, end`` in code points.

    Matches of different patterns may overlap. A random string is reported unless pattern matches
    fully cover it. A null, empty or secret-free text yields an empty list. Texts are never
    truncated, duplicate rows and null ids each get a result, and other columns are ignored.
    """
    return docs.select(
        "doc_id", apply_text_udf(scanner.spans, _SPANS_TYPE, "text").alias("spans")
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[secret]"
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, preserving any keyword before it.

    Null texts stay null, all rows and other columns are kept, and empty input stays empty.
    """
    redacted_text = apply_text_udf(
        lambda text: scanner.redacted(text, mask), pa.string(), "text"
    )
    return docs.withColumn("text", when(isnotnull("text"), redacted_text))
