"""Prefilter rows with a Bloom filter on the join keys before a shuffle.

The filter is bounded in size and broadcast. It has no false negatives and a false positive rate of
a few percent. That rate rises beyond roughly ten million keys, which affects performance but not
correctness, because exact results always come from a subsequent join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from stakebook.operators.groups import lookup_join
from stakebook.sources.scratch import stage, stage_counted

MOST_WORDS = 1 << 20
_KEYS_PER_WORD = 8


def _place(key: Sequence[str], size: int) -> tuple[Column, Column]:
    """Return a key's word index in a filter of ``size`` words, and its mask of up to four bits."""
    hash_sql = f"xxhash64({', '.join(f'string({name})' for name in key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    return expr(f"pmod(shiftright({hash_sql}, 24), {size})"), expr(
        " | ".join(bit_exprs)
    )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over ``keys``, stored as up to ``size`` staged 64-bit ``words``."""

    keys: DataFrame
    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, count: int | None = None) -> "Sieve":
        """Build a Bloom filter from ``keys``, staging them first unless ``count`` is given."""
        if count is None:
            keys, count = stage_counted(keys)
        size = min(count // _KEYS_PER_WORD + 1, MOST_WORDS)
        word_index, mask = _place(keys.columns, size)
        words = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        return cls(keys, stage(words), size)

    def flag(self, rows: DataFrame, flag_col: str, *key: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is false only if ``key`` is definitely not in the set."""
        word_index, mask = _place(key, self.size)
        joined = rows.withColumn("_word", word_index).join(
            broadcast(self.words), "_word", "left"
        )
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.select(*rows.columns, might_contain.alias(flag_col))

    def sift(self, rows: DataFrame, *key: str) -> DataFrame:
        """Return rows whose ``key`` is in the set, plus false positives, without a shuffle."""
        return self.flag(rows, "_passes", *key).filter("_passes").drop("_passes")

    def matching(self, rows: DataFrame, *key: str) -> DataFrame:
        """Return exactly the rows whose ``key`` is in the set, like a semi join."""
        matched = lookup_join(
            self.sift(rows, *key), self.keys.toDF(*key), list(key), "left_semi"
        )
        return matched.select(rows.columns)

    def rather_than(self, excluded: "Sieve", rows: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose ``key`` is not in ``excluded``, like an anti join.

        Each row's key must be in exactly one of the two sets. Regardless of set size, only rows
        that pass both Bloom filters are shuffled.
        """
        flagged = excluded.flag(self.sift(rows, *key), "_in_doubt", *key)
        verified = lookup_join(
            flagged.filter("_in_doubt"),
            excluded.keys.toDF(*key),
            list(key),
            "left_anti",
        )
        return flagged.filter("NOT _in_doubt").unionByName(verified).drop("_in_doubt")
