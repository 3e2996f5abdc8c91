"""Tests for fuzzy matching of names that differ by a typo. All names are synthetic."""

import random
import string

from stakebook.plans.entities.resolution import _find_similar_names
from tests.support import assert_same_rows, collect_rows, traffic


def test_pairs_only_names_sharing_a_deletion_variant(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(2000)]
    unrelated_names = [" ".join(sorted(pair)) for pair in zip(words[::2], words[1::2])]
    typo_pairs = [
        ("ann lee", "anne lee"),
        ("bo kim", "kim zo"),
        ("jo sun", "josun"),
        ("amry", "mary"),
    ]
    # The extra pairs have the same words after deleting a letter from each name, but are two edits apart.
    keys = [
        *unrelated_names,
        *(key for pair in typo_pairs for key in pair),
        "ax b",
        "ba x",
        "am bz",
        "bm z",
    ]
    names_df = spark.createDataFrame(
        [("person", key) for key in keys], ["entity_kind", "name_key"]
    )
    with traffic(spark) as metrics:
        matches = collect_rows(
            _find_similar_names(names_df, 1)
            .filter("name_key < other_key")
            .drop("entity_kind")
        )
    assert_same_rows(matches, typo_pairs)
    assert 0 < metrics["shuffled"] < 20 * len(keys)
