"""Tests that hard negative mining matches brute-force scoring and pruning never drops a match."""

import math
from itertools import starmap
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stakebook.llm import hard_negatives, inner_products
from stakebook.llm.hard_negatives import HardNegativeMiner
from stakebook.llm.inner_products import ProbeBatch, build_buckets
from tests.support import assert_same_rows, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def create_embeddings_df(spark, rows):
    clashing_names = (
        "row vector length anchor probe score rank least most stripe block".split()
    )
    return spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(
        {n: lit(n) for n in clashing_names}
    )


def reference_triples(rows: list[tuple], every: int) -> list[tuple]:
    vectors = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            entry = label, [math.floor(256 * x) for x in embedding]
            vectors[vec_id] = min(entry, vectors.get(vec_id, entry))
    triples = []
    for anchor_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        anchor_label, anchor_vector = vectors[anchor_id]
        ranked = sorted(
            (
                -sum(starmap(mul, zip(anchor_vector, vector))),
                other_id,
                label == anchor_label,
            )
            for other_id, (label, vector) in vectors.items()
            if other_id != anchor_id
        )
        for pos_score, pos_id in [
            (-score, other_id) for score, other_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (-score, other_id)
                for score, other_id, same_label in ranked
                if not same_label
            ]
            hard_negs = [
                neg
                for neg in negatives
                if 50 * pos_score <= 100 * neg[0] <= 95 * pos_score
            ][:3]
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id) in enumerate(hard_negs, 1)
            ]
    return triples


def make_arrow_table(vectors: np.ndarray, **columns) -> pa.Table:
    ids = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    default_columns = {"vec_id": ids, "label": ids, "probe": ids, "length": norms}
    return pa.table({"vector": vectors.tolist(), **default_columns, **columns})


@pytest.mark.parametrize(
    "dimensions, spread", [(3, 1.5), (24, 0.0)], ids=["skewed", "even"]
)
def test_triples_match_brute_force(spark, chance, monkeypatch, dimensions, spread):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 64 * 90)

    def sample_vector() -> list[float]:
        scale = chance.lognormvariate(-1, spread)
        return [chance.gauss(0, scale) for _ in range(dimensions)]

    shared_vector = sample_vector()
    rows = [
        (n, shared_vector if n % 3 == 0 else sample_vector(), chance.randrange(4))
        for n in range(900)
    ]
    rows += [
        (-10, None, 1),
        (-20, sample_vector(), None),
        (None, sample_vector(), 1),
        (-30, [0.5, None], 1),
    ]
    rows += [
        (-40, [math.nan, 1.0], 1),
        (-50, [1.0, -math.inf], 2),
        (-60, [], 2),
        (-70, [0.9], 3),
    ]
    rows += [
        (-80, [0.0] * dimensions, 0),
        (-90, sample_vector(), 77),
        (10, sample_vector(), 0),
        rows[20],
    ]
    rows += [(-100, [1.0], 78), (-101, [-1.0], 78), (2**63 - 1, sample_vector(), 1)]
    triples_df = HardNegativeMiner().mine(
        create_embeddings_df(spark, rows), col("vec_id") % 10 == 0
    )
    expected = reference_triples(rows, every=10)
    assert len(expected) > 500
    assert_same_rows(triples_df, expected)


def test_score_bounds_are_inclusive_beyond_double_precision(spark):
    anchor_x = 2**29 + 1
    coords_by_id = {1: (100, 0), 2: (95, 0), 3: (95, 1), 4: (50, 0), 5: (50, -1)}
    rows = [(0, [anchor_x / 256, 1 / 256], 0)]
    rows += [
        (n, [2**22 * x / 256, y / 256], int(n > 1))
        for n, (x, y) in coords_by_id.items()
    ]
    triples = sorted(
        collect_rows(
            HardNegativeMiner().mine(
                create_embeddings_df(spark, rows), col("vec_id") == 0
            )
        )
    )
    score_unit = anchor_x * 2**22
    assert triples == [
        (0, 1, 1, 2, 100 * score_unit, 95 * score_unit),
        (0, 1, 2, 4, 100 * score_unit, 50 * score_unit),
    ]
    with pytest.raises(ValueError, match="64 bits"):
        HardNegativeMiner().mine(
            create_embeddings_df(spark, [(0, [1e300], 0)]), lit(True)
        )


@pytest.mark.parametrize("quantile, most_left", [(0.999, 0.02), (0.9, 0.5), (0.2, 1.0)])
def test_coordinate_pruning_has_full_recall_and_few_false_positives(
    quantile, most_left
):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(4000, 4)) * rng.lognormal(4, 0.4, (4000, 1))).astype(
        int
    )
    vectors[7] = 0
    scores = vectors[:100] @ vectors.T
    thresholds = np.quantile(scores, quantile, axis=1).astype(int)
    probes = ProbeBatch(
        make_arrow_table(vectors[:100], least=thresholds, most=thresholds), 4, k=1
    )
    candidate_mask = np.zeros(scores.shape, bool)
    for bucket in build_buckets(make_arrow_table(vectors), 4):
        candidate_mask[:, bucket.ids] = bucket.candidates(probes)
    assert candidate_mask[scores >= thresholds[:, None]].all()
    norm_bound_mask = (
        np.outer(probes.lengths, np.linalg.norm(vectors, axis=1)) >= thresholds[:, None]
    )
    assert candidate_mask.mean() < min(most_left, norm_bound_mask.mean())


def test_low_norm_stripes_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 64 * 100)
    rows = [(n, [0.99**n, 0.5 * 0.99**n], n % 2) for n in range(1000)]
    tile_counts = []
    original_stage_counted = inner_products.stage_counted

    def spy_stage_counted(df):
        staged_df, count = original_stage_counted(df)
        tile_counts.append(count if df.columns == ["stripe", "block"] else 0)
        return staged_df, count

    monkeypatch.setattr(inner_products, "stage_counted", spy_stage_counted)
    triples_df = HardNegativeMiner().mine(
        create_embeddings_df(spark, rows), col("vec_id") == 0
    )
    assert_same_rows(triples_df, reference_triples(rows, every=1000))
    assert sum(tile_counts) == 2


def test_empty_input_or_no_anchors_returns_no_triples(spark):
    assert (
        HardNegativeMiner().mine(create_embeddings_df(spark, []), lit(True)).isEmpty()
    )
    assert (
        HardNegativeMiner()
        .mine(create_embeddings_df(spark, [(1, [1.0], 0)]), lit(None).cast("boolean"))
        .isEmpty()
    )
