"""Test approximate queries and ML models against exact results or held-out data."""

import random
import string
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from stakebook import NotSettledError
from stakebook.functions.names import name_key
from stakebook.plain_sql import prepend_view_definitions
from stakebook.plans.control.stakes import approx_control_screen
from stakebook.plans.entities.resolution import entity_resolution
from stakebook.plans.holdings.shareholders import approx_widely_held
from stakebook.plans.holdings.valuation import (
    QUANTILES_PER_MILLE,
    approx_net_worth_quantiles,
)
from stakebook.plans.industries.totals import approx_industry_holders
from stakebook.plans.models import investors as investor_models
from stakebook.plans.models.classification import industry_prediction
from stakebook.plans.models.investors import investor_segments
from stakebook.plans.models.recommendations import holding_recommendations
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_lot_json,
    read_latest_table,
    collect_rows,
    require_sample_data,
    write_register,
)


@pytest.fixture
def data() -> str:
    return require_sample_data("sf0.01")


def compute_exact_rows(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(prepend_view_definitions(sql)).fetchall()


def test_approx_industry_holders_within_tolerance(spark, data):
    exact_rows = compute_exact_rows(
        data,
        """SELECT industry, count(DISTINCT company_id), count(DISTINCT owner_id)
           FROM long_lots JOIN companies USING (company_id) JOIN industries USING (company_id)
           GROUP BY ALL""",
    )
    estimates = sorted(collect_rows(approx_industry_holders(spark, data)))
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2] == pytest.approx(exact[2], rel=0.05, abs=2)


def test_approx_quantiles_within_rank_error(spark, data):
    rows = compute_exact_rows(
        data,
        """SELECT sum(shares * CAST(share_price AS DOUBLE))
           FROM long_lots JOIN share_prices USING (company_id) JOIN persons ON person_id = owner_id
           WHERE isfinite(share_price) GROUP BY person_id""",
    )
    net_worths = np.sort([net_worth for (net_worth,) in rows])
    quantiles = collect_rows(approx_net_worth_quantiles(spark, data))
    assert [row[:2] for row in quantiles] == [
        (q, len(net_worths)) for q in QUANTILES_PER_MILLE
    ]
    for per_mille, size, net_worth in quantiles:
        ranks = 1 + np.flatnonzero(np.isclose(net_worths, net_worth, rtol=1e-9, atol=0))
        assert np.abs(ranks - size * per_mille / 1000).min() <= size / 2000 + 1


def test_approx_widely_held_matches_exact_result(spark, data):
    expected = compute_exact_rows(
        data,
        """SELECT company_id, count(*) AS held, sum(count(*)) OVER () AS total
           FROM long_lots GROUP BY company_id QUALIFY 500 * held >= total""",
    )
    assert_same_rows(approx_widely_held(spark, data), expected)


def test_approx_control_screen_within_error_bound(spark, dirty_register):
    rows = compute_exact_rows(
        dirty_register,
        """SELECT person_id, company_id, sum(units) / 1e6
           FROM stakes JOIN persons ON person_id = owner_id GROUP BY ALL""",
    )
    exact = {row[:2]: row[2] for row in rows}
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(approx_control_screen(spark, dirty_register))
    }
    assert {pair for pair, percentage in exact.items() if percentage > 10.05} <= set(
        estimates
    )
    assert all(
        value > 10 and abs(value - exact[pair]) <= 0.05
        for pair, value in estimates.items()
    )


def test_segments_are_compact_and_converged(spark, data):
    rows = np.array([row[1:] for row in collect_rows(investor_segments(spark, data))])
    features = np.column_stack([np.log(rows[:, 0]), np.log(rows[:, 1]), rows[:, 2]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = rows[:, 3].astype(int)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95


def test_segmentation_raises_when_not_converged(spark, data, monkeypatch):
    monkeypatch.setattr(investor_models, "_SETTLED_MOVES", [100.0])
    monkeypatch.setattr(investor_models, "_SETTLED_SHARE", 1.0)
    with pytest.raises(NotSettledError):
        investor_segments(spark, data)


@pytest.mark.parametrize("investors", [0, 1, 3])
def test_segmentation_handles_few_identical_investors(spark, tmp_path, investors):
    person_ids = [f"p{i}" for i in range(investors)]
    folder = write_register(
        tmp_path,
        persons=[(person, person) for person in person_ids],
        share_prices=[("X", 0.5)],
        portfolios=[(person, [make_lot_json("X", 6)]) for person in person_ids],
    )
    assert_same_rows(
        investor_segments(spark, folder),
        [(person, 3.0, 1, 1.0, 0) for person in person_ids],
    )


def test_recommendations_outperform_popularity_baseline(spark, data, tmp_path):
    holdings = defaultdict(set)
    for person, company in compute_exact_rows(
        data,
        """SELECT person_id, company_id
           FROM holdings JOIN companies USING (company_id) JOIN persons ON person_id = owner_id""",
    ):
        holdings[person].add(company)
    holder_counts = Counter(
        company for companies in holdings.values() for company in companies
    )
    popular_companies = sorted(
        holder_counts, key=lambda company: (-holder_counts[company], company)
    )
    filings = compute_exact_rows(
        data, "SELECT owner_id, company_id FROM lot_filings WHERE shares > 0"
    )
    new_purchases = {
        (person, company)
        for person, company in filings
        if person in holdings
        and company in holder_counts
        and company not in holdings[person]
    }

    recommendations = defaultdict(list)
    for person, *rec in sorted(
        collect_rows(holding_recommendations(spark, data, tmp_path))
    ):
        recommendations[person].append(rec)
    assert set(recommendations) == set(holdings)
    for person, person_recs in recommendations.items():
        ranks, companies, scores = zip(*person_recs)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(companies) & set(holder_counts) - holdings[person]) == 10

    model_hits = sum(
        any(rec[1] == company for rec in recommendations[person])
        for person, company in new_purchases
    )
    baseline_hits = sum(
        company
        in [
            candidate
            for candidate in popular_companies
            if candidate not in holdings[person]
        ][:10]
        for person, company in new_purchases
    )
    evaluation_df = read_latest_table(spark, tmp_path, "evaluation")
    assert collect_rows(evaluation_df) == [
        (len(new_purchases), model_hits, baseline_hits)
    ]
    assert model_hits > baseline_hits


def test_recommendations_are_limited_to_eligible_companies(spark, tmp_path):
    folder = write_register(
        tmp_path,
        persons=[("p", "Pat"), ("q", "Quinn")],
        plain_companies=[(name, name, 10) for name in "XYZ"],
        portfolios=[
            ("p", [make_lot_json("X", 1), make_lot_json("Y", -1)]),
            ("q", [make_lot_json("X", 1), make_lot_json("Y", 1)]),
        ],
    )
    assert collect_rows(holding_recommendations(spark, folder).drop("score")) == [
        ("p", 1, "Y")
    ]


def test_industry_prediction_accuracy_is_well_above_chance(spark, data, tmp_path):
    labels = set(
        compute_exact_rows(data, "SELECT company_id, industry FROM industries")
    )
    rows = collect_rows(industry_prediction(spark, data, tmp_path))
    assert_same_rows(
        [row[:1] for row in rows],
        compute_exact_rows(data, "SELECT company_id FROM companies"),
    )
    assert all(row[3] is None if row[2] is None else 0 < row[3] <= 1 for row in rows)
    num_labelled = sum(row[1] for row in rows)
    num_correct = sum((row[0], row[2]) in labels for row in rows)
    assert collect_rows(read_latest_table(spark, tmp_path, "evaluation")) == [
        (num_labelled, num_correct, num_correct / num_labelled)
    ]
    assert num_correct >= 0.25 * num_labelled


@pytest.mark.parametrize(
    "own_labels", [None, ["ships", "own", "mine"]], ids=["none", "many"]
)
def test_industry_prediction_has_no_label_leakage(spark, tmp_path, own_labels):
    folder = write_register(
        tmp_path,
        board_companies=[(name, name, 10, ["p"]) for name in "ABCX"]
        + [("L", "Lone", 10, ["q"])],
        company_industries=[
            ("A", ["mills"]),
            ("B", ["mills"]),
            ("C", ["ships"]),
            ("L", ["lone"]),
            ("X", own_labels),
        ],
    )
    predictions = {
        row[0]: row[2:] for row in collect_rows(industry_prediction(spark, folder))
    }
    assert (predictions["X"], predictions["L"]) == (("mills", 1.0), (None, None))


def test_same_name_entities_merge_only_on_rare_shared_feature(spark, tmp_path):
    filler_ids = [f"n{i}" for i in range(1000)]
    folder = write_register(
        tmp_path,
        persons=[
            ("a1", "Zoë Ash"),
            ("a2", " ZOË  ASH"),
            ("a3", "zoë ash"),
            ("a4", "Zoë Ash"),
            ("b", "Other Name"),
            *((filler_id, filler_id) for filler_id in filler_ids),
        ],
        board_companies=[
            ("C1", "Mill & Co.", 10, ["a1", "a2"]),
            ("C2", "MILL CO", 10, ["a1"]),
        ],
        plain_companies=[
            ("C3", "Mill & Co.", 10),
            *((f"c{filler_id}", filler_id, 10) for filler_id in filler_ids),
        ],
        portfolios=[
            *(
                (owner, [make_lot_json("rare", 1), make_lot_json("big", 1)])
                for owner in ("a2", "a3", "b")
            ),
            *((owner, [make_lot_json("big", 1)]) for owner in ("a4", *filler_ids)),
        ],
    )
    resolved = {
        row[1]: row[3:] for row in collect_rows(entity_resolution(spark, folder))
    }
    assert len(resolved) == 2008
    assert [resolved[entity_id] for entity_id in ("a1", "a2", "a3")] == [
        ("a1", 3, "duplicate")
    ] * 3
    assert [resolved[entity_id] for entity_id in ("C1", "C2")] == [
        ("C1", 2, "duplicate")
    ] * 2
    assert [resolved[entity_id][2] for entity_id in ("a4", "C3", "b")] == [
        "namesake",
        "namesake",
        "unique",
    ]


def test_normalize_name_unifies_unicode_form_word_order_and_suffix_variants(spark):
    groups = [
        ["Zoë Ångström-Núñez", "nunez,  ZOE angstrom"],
        ["김민준 한", "한 김민준"],
        ["ガス Ｃｏ", "ガス Company"],
        ["Acme & Sons, Inc.", "ACME and Sons Incorporated"],
        ["Acme Sons Ltd"],
    ]
    rows = [
        (group_id, unicodedata.normalize(form, name))
        for group_id, names in enumerate(groups)
        for name in names
        for form in ("NFC", "NFD")
    ]
    keys = set(
        collect_rows(
            spark.createDataFrame(rows, ["id", "name"]).select("id", name_key("name"))
        )
    )
    assert len(keys) == len({key for _, key in keys}) == len(groups)


def test_entity_resolution_precision_and_recall_on_synthetic_duplicates(
    spark, tmp_path
):
    rng = random.Random(9)
    company_ids = [f"m{i}" for i in range(300)]

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def add_typo(name: str) -> str:
        pos = rng.randrange(2, 6)
        return name[:pos] + rng.choice(["", "x", name[pos] * 2]) + name[pos + 1 :]

    names = {
        f"p{n}": "Common Name" if n % 3 == 0 else f"{random_word()} {random_word()}"
        for n in range(600)
    }
    names |= {f"c{n}": f"{random_word()} Inc." for n in range(30)}
    holdings = {entity_id: rng.sample(company_ids, 8) for entity_id in names}
    duplicates = {
        f"{entity_id}d": entity_id
        for entity_id in [*list(names)[:90], *list(names)[-15:]]
    }
    for duplicate, original in duplicates.items():
        name = names[original]
        names[duplicate] = (
            name.replace("Inc.", "Incorporated")
            if duplicate[0] == "c"
            else add_typo(name)
        )
        holdings[duplicate] = holdings[original][:6] + rng.sample(company_ids, 2)
        # Add two hard negatives: one with the same name and one with the same portfolio.
        names[f"{original}n"], holdings[f"{original}n"] = name, rng.sample(
            company_ids, 8
        )
        names[f"{original}s"], holdings[f"{original}s"] = (
            random_word(),
            holdings[original],
        )
    folder = write_register(
        tmp_path,
        persons=[row for row in names.items() if row[0][0] == "p"],
        plain_companies=[(*row, 1) for row in names.items() if row[0][0] == "c"],
        portfolios=[
            (owner, [make_lot_json(company, 1) for company in companies])
            for owner, companies in holdings.items()
        ],
    )
    resolved_df = entity_resolution(spark, folder).select("entity_id", "resolved_id")
    merged_pairs = set(collect_rows(resolved_df.filter("entity_id != resolved_id")))
    true_positives = len(merged_pairs & duplicates.items())
    assert true_positives >= 0.98 * len(merged_pairs) and true_positives >= 0.98 * len(
        duplicates
    )


def test_entity_resolution_matches_typos_at_any_position_and_name_length(
    spark, tmp_path
):
    long_prefix = "Honourable " * 12
    pairs = [
        ("Catherine Jones", "Katherine Jones"),
        ("Anna Mc Donald", "Anna Mc Donalds"),
        (f"{long_prefix}Meier", f"{long_prefix}Meyer"),
        ("Li Wu", "Li Wuu"),
        ("Fund 2", "Fund 3"),
    ]
    names = {
        f"{side}{n}": name
        for n, pair in enumerate(pairs)
        for side, name in zip("ab", pair)
    }
    folder = write_register(
        tmp_path,
        persons=names.items(),
        portfolios=[
            (owner, [make_lot_json(f"m{owner[1]}{n}", 1) for n in range(6)])
            for owner in names
        ],
    )
    merged_df = entity_resolution(spark, folder).filter("entity_id != resolved_id")
    expected = [(f"b{i}", f"a{i}") for i in range(4)]
    assert_same_rows(merged_df.select("entity_id", "resolved_id"), expected)
