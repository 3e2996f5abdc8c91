"""Tests for language identification on held-out texts."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stakebook.llm import language
from stakebook.llm.language import (
    detect_languages,
    filter_by_language,
    train_language_filters,
)
from stakebook.llm.queries import language_id
from stakebook.llm.tables import read_documents
from tests.llm.corpus import (
    SYLLABLES,
    generate_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows, require_sample_data


@pytest.fixture(scope="module")
def labelled(documents):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    invalid_rows = [
        (900, None, "aa"),
        (901, "1 2 3", "digits"),
        (902, "unlabelled words", None),
    ]
    return documents(rows + invalid_rows + rows[:1] * 50)


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(labelled)


def test_held_out_accuracy_meets_threshold(spark):
    data_dir = require_sample_data("sf0.01")
    rows = (
        language_id(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, chance):
    rows = [
        (
            (n, generate_text(chance, 30, "cc"), "cc")
            if zlib.crc32(b"%d" % n) % 5 == 0
            else (n, "kalo", "aa")
        )
        for n in range(30)
    ]
    predictions_df = language_id(spark, write_documents(tmp_path, rows))
    assert set(collect_rows(predictions_df.select("held_out", "lang_pred"))) == {
        (True, "aa"),
        (False, "aa"),
    }


def test_every_edge_case_row_gets_a_prediction(documents, filters, chance):
    rows = generate_edge_case_rows(chance) + [
        (1, "2025-03-14 ... 100%"),
        (2, generate_text(chance, 5, "bb").upper()),
    ]
    predictions = collect_rows(detect_languages(documents(rows), filters))
    assert set(filters.languages) == set(SYLLABLES)
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert_same_rows(
        [(doc_id, lang == "und") for doc_id, lang, _ in predictions],
        [(doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows],
    )
    assert (1, "und", 0.0) in predictions and (2, "bb") in [
        row[:2] for row in predictions
    ]


def test_classifies_on_full_text_not_prefix(filters, chance):
    text = (
        f"{generate_text(chance, 20_000, 'aa')} {generate_text(chance, 30_000, 'cc')}"
    )
    assert filters.classify(text)[0] == "cc"


def test_corrects_for_false_positives_in_saturated_filters(labelled, filters, chance):
    saturated_filters = train_language_filters(labelled, slot_bits=12)
    assert (
        saturated_filters.false_positive_rates.max()
        > 0.2
        > 100 * filters.false_positive_rates.max()
    )
    unknown_lang_text = "".join(
        chr(0x4E00 + chance.randrange(20_000)) for _ in range(60_000)
    )
    assert saturated_filters.shares(unknown_lang_text) == pytest.approx(
        [0, 0, 0], abs=0.02
    )
    assert [
        saturated_filters.classify(generate_text(chance, 50, lang))[0]
        for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_supports_more_languages_than_fit_in_one_byte(documents, chance):
    def make_text(lang_index: int) -> str:
        return "".join(
            chr(0x4E00 + 10 * lang_index + chance.randrange(10)) for _ in range(200)
        )

    trained_filters = train_language_filters(
        documents((n, make_text(n), f"l{n}") for n in range(20))
    )
    assert [trained_filters.classify(make_text(n))[0] for n in range(20)] == [
        f"l{n}" for n in range(20)
    ]


def test_supports_more_languages_than_fit_in_one_in_memory_group(documents, chance):
    def make_text(lang_index: int) -> str:
        return "".join(
            chr(0x4E00 + 4 * lang_index + chance.randrange(4)) for _ in range(100)
        )

    lang_indices = range(language.LANGUAGES_PER_GROUP + 139)
    trained_filters = train_language_filters(
        documents((n, make_text(n), f"l{n}") for n in lang_indices), slot_bits=14
    )
    held_out_df = documents([*((n, make_text(n)) for n in lang_indices), (-1, "42")])
    assert len(trained_filters.languages) == language.LANGUAGES_PER_GROUP
    expected = [*((n, f"l{n}") for n in lang_indices), (-1, "und")]
    assert_same_rows(
        detect_languages(held_out_df, trained_filters).drop("score"), expected
    )
    assert_same_rows(
        filter_by_language(held_out_df, trained_filters),
        collect_rows(held_out_df.filter("doc_id >= 0")),
    )


def test_shares_match_exact_ngram_sets(labelled, filters, chance):
    def extract_ngrams(text: str) -> list[str]:
        letters = "".join(char if char.isalpha() else " " for char in text.lower())
        padded = f" {' '.join(letters.split())} "
        return [
            padded[i : i + n] for n in range(1, 6) for i in range(len(padded) - n + 1)
        ]

    ngram_counts = {lang: Counter() for lang in filters.languages}
    for text, lang in set(collect_rows(labelled.select("text", "lang").dropna())):
        ngram_counts.get(lang, Counter()).update(extract_ngrams(text))

    def contains_ngram(lang: str, ngram: str) -> bool:
        frequencies = {
            label: counts[ngram] / counts.total()
            for label, counts in ngram_counts.items()
        }
        return frequencies[lang] >= max(1e-6, 0.3 * max(frequencies.values()))

    for text in (
        f"{generate_text(chance, 9, lang)} {generate_text(chance, 3)} Zzq"
        for lang in SYLLABLES
    ):
        expected = [
            np.mean([contains_ngram(lang, ngram) for ngram in extract_ngrams(text)])
            for lang in ngram_counts
        ]
        assert filters.shares(text) == pytest.approx(expected, abs=1e-3)


def test_breaks_ties_by_training_document_count(documents):
    rows = [(1, "kalo", "few"), (2, "Kalo", "many"), (3, "KALO", "many")]
    assert train_language_filters(documents(rows)).classify("kalo") == ("many", 1.0)


def test_filter_drops_only_texts_matching_no_trained_language(
    documents, filters, chance
):
    valid_rows = [
        (1, generate_text(chance, 50, "aa"), "bb"),
        *[(None, generate_text(chance, 3, "cc"))] * 2,
    ]
    docs_df = documents(
        [*valid_rows, (7, None), (8, "?! 42"), (9, "完全不同的文字没有学过")]
    )
    assert_same_rows(
        filter_by_language(docs_df, filters),
        collect_rows(docs_df.filter("nvl(doc_id, 1) = 1")),
    )


def test_empty_training_set_predicts_und_and_keeps_texts_with_letters(
    documents, filters
):
    empty_filters = train_language_filters(documents([]))
    docs_df = documents([(1, "kalo"), (2, "42")])
    assert_same_rows(
        detect_languages(docs_df, empty_filters), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [
        row.doc_id for row in filter_by_language(docs_df, empty_filters).collect()
    ] == [1]
    assert detect_languages(documents([]), filters).isEmpty()
