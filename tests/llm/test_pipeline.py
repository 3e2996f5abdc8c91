"""Test each stage of the corpus pipeline on a corpus with injected bad records."""

from collections import Counter

import pytest

import corpus_pipeline
from stakebook import OutputConflictError
from stakebook.sources.scratch import stage
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    token_ids,
    write_documents,
)
from tests.support import collect_rows


def test_each_stage_removes_only_the_expected_rows(spark, documents, chance):
    clean = [
        (
            n,
            generate_text(chance, 120, lang),
            lang,
            chance.choice(["web", "web", "books", None]),
        )
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [
        (60, generate_text(chance, 30_000), None, "web"),
        (None, generate_text(chance, 50), "bb", "books"),
    ]
    unknown_language = [
        (100, None, "aa"),
        (101, ""),
        (102, "404 - 500"),
        (103, "完全不同的文字没有学过"),
    ]
    exact_duplicates = [(-1, clean[0][1].upper(), "aa"), (-2, clean[1][1]), clean[2]]
    near_duplicates = [
        (200 + n, replace_random_words(chance, clean[4][1], 1), "aa", "web")
        for n in range(5)
    ]
    docs = documents(clean + unknown_language + exact_duplicates + near_duplicates)
    input_rows = set(map(repr, collect_rows(docs)))

    id_counts = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, step in filters:
        columns = docs.columns
        docs = stage(step(spark, docs, "unused"))
        rows = collect_rows(docs)
        assert docs.columns == columns and set(map(repr, rows)) <= input_rows
        id_counts[name] = Counter(row[0] for row in rows)
    assert id_counts["language_id"] == Counter(
        row[0] for row in clean + exact_duplicates + near_duplicates
    )
    assert id_counts["exact_dedup"] == Counter(
        row[0] for row in clean + near_duplicates
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean)
    assert {id_counts["mixing"][row[0]] for row in clean if row[3] is None} == {3}
    assert {id_counts["mixing"][row[0]] for row in clean if row[3] == "web"} == {0, 1}

    token_counts = Counter()
    for piece in pack(spark, docs, "unused").collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == Counter(
        {n: id_counts["mixing"][n] * len(token_ids(text)) for n, text, *_ in clean}
    )


def test_pipeline_resumes_after_crash_on_empty_corpus(spark, tmp_path, monkeypatch):
    source = write_documents(tmp_path / "in", [])
    output = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def crash(*_):
        raise OSError("made-up crash")

    failing_stages = [(name, crash) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError, match="made-up"):
        corpus_pipeline.run(spark, source, output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert corpus_pipeline.run(spark, source, output).isEmpty()
    with pytest.raises(OutputConflictError):
        corpus_pipeline.run(spark, write_documents(tmp_path / "other", []), output)


def test_pipeline_packs_single_document(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_documents(tmp_path, [(1, "kalo mina", "aa", "web")])
    )
    assert collect_rows(pieces.select("doc_id", "length")) == [
        (1, len(token_ids("kalo mina")))
    ]
