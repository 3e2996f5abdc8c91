"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed as Parquet, so losing an executor recomputes at most one stage's tasks. Every stage
but the last returns input rows with all columns unchanged. Null text is treated as empty, null or
duplicate ids are allowed, and empty input produces empty output.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakebook import build_session
from stakebook.llm import exact_dedup, language, linking, packing
from stakebook.llm.bottom_k import BottomK
from stakebook.llm.queries import TOKENIZER_FILE, TRAINING_MIX
from stakebook.llm.tables import read_documents
from stakebook.llm.tokens import vocabulary_path
from stakebook.sources import files
from stakebook.sources.scratch import release_staged, scratch_scope, stage_result
from stakebook.sources.versions import draft_of, pin_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    Rows with a null or incorrect ``lang`` are classified by their text like any other row.
    """
    return language.filter_by_language(docs, language.train_language_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by 80% overlap in 5-word shingles and keep the smallest id per cluster.

    Documents without words never match another document. Duplicate rows are reduced to one.
    """
    return linking.drop_near_duplicates(docs, BottomK())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that every source, including null, meets its weight."""
    return TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each piece's token ids and sequence."""
    return packing.explode_pieces(packing.pack(docs, vocabulary_path(TOKENIZER_FILE)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def _write_and_reload(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not files.exists(spark, path):
        with scratch_scope(spark), draft_of(spark, path) as staging_path:
            compute().write.parquet(staging_path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, and return the last one's table.

    With ``output_dir``, each stage's table appears there whole or not at all, and a run that was
    stopped goes on after the last that appeared. A folder begun on other documents is refused.
    Without it, the tables go to scratch space, and each is freed once the next is written.
    """
    if output_dir:
        output_dir = files.qualify_path(spark, output_dir)
        pin_input(
            spark, output_dir, files.fingerprint(spark, [f"{sf_dir}/documents.parquet"])
        )
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        previous_docs = docs
        compute = partial(stage_fn, spark, docs, sf_dir)
        if output_dir:
            docs = _write_and_reload(spark, f"{output_dir}/{name}.parquet", compute)
        else:
            docs = stage_result(spark, compute)
            release_staged(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
