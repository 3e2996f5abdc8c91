"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored slot by
slot, one bit per language, so one lookup returns a bitmask of all the languages that contain an
n-gram. A text is assigned the language with the highest hit rate, after correcting for each
filter's false positive rate.

At most 512 filters (128 MB) are held in memory at once. Any remaining filters stay in a table,
and each additional group of filters requires another pass over the texts.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stakebook.llm.workers import apply_text_udf, ship_library, iter_text_blocks
from stakebook.operators.groups import broadcast_if_small, lookup_join
from stakebook.operators.ordered import Sliced
from stakebook.sources.scratch import release_staged, stage, stage_counted, stage_result

UNDETERMINED = "und"
LANGUAGES_PER_GROUP = 512

_MAX_NGRAM_LENGTH = 5
_SLOT_BITS = 21
_NUM_HASHES = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_SEPARATOR = ord(" ")
_WINDOW_SIZE = 1 << 16
_COUNT_BLOCK_BYTES = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _WORD_SEPARATOR for c in characters),
        np.uint32,
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes one window at a time, or nothing if the text has no letters."""
    codes = _build_case_fold_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    is_letter = codes != _WORD_SEPARATOR
    codes = codes[is_letter | np.append(True, is_letter[:-1])]
    for start in range(0, len(codes) - 1, _WINDOW_SIZE):
        window = codes[start : start + _WINDOW_SIZE + _MAX_NGRAM_LENGTH - 1].astype(
            np.uint64
        )
        hashes_by_order = [window * _HASH_MULTIPLIER]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes_by_order.append(
                (hashes_by_order[-1][:-1] + window[shift:]) * _HASH_MULTIPLIER
            )
        yield np.concatenate([hashes[:_WINDOW_SIZE] for hashes in hashes_by_order])


def _iter_bloom_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    for hash_idx in range(1, _NUM_HASHES + 1):
        yield (ngrams.view(np.int64) >> (64 - hash_idx * slot_bits)) & (
            (1 << slot_bits) - 1
        )


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters; bit ``i % 8`` of ``planes[i // 8, slot]`` is for ``languages[i]``.

    Languages are sorted by descending frequency, and ties go to the earlier one. If they do not
    fit in one group, ``rest`` holds the remaining filters as ``place, lang, bits`` rows.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    rest: DataFrame | None = None

    @property
    def slot_bits(self) -> int:
        return self.planes.shape[1].bit_length() - 1

    def shares(self, text: str) -> np.ndarray | None:
        """Estimate the fraction of the text's n-grams in each language, net of false positives."""
        hits, total = np.zeros((len(self.planes), 8)), 0
        for ngrams in _hash_ngrams(text):
            first_slots, second_slots = _iter_bloom_slots(ngrams, self.slot_bits)
            for counts, plane in zip(hits, self.planes):
                masks = plane.take(first_slots) & plane.take(second_slots)
                counts += np.bincount(masks, minlength=256) @ _BYTE_TO_BITS
            total += len(ngrams)
        if not total or not self.languages:
            return None
        hit_rates = hits.ravel()[: len(self.languages)] / total
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def classify(self, text: str) -> tuple[str, float]:
        scores = self.shares(text)
        if scores is None:
            return UNDETERMINED, 0.0
        return self.languages[scores.clip(0).argmax()], max(0.0, float(scores.max()))

    def predict(self, text: Column | str) -> Column:
        """Return a ``lang_pred, score`` struct for this group. Broadcasts 256 kB per language."""
        filters_bc = SparkSession.active().sparkContext.broadcast(
            replace(self, rest=None)
        )
        return apply_text_udf(
            lambda doc_text: filters_bc.value.classify(doc_text), _PREDICTION_TYPE, text
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
        for lang in block["lang"].unique():
            texts = block["text"].filter(pc.equal(block["lang"], lang)).to_pylist()
            if windows := [ngrams for text in texts for ngrams in _hash_ngrams(text)]:
                ngrams, counts = np.unique(np.concatenate(windows), return_counts=True)
                columns = [pa.repeat(lang, len(ngrams)), ngrams.view(np.int64), counts]
                yield pa.record_batch(columns, names=["lang", "gram", "uses"])


def _select_characteristic_ngrams(
    sample: DataFrame, min_frequency: float, min_share: float
) -> DataFrame:
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    counts = stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = stage(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
    return (
        lookup_join(counts, totals, "lang")
        .withColumn("frequency", col("uses") / col("total"))
        .filter(col("frequency") >= min_frequency)
        .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
        .filter(col("frequency") >= min_share * col("highest"))
        .select("lang", "gram")
    )


def _build_bloom_filters(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        for slots in _iter_bloom_slots(group["gram"].to_numpy(), slot_bits):
            bits[slots] = True
        return pa.table(
            {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    return ngrams.groupBy("lang").applyInArrow(build_filter, "lang string, bits binary")


def _load_first_filter_group(filters_df: DataFrame, slot_bits: int) -> LanguageFilters:
    """Collect the first group of filters, ordered by ``place``, into bit-sliced form."""
    min_rank, count = filters_df.agg(F.min("place"), F.count("*")).first()
    in_group = col("place") < (min_rank or 0) + LANGUAGES_PER_GROUP
    filters = {
        lang: bits for _, lang, bits in sorted(filters_df.filter(in_group).collect())
    }
    planes = np.zeros(((len(filters) + 7) // 8, 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for lang_idx, packed in enumerate(filters.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[lang_idx // 8] |= bits << (lang_idx % 8)
        fill_ratios[lang_idx] = bits.mean()
    remaining_df = filters_df.filter(~in_group) if count > LANGUAGES_PER_GROUP else None
    return LanguageFilters(
        tuple(filters), planes, fill_ratios**_NUM_HASHES, remaining_df
    )


def train_language_filters(
    labelled_df: DataFrame,
    sample_texts: int = 2000,
    min_frequency: float = 1e-6,
    min_share: float = 0.3,
    slot_bits: int = _SLOT_BITS,
) -> LanguageFilters:
    """Train one Bloom filter per language from the rows with non-null ``text`` and ``lang``.

    About ``sample_texts`` distinct texts per language are sampled by hash, so duplicates count
    once. An n-gram is added to a filter if its relative frequency in the language's sample is at
    least ``min_frequency``, which bounds the number of entries, and at least ``min_share`` of its
    frequency in any other language, which excludes quoted foreign text. Languages whose texts have
    no letters are skipped. There is no limit on the number of languages.
    """
    spark = labelled_df.sparkSession
    ship_library(spark)
    train_df = labelled_df.selectExpr("string(lang) AS lang", "text").dropna()
    train_df = train_df.withColumn("hash", xxhash64("text"))

    def build_ranked_filters() -> DataFrame:
        text_counts = train_df.groupBy("lang").agg(
            approx_count_distinct("hash").alias("texts")
        )
        text_counts = broadcast_if_small(*stage_counted(text_counts))
        sample = (
            lookup_join(train_df, text_counts, "lang")
            .filter(pmod("hash", greatest("texts", lit(1))) < sample_texts)
            .select("lang", "text")
            .distinct()
        )
        filters = stage(
            _build_bloom_filters(
                _select_characteristic_ngrams(sample, min_frequency, min_share),
                slot_bits,
            )
        )
        keyed_df = filters.join(text_counts, "lang").withColumn("rarity", -col("texts"))
        ranked = Sliced.cut(keyed_df, [], ["rarity", "lang"]).running_sum(place=lit(1))
        return ranked.select("place", "lang", "bits")

    return _load_first_filter_group(
        stage_result(spark, build_ranked_filters), slot_bits
    )


def _with_best_prediction(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``best`` prediction across all groups."""
    best_df = staged = docs.select(
        struct("*").alias("row"), filters.predict("text").alias("best")
    )
    while filters.rest is not None:
        previous, staged = staged, stage(best_df)
        release_staged(previous)
        filters = _load_first_filter_group(filters.rest, filters.slot_bits)
        candidates = staged.withColumn("rival", filters.predict("row.text"))
        best_df = candidates.selectExpr(
            "row", "if(rival.score > best.score, rival, best) AS best"
        )
    return best_df


def detect_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, based only on its full text.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the language. Texts that
    are null or have no letters get ``und`` and 0, as do all texts if no language was trained. Ties
    go to the language with more labelled texts. Duplicate rows and null ids each get a prediction.
    """
    return _with_best_prediction(docs.select("doc_id", "text"), filters).select(
        "row.doc_id", "best.*"
    )


def filter_by_language(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows of ``docs`` that are written in one of the trained languages.

    Texts without letters are always dropped. If no language was trained, all other texts are kept.
    Rows are evaluated independently, including duplicates, and all columns are preserved.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("best.lang_pred") != UNDETERMINED) & (
        col("best.score") >= min_score
    )
    return _with_best_prediction(docs, filters).filter(is_known).select("row.*")
