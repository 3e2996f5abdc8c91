"""Document scoring with an n-gram language model trained on the corpus itself.

The model holds every n-gram of the training texts, so it grows with the corpus and is never loaded
on a single machine. Texts are tokenised once, in blocks. Each block fetches the corpus-wide counts
of its own n-grams (``tallies``), builds the part of the automaton reachable from its texts
(``backoff``), and scores them. Words are keyed by their bytes, and longer n-grams by a 64-bit hash.

The hashes take over three times the space of the text, so they are aggregated in a few *waves*,
one per hash range, and each wave's shuffle files are removed before the next begins.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from stakebook.llm import tallies
from stakebook.llm.backoff import BackoffAutomaton, Ngrams, Smoothing, ngram_hashes
from stakebook.llm.tables import or_empty
from stakebook.llm.workers import ship_library, iter_text_blocks
from stakebook.operators.groups import union_all
from stakebook.session import session_setting
from stakebook.sources.scratch import stage, stage_with_metrics, stage_result

BLOCK_BYTES = 6 << 20
SHARD_ENTRIES = 2_000_000
WAVES = 3

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_BLOCKS_SCHEMA = """doc_ids array<long>, trained array<boolean>, lengths array<long>,
             words binary, tokens binary, n_words long, n_tokens long"""
_SCORES_SCHEMA = """doc_id long, trained boolean, n_tokens long, n_known long,
             base_score double, score double"""
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet buffers 100 rows (whole blocks here) before checking the row group size.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its vocabulary and its dictionary-encoded texts."""
    for docs in iter_text_blocks(batches, block_bytes):
        texts = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"]))
        terminated = pc.if_else(
            pc.equal(texts, ""),
            _END_TOKEN,
            pc.binary_join_element_wise(texts, _END_TOKEN, " "),
        )
        tokens = pc.ascii_split_whitespace(terminated)
        encoded = tokens.flatten().dictionary_encode()
        vocab = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        doc_columns = (
            docs["doc_id"],
            docs["trained"],
            tokens.value_lengths().cast(pa.int64()),
        )
        columns = [
            *(
                pa.ListArray.from_arrays([0, len(docs)], column)
                for column in doc_columns
            ),
            pc.binary_join(vocab, " ").cast(pa.binary()),
            tallies.encode_varints(
                encoded.indices.to_numpy(), np.array([0, len(encoded)])
            ),
            [len(encoded.dictionary)],
            [len(encoded)],
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _BLOCKS_SCHEMA.split(",")]
        )


class _Block:
    """A decoded row of the tokenised blocks table."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.trained = row["trained"].flatten()
        self.lengths = row["lengths"].flatten().to_numpy()
        self.tokens = tallies.decode_varints(row["tokens"])[0].view(np.int64)
        self.counted = np.repeat(
            self.trained.to_numpy(zero_copy_only=False), self.lengths
        )
        self.end = self.tokens[-1]
        self.words = tallies.words_in(row["words"])
        word_bytes = row["words"][0].as_py().split(b" ")
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    def word_pieces(self, n_shards: int) -> pa.RecordBatch:
        sort_idx = np.argsort(self.hashes, stable=True)
        counts = np.bincount(self.tokens[self.counted], minlength=len(sort_idx))[
            sort_idx
        ]
        words = self.words.take(sort_idx)
        return tallies.word_pieces(
            self.number, words, self.hashes[sort_idx], counts, n_shards
        )

    def ngram_pieces(self, n_shards: int, order: int, wave: int) -> pa.RecordBatch:
        levels = ngram_hashes(self.tokens, self.hashes, self.end, order)
        positions, hashes = map(np.concatenate, zip(*levels))
        wave_idx = np.flatnonzero(tallies.assign_hash_ranges(hashes, WAVES) == wave)
        unique_hashes, counts = np.unique(hashes[wave_idx], return_counts=True)
        held_out = np.sort(hashes[wave_idx[~self.counted[positions[wave_idx]]]])
        counts -= np.bincount(
            np.searchsorted(unique_hashes, held_out), minlength=len(unique_hashes)
        )
        return tallies.build_hash_pieces(self.number, unique_hashes, counts, n_shards)

    def scores(
        self, global_counts: np.ndarray, smoothing: Smoothing, *corpus_stats: int
    ) -> pa.Table:
        """Score the block. ``global_counts`` covers words, then longer n-grams, in hash order."""
        ngrams = Ngrams.of(
            self.tokens, self.counted, self.hashes, self.end, smoothing.order
        )
        totals = np.empty(len(ngrams.hashes))
        n_words = len(self.words)
        totals[np.argsort(self.hashes, stable=True)] = global_counts[:n_words]
        totals[n_words:] = global_counts[n_words:][
            np.unique(ngrams.hashes[n_words:], return_inverse=True)[1]
        ]
        automaton = BackoffAutomaton(ngrams, totals, self.end, smoothing, *corpus_stats)
        starts = np.cumsum(self.lengths) - self.lengths
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "trained": self.trained,
                "n_tokens": self.lengths,
                "n_known": np.add.reduceat(
                    totals[self.tokens] > 0, starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    automaton.without_context(self.tokens), starts
                ),
                "score": np.add.reduceat(automaton.traverse(self.tokens), starts),
            }
        )


def _shard_blocks(
    blocks: DataFrame, shard_fn: Callable[..., pa.RecordBatch], n_entries: int
) -> DataFrame:
    n_shards = math.ceil(n_entries / SHARD_ENTRIES)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                shard_fn(_Block(batch[i : i + 1]), n_shards) for i in range(len(batch))
            )

    return blocks.mapInArrow(shard_batches, tallies.PIECES_SCHEMA)


def _compute_scores(
    rows: DataFrame, smoothing: Smoothing, block_bytes: int
) -> DataFrame:
    blocks = rows.mapInArrow(
        lambda batches: _tokenize_blocks(batches, block_bytes), _BLOCKS_SCHEMA
    )
    blocks = stage(
        blocks.withColumn("block", monotonically_increasing_id()),
        _LARGE_ROW_WRITE_OPTIONS,
    )
    train_lengths = (
        "zip_with(lengths, trained, (tokens, counts) -> if(counts, tokens, 0))"
    )
    size_exprs = (
        "n_words",
        "n_tokens",
        f"aggregate({train_lengths}, 0L, (total, tokens) -> total + tokens)",
    )
    n_words, n_tokens, train_tokens = blocks.selectExpr(
        *(f"nvl(sum({expr}), 0)" for expr in size_exprs)
    ).first()

    def count_wave_ngrams(wave: int) -> DataFrame:
        shard_fn = partial(_Block.ngram_pieces, order=smoothing.order, wave=wave)
        pieces = _shard_blocks(blocks, shard_fn, n_tokens * (smoothing.order - 1))
        return stage(
            tallies.aggregate_piece_counts(pieces, tallies.hashes_in),
            _LARGE_ROW_WRITE_OPTIONS,
        )

    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        word_counts, metrics = stage_with_metrics(
            tallies.aggregate_piece_counts(
                _shard_blocks(blocks, _Block.word_pieces, n_words), tallies.words_in
            ),
            found=F.sum("found"),
        )
        count_dfs = [word_counts, *map(count_wave_ngrams, range(WAVES))]
    corpus_stats = train_tokens, metrics["found"] or 0
    global_counts = union_all(
        df.withColumn("sent", lit(i)) for i, df in enumerate(count_dfs)
    )

    def score_block(block: pa.Table, pieces: pa.Table) -> pa.Table:
        sorted_pieces = pieces.sort_by([("sent", "ascending"), ("shard", "ascending")])
        totals, _ = tallies.decode_varints(sorted_pieces["totals"])
        return _Block(block.to_batches()[0]).scores(totals, smoothing, *corpus_stats)

    scores = (
        blocks.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, trained, n_tokens, n_known, base_score, score, train_tokens`` for every row.

    The model is trained on the rows where ``train_filter`` is true; to score a crawl against a
    trusted corpus, pass both and flag the latter. ``score`` is the log10 probability of the full
    text, and ``base_score`` is its unigram equivalent. Texts are split on ASCII whitespace, with
    A-Z lowercased and an end-of-text token appended. A token is known if it occurs in training.

    A null or blank text has only the end-of-text token. Duplicate rows are each counted and scored,
    regardless of id. With no training rows, all scores are 0. Other columns are ignored, empty
    input gives empty output, and ``block_bytes`` does not affect the result.
    """
    ship_library(docs.sparkSession)
    input_df = docs.select(
        col("doc_id").cast("long"),
        or_empty("text").alias("text"),
        train_filter.eqNullSafe(True).alias("trained"),
    )
    return stage_result(
        docs.sparkSession, lambda: _compute_scores(input_df, smoothing, block_bytes)
    )


def perplexity(score: str = "score") -> Column:
    """Convert a score column to per-token perplexity, which is comparable across text lengths."""
    return F.pow(10, -col(score) / col("n_tokens"))
