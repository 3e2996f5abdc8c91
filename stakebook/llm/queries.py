"""Queries that run each operator on a full table in a data directory, with production settings.

The results are audit reports, with counts and digests in place of the operators' texts, token ids
or files. The SQL constants are DuckDB reference implementations that the tests compare against.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stakebook.llm import exact_dedup, language, linking, packing, secret_scan, sharding
from stakebook.llm.bottom_k import BottomK
from stakebook.llm.lm_scoring import score_documents
from stakebook.llm.mixing import SourceMix, cyclic_weights
from stakebook.llm.shingles import ShingleSimilarity
from stakebook.llm.tables import read_documents
from stakebook.llm.token_files import read_token_files, write_token_files
from stakebook.llm.tokens import vocabulary_path
from stakebook.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
TRAINING_MIX = SourceMix(cyclic_weights([1, 2, 3]), budget=1.0, max_repeats=3)


def cost_balanced_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    sequences = packing.pack(
        read_documents(spark, sf_dir), vocabulary_path(TOKENIZER_FILE)
    )
    return packing.explode_pieces(sequences).drop("token_ids")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of them; the rest are ``held_out``."""
    docs = read_documents(spark, sf_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    predictions = language.detect_languages(
        docs, language.train_language_filters(docs.filter(fold != 0))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a pattern-match hash."""
    scanner = secret_scan.SecretScanner(vocabulary_path(RANK_FILE))

    def count_kind(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    pattern_spans = f"filter(spans, s -> s.kind != '{secret_scan.RANDOM_KIND}')"
    return secret_scan.find_secrets(read_documents(spark, sf_dir), scanner).selectExpr(
        "doc_id",
        *map(count_kind, secret_scan.SECRET_PATTERNS),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        count_kind(secret_scan.RANDOM_KIND),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words ``taken`` per document, weighting sources 1, 2, 3, 1, ... in name order."""
    return TRAINING_MIX.copies(read_documents(spark, sf_dir)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def virtual_slot_shards(
    spark: SparkSession, sf_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and a position (``slot``) within it.

    Assignment depends on byte sizes, so a document's shard after scaling to 25 is not known in
    advance and ``grown_shard`` is null. The slot map is stored in ``map_dir``, which defaults to
    scratch space.
    """
    docs = read_documents(spark, sf_dir)
    return sharding.assign_shards(
        docs, 24, map_dir or new_scratch_path(spark)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


CONTENT_SORT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""


def content_sort_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, sf_dir), keep="largest"
    )


def addressable_tokens(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids, by default to scratch space, and summarize the written files."""
    token_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_documents(spark, sf_dir), token_dir, vocabulary_path(TOKENIZER_FILE)
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


BOTTOM_K_NEAR_DEDUP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 3], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a
    JOIN shingles b USING (shingle)
    JOIN sizes of_a ON of_a.doc_id = a.doc_id
    JOIN sizes of_b ON of_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, of_a.n_shingles, of_b.n_shingles
    HAVING 100 * count(*) >= 80 * (of_a.n_shingles + of_b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def bottom_k_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's connected component at 80% Jaccard similarity of 4-word shingles."""
    sketch = BottomK(ShingleSimilarity(width=4, percent=80))
    clusters = linking.cluster_near_duplicates(read_documents(spark, sf_dir), sketch)
    return clusters.withColumnRenamed("class_id", "component_id")


BACKOFF_LM_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, crc32_of_id % 5 = 1 AS held_out,
           list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '') AS words
    FROM (
        -- CRC-32, one bit at a time.
        SELECT *, xor(4294967295, list_reduce(
            flatten([[bit_of_byte::BIGINT FOR bit_of_byte IN
                          [(ascii(digit) >> place) & 1 FOR place IN range(8)]]
                     FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')]),
            lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
            4294967295)) AS crc32_of_id
        FROM documents
    )
),
tokens AS (
    SELECT doc_id, held_out, words[place] AS word,
           if(place > 1, words[place - 1], '') AS before,
           CASE WHEN place > 2 THEN words[place - 2] WHEN place = 2 THEN '' END AS earlier
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM split)
),
counted AS (
    SELECT doc_id, held_out, earlier,
           count_if(NOT held_out) OVER () AS total,
           (SELECT count(DISTINCT word) FROM tokens WHERE NOT held_out) AS different,
           count_if(NOT held_out) OVER (PARTITION BY word) AS of_word,
           count_if(NOT held_out) OVER (PARTITION BY before) AS after_one,
           count_if(NOT held_out) OVER (PARTITION BY before, word) AS of_pair,
           count_if(NOT held_out) OVER (PARTITION BY earlier, before) AS after_two,
           count_if(NOT held_out) OVER (PARTITION BY earlier, before, word) AS of_triple
    FROM tokens
),
smoothed AS (
    SELECT *, (of_word + 0.5e0) / (total + 0.5e0 * (different + 1)) AS alone,
           8 * greatest(after_one, 1) ** 0.75 AS spare_one,
           8 * greatest(after_two, 1) ** 0.75 AS spare_two,
           (of_pair + spare_one * alone) / (after_one + spare_one) AS given_one,
           (of_triple + spare_two * given_one) / (after_two + spare_two) AS given_two
    FROM counted
)
SELECT doc_id, held_out, count(*) AS n_tokens, CAST(count_if(of_word > 0) AS BIGINT) AS n_known,
       CAST(total AS BIGINT) AS train_tokens, fsum(log10(alone)) AS base_score,
       fsum(log10(if(earlier IS NULL, given_one, given_two))) AS score
FROM smoothed
GROUP BY doc_id, held_out, total
"""


def backoff_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's log10 probability with a trigram model fit on the 80% not ``held_out``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(
        read_documents(spark, sf_dir), ~fold.eqNullSafe(1)
    ).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
