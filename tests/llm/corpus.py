"""Small test corpora and pure-Python reference implementations of the operators.

All texts are synthetic.
"""

import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from stakebook.llm.queries import TOKENIZER_FILE
from stakebook.llm.tokens import vocabulary_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = """
    row row_key row_id content lead bytes part key parts first run count size origin lot rate seed
    copies target weight found score spans summary nth kept class_id shard virtual_slot start
    length word bits text_hash a.b back`tick
""".split()

SYLLABLES = {
    "aa": "ka lo mi na pu ti wa hu le".split(),
    "bb": "stor berg schn krü öst ach zwe pf ung".split(),
    "cc": "да но ве при ст ка жи ло ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Zoë İstanbul ΣΟΦΟΣ ß 中文 😀 e\u0301 \u0301a",
    "no\u00a0break\u2003em\x85next\x1cfile\x00nul",
    "it's <|endoftext|> 12,5%'ll",
    "y" * 5000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random strings that occur nowhere else."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = "".join(rng.choices(string.ascii_lowercase, k=8))
    return " ".join(tokens)


def generate_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Generate edge-case texts, a very long text, duplicate rows and duplicate/null/extreme IDs."""
    rows = [(-100 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-1, generate_text(rng, 30_000)), *[(-2, generate_text(rng, 20))] * 3]
    rows += [(-3, generate_text(rng, 20)), (-3, generate_text(rng, 20))]
    rows += [(None, generate_text(rng, 20)), (None, generate_text(rng, 20))]
    return rows + [
        (2**63 - 1, generate_text(rng, 9)),
        (-(2**63) + 1, generate_text(rng, 9)),
    ]


def write_documents(
    output_dir: Path, rows: Iterable[Sequence], num_files: int = 3
) -> str:
    """Write ``documents.parquet`` in several files; columns that a row leaves out are null."""
    rows, table_dir = list(rows), output_dir / "documents.parquet"
    table_dir.mkdir(parents=True)
    for part in range(num_files):
        records = [
            dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows[part::num_files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, DOCUMENTS_SCHEMA),
            table_dir / f"{part}.parquet",
        )
    return str(output_dir)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = split_words(lowercase_ascii(text))
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def brute_force_duplicate_classes(rows: Sequence[Sequence], width: int) -> list[tuple]:
    """Cluster near-duplicates by comparing all pairs at a Jaccard similarity threshold of 0.8.

    Returns ``doc_id, n_shingles, class_id, kept`` for each row.
    """
    shingle_sets = [shingle_set(row[1], width) for row in rows]
    classes = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
            and j not in classes[i]
        ):
            merged = classes[i] | classes[j]
            for member in merged:
                classes[member] = merged
    class_ids = [
        min({rows[i][0] for i in members} - {None}, default=None) for members in classes
    ]
    return [
        (row[0], len(shingles), class_id, row[0] == class_id)
        for row, shingles, class_id in zip(rows, shingle_sets, class_ids)
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
