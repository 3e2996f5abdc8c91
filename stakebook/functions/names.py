"""Name normalization for entity matching."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

# Maps each legal form to the abbreviation it is normalized to.
LEGAL_FORMS = {
    "aktiengesellschaft": "ag",
    "company": "co",
    "corporation": "corp",
    "incorporated": "inc",
    "limited": "ltd",
}

# Combining accents and kana voicing marks.
_COMBINING_MARKS_PATTERN = r"[\p{InCombiningDiacriticalMarks}\x{3099}\x{309A}]"
# Blocks with decomposable letters: Latin to Cyrillic, their extensions, kana and full-width forms.
_UNICODE_RANGES = (
    range(0xC0, 0x500),
    range(0x1E00, 0x2000),
    range(0x3040, 0x3100),
    range(0xFF00, 0xFFA0),
)


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each letter that NFKD decomposes into a base letter and combining marks to its base."""
    base_letters = {}
    for letter in (
        chr(code_point) for block in _UNICODE_RANGES for code_point in block
    ):
        base, *marks = unicodedata.normalize("NFKD", letter)
        if base != letter and all(map(unicodedata.combining, marks)):
            base_letters[letter] = base
    return base_letters


def _decompose_hangul(character: Column) -> Column:
    """Decompose a Hangul syllable into two or three jamo using the standard Unicode algorithm."""
    index = F.ascii(character) - 0xAC00

    def get_jamo(first_code_point: int, count: int, offset: Column) -> Column:
        alphabet = lit(
            "".join(map(chr, range(first_code_point, first_code_point + count)))
        )
        return when(offset >= 0, substr(alphabet, offset.cast("int") + 1, lit(1)))

    lead = get_jamo(0x1100, 19, index / 588)
    vowel = get_jamo(0x1161, 21, index % 588 / 28)
    decomposed = concat_ws("", lead, vowel, get_jamo(0x11A8, 27, index % 28 - 1))
    return when(index.between(0, 19 * 588 - 1), decomposed).otherwise(character)


def name_key(name: str) -> Column:
    """Build a match key from a non-null name, ignoring word order, case, accents and Unicode form.

    Legal forms are abbreviated, and both "and" and "&" are dropped.
    """
    base_letters = _build_base_letter_map()
    normalized = translate(name, "".join(base_letters), "".join(base_letters.values()))
    decomposed = array_join(transform(split(normalized, ""), _decompose_hangul), "")
    normalized = when(col(name).rlike(r"\p{InHangulSyllables}"), decomposed).otherwise(
        normalized
    )
    words = split(
        regexp_replace(lower(normalized), _COMBINING_MARKS_PATTERN, ""),
        r"[\s\p{Z}\p{P}]+",
    )
    abbreviations = create_map(
        *(lit(word) for pair in LEGAL_FORMS.items() for word in pair)
    )
    words = transform(
        words, lambda word: coalesce(try_element_at(abbreviations, word), word)
    )
    return array_join(
        sort_array(F.filter(words, lambda word: ~word.isin("", "and"))), " "
    )
