"""Parse and serialize the JSON elements of a portfolio.

An element is a *lot* if it is a standard JSON object whose ``CompanyId`` is not null and whose
``SharesOwned`` is missing, null or an integer of at most 18 digits, quoted or unquoted. Only
top-level keys are read, keys are case-sensitive, and a duplicate key takes its last value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, struct, to_json

# JSON keys of a lot.
COMPANY_KEY = "CompanyId"
SHARES_KEY = "SharesOwned"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                        'columnNameOfCorruptRecord', 'corrupt')"""
_SHARE_COUNT_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"

# Fast path: nearly all elements use this layout, where substring extraction beats JSON parsing.
_CANONICAL_LOT_PATTERN = (
    rf'\A\{{"{COMPANY_KEY}": ?"[^"\\\x00-\x1f]*", ?'
    rf'"{SHARES_KEY}": ?("?)-?[1-9][0-9]{{0,17}}\1\}}\z'
)


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_json_object_sql(text: str, schema: str) -> str:
    """Build SQL that parses ``text`` as ``schema``; null unless it is one standard JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array between two sentinels that contain its own hash, which it cannot forge.
    ``from_json`` also continues past malformed fields, which only the corrupt-record column shows.
    """
    sentinel = f"""'{{"{COMPANY_KEY}":"', md5({text}), '"}}'"""
    wrapped = (
        f"""concat('{{"items":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    sentinels_match = " AND ".join(
        f"get(frame.items, {i})['{COMPANY_KEY}'] = md5({text})" for i in (0, 2)
    )
    return _let_sql(
        "frame",
        f"from_json({wrapped}, 'items array<{schema}>, corrupt string', {_STRICT_JSON_OPTIONS})",
        f"if(frame.corrupt IS NULL AND {sentinels_match}, get(frame.items, 1), NULL)",
    )


def _parse_lot_fields_sql(text: str) -> str:
    return _parse_json_object_sql(
        text, f"struct<{COMPANY_KEY}: string, {SHARES_KEY}: string>"
    )


def _parse_share_count_sql(text: str) -> str:
    return f"if({text} RLIKE r'{_SHARE_COUNT_PATTERN}', bigint({text}), NULL)"


def _extract_canonical_fields_sql(text: str) -> tuple[str, str]:
    """Build SQL that extracts the company id and share count from a canonical lot."""
    return (
        f"""substring_index(substring_index({text}, '"', 4), '"', -1)""",
        f"""replace(ltrim(substring_index(substring_index({text}, ':', -1), '}}', 1)), '"')""",
    )


def _parse_lot_sql(text: str) -> str:
    company, shares = _extract_canonical_fields_sql(text)
    parsed = f"""struct(
        fields.{COMPANY_KEY} AS company_id,
        {_parse_share_count_sql(f"fields.{SHARES_KEY}")} AS shares,
        CASE WHEN fields IS NULL THEN 'not_object'
             WHEN fields.{COMPANY_KEY} IS NULL THEN 'no_company'
             WHEN fields.{SHARES_KEY} NOT RLIKE r'{_SHARE_COUNT_PATTERN}' THEN 'bad_shares'
        END AS problem)"""
    return f"""if({text} RLIKE r'{_CANONICAL_LOT_PATTERN}',
        struct({company} AS company_id, bigint({shares}) AS shares, string(NULL) AS problem),
        {_let_sql("fields", _parse_lot_fields_sql(text), parsed)})"""


def is_canonical_lot(text: str) -> Column:
    """Check whether an element is a lot in the canonical two-key layout."""
    return col(text).rlike(_CANONICAL_LOT_PATTERN)


def parse_lot_fields(text: str) -> Column:
    """Parse the two lot fields into a struct of strings; null if not a JSON object."""
    company, shares = _extract_canonical_fields_sql(text)
    fast_path = f"struct({company} AS {COMPANY_KEY}, {shares} AS {SHARES_KEY})"
    return expr(
        f"if({text} RLIKE r'{_CANONICAL_LOT_PATTERN}', {fast_path}, {_parse_lot_fields_sql(text)})"
    )


def parse_share_count(text: str) -> Column:
    """Parse ``text`` as a bigint; null if it is not a valid share count."""
    return expr(_parse_share_count_sql(text))


def parse_lot(text: str) -> Column:
    """Parse an element into ``struct<company_id, shares, problem>``.

    ``problem`` is null for a valid lot, else ``not_object``, ``no_company`` or ``bad_shares``.
    """
    return expr(_parse_lot_sql(text))


def parse_portfolio(elements: str) -> Column:
    """Parse each array element into ``struct<element_no, company_id, shares, problem>``."""
    return expr(f"""transform(
        transform({elements}, element -> {_parse_lot_sql("element")}),
        (lot, place) -> struct(place + 1 AS element_no, lot.company_id AS company_id,
                               lot.shares AS shares, lot.problem AS problem))""")


def filter_valid_lots(parsed: str) -> Column:
    """Return a parsed portfolio's valid lots, in order, as ``struct<element_no, company_id, shares>``."""
    return expr(f"""transform(
        filter({parsed}, lot -> lot.problem IS NULL),
        lot -> struct(lot.element_no AS element_no, lot.company_id AS company_id,
                      lot.shares AS shares))""")


def sum_long_shares(elements: str) -> Column:
    """Sum the shares of an array's long (positive) lots without exploding it; null on overflow."""
    return expr(
        f"""aggregate(
        transform({elements}, element -> {_parse_lot_sql("element")}),
        0L,
        (total, lot) -> try_add(total, if(lot.problem IS NULL, greatest(lot.shares, 0), 0)))"""
    )


def parse_json_fields(text: str) -> Column:
    """Parse the top-level fields of a JSON object into an array of ``struct<key, value>`` strings.

    Duplicate keys keep their last value. Returns null if the text is not a JSON object.
    """
    company, shares = _extract_canonical_fields_sql(text)
    deduplicated_entries = _let_sql(
        "backwards",
        "reverse(map_keys(fields))",
        """filter(map_entries(fields),
                  (field, place) -> array_position(backwards, field.key) + place = size(fields))""",
    )
    return expr(
        f"""if({text} RLIKE r'{_CANONICAL_LOT_PATTERN}',
        array(struct('{COMPANY_KEY}' AS key, {company} AS value),
              struct('{SHARES_KEY}' AS key, {shares} AS value)),
        {_let_sql("fields", _parse_json_object_sql(text, "map<string, string>"), deduplicated_entries)})"""
    )


def lot_to_json(company_id: Column, shares: Column) -> Column:
    """Serialize a lot as a JSON string."""
    return to_json(struct(company_id.alias(COMPANY_KEY), shares.alias(SHARES_KEY)))
