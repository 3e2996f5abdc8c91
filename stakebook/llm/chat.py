r"""Render conversations with typed content parts to text using a chat template.

Each turn is rendered as ``<|im_start|>role\ncontent<|im_end|>\n``. Text parts are inlined, and
each image, audio clip or document becomes a placeholder such as ``<|image|>``, which the trainer
later expands to the recorded number of tokens.

Every special token starts with ``<|``. Roles and texts are escaped by inserting a backslash after
each ``<`` that precedes ``|``, a backslash or the end of the string. This prevents text from
injecting a turn, even across two parts. Removing the backslash after each ``<`` unescapes it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from stakebook.llm.tables import or_empty

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Special tokens of the chat template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_ROLE_NEWLINE_ESCAPE = "<|newline|>"

_PAGE_CHARACTERS = 4096


def build_content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given kind. Omitted ``PART_FIELDS`` are null."""
    values = {"kind": lit(kind), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(t).alias(name)
            for name, t in PART_FIELDS.items()
        )
    )


def build_text_turns(df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` to turns with a single text part each."""
    parts = array(build_content_part("text", text=col("text")))
    return df.select("conv_id", "turn", "role", parts.alias("parts"))


def escape(text: Column) -> Column:
    return regexp_replace(or_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _build_rendered_part(
    kind: str, text: Column, uri: Column | None = None, tokens: Column | None = None
):
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as text and computes the token count of attachments.

    A size that is missing or not a positive number defaults to one patch, second or page.
    Override the ``visit_`` methods to implement another model's rules.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's kind. A null part or null kind is treated as text."""
        kind = coalesce(part["kind"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_rendered_part("text", escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        grid_w, grid_h = (
            self._units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", part, grid_w * grid_h)

    def visit_audio(self, part: Column) -> Column:
        seconds = self._units(part["seconds"])
        return self.placeholder("audio", part, seconds * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return self.placeholder("attachment", part, lit(1))

    @staticmethod
    def placeholder(kind: str, part: Column, tokens: Column) -> Column:
        return _build_rendered_part(kind, lit(f"<|{kind}|>"), part["uri"], tokens)

    @staticmethod
    def _units(size: Column) -> Column:
        return when((size > 0) & (size < 2**31), ceil(size)).otherwise(1)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id, turn, role, parts`` in a single shuffle.

    Returns ``conv_id, segment, formatted, loss_spans, attachments, attachment_tokens``. Each loss
    span holds the ``start`` and ``end`` offsets, in code points, of a text part from
    ``trained_role``. Attachments are listed in order, each with the ``start`` offset of its
    placeholder, ``kind``, ``uri`` and ``tokens``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and content. Duplicate rows
    are kept. A null role, text or parts array is treated as empty. Rows with a null ``conv_id``
    form one conversation. Text is never truncated, extra columns are ignored, and empty input
    produces empty output.

    By default each conversation is one output row (segment 0) and must fit in a single task. For
    larger conversations, set ``segment_turns`` to emit one row per range of that many turn numbers.
    Concatenating the segments in order, nulls last, gives the same text.
    """
    role = replace(escape(col("role")), lit("\n"), lit(_ROLE_NEWLINE_ESCAPE))
    rendered_parts = concat(
        array(_build_rendered_part("markup", concat(lit(TURN_START), role, lit("\n")))),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()),
        array(_build_rendered_part("markup", lit(TURN_END))),
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_window = segment_window.orderBy(asc_nulls_last("turn"), "pieces")
    running_window = segment_window.orderBy("place", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def collect_sorted(condition: str, *fields: str) -> Column:
        return sort_array(collect_list(when(expr(condition), struct("start", *fields))))

    return (
        turns.select(
            "conv_id",
            expr(f"turn div {segment_turns}" if segment_turns else "0L").alias(
                "segment"
            ),
            "turn",
            col("role").eqNullSafe(trained_role).alias("trained"),
            rendered_parts.alias("pieces"),
        )
        .withColumn("place", row_number().over(turn_window))
        .selectExpr("conv_id", "segment", "place", "trained", "posexplode(pieces)")
        .select("conv_id", "segment", "place", "trained", "pos", "col.*")
        .withColumn("end", F.sum(F.length("text")).over(running_window))
        .withColumn("start", col("end") - F.length("text"))
        .groupBy("conv_id", "segment")
        .agg(
            array_join(collect_sorted("true", "text")["text"], "").alias("formatted"),
            collect_sorted("trained AND kind = 'text' AND end > start", "end").alias(
                "loss_spans"
            ),
            collect_sorted("tokens IS NOT NULL", "kind", "uri", "tokens").alias(
                "attachments"
            ),
            coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = substr(header, lit(len(TURN_START) + 1))
        return struct(
            unescape(replace(role, lit(_ROLE_NEWLINE_ESCAPE), lit("\n"))).alias("role"),
            unescape(substr(turn, F.length(header) + 2)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    # Indexing by code point scans from the start of the string, so read spans from fixed-size pages.
    def extract_span(pages: Column, span: Column) -> Column:
        first, last = (
            (span[bound] / _PAGE_CHARACTERS).cast("int") for bound in ("start", "end")
        )
        page_text = array_join(F.slice(pages, first + 1, last - first + 1), "")
        start = span["start"] % _PAGE_CHARACTERS + 1
        length = span["end"] - span["start"]
        return unescape(substr(page_text, start.cast("int"), length.cast("int")))

    all_pages = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)
    texts = transform(
        array(all_pages), lambda p: transform(loss_spans, lambda s: extract_span(p, s))
    )
    return array_join(flatten(texts), "")
