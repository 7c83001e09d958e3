"""Chat formatting for conversations whose turns are lists of typed parts: text, image, audio and document.

A turn is rendered as ``<|im_start|>role``, a newline, its parts, ``<|im_end|>`` and a newline. A visitor renders
each part according to its type: text is escaped, and an attachment becomes a placeholder such as ``<|image|>``,
recorded with its URI and the number of tokens a model will expand it to.

Escaping inserts a backslash after any ``<`` that could start a special token, so text cannot inject a turn or a
placeholder, and all text round-trips exactly. This module uses only built-in Spark SQL functions.
"""

from collections.abc import Callable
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
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from creaseline.llm.columns import let, null_to_empty

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_LINE_BREAK_IN_ROLE = "<|line_break|>"


@dataclass(frozen=True)
class PartVisitor:
    """Renders message parts by type. Attachments of unknown size fall back to ``default_tokens``."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return the part's rendered text (``written``) and, for attachments, its ``type``, ``uri`` and ``tokens``."""
        token_counters: dict[str, Callable[[Column], Column]] = {
            "image": self.image_tokens,
            "audio": self.audio_tokens,
            "document": self.document_tokens,
        }
        cases = [
            when(
                part.type == kind,
                _make_segment(
                    lit(f"<|{kind}|>"),
                    part.type,
                    part.uri,
                    self._or_default(counter(part)),
                ),
            )
            for kind, counter in token_counters.items()
        ]
        return coalesce(*cases, _make_markup_segment(escape(part.text)))

    def image_tokens(self, part: Column) -> Column:
        """Count image tokens, one per square patch."""
        return ceil(part.width / self.patch_pixels) * ceil(
            part.height / self.patch_pixels
        )

    def audio_tokens(self, part: Column) -> Column:
        """Count audio tokens at a fixed rate per second."""
        return ceil(part.seconds * self.tokens_per_second)

    def document_tokens(self, part: Column) -> Column:
        """Count document tokens at a fixed rate per page."""
        return part.pages.cast("long") * self.tokens_per_page

    def _or_default(self, tokens: Column) -> Column:
        return greatest(coalesce(tokens, lit(self.default_tokens)), lit(1))


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    null_fields = (lit(None) for _ in range(5))
    return array(struct(lit("text"), text, *null_fields).cast(PART_SCHEMA))


def escape(text: Column) -> Column:
    """Escape text so that ``<|`` never appears, even if the next part starts with ``|``. Null is treated as empty."""
    return regexp_replace(null_to_empty(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_example: int | None = None,
) -> DataFrame:
    """Aggregate turns into one formatted row per conversation.

    The input has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``). The output includes:

    * ``formatted`` and ``n_turns``;
    * ``loss_spans``: zero-based ``start`` and ``length`` of each ``trained_role`` text part, in code points;
    * ``attachments``: each placeholder's ``start``, ``type``, ``uri`` and ``tokens``, in order;
    * ``attachment_tokens``: the total token count of all placeholders.

    Turns are ordered by number (nulls last), then by role and parts; duplicate rows become duplicate turns. Null
    roles, parts and text are treated as empty, and parts of unknown type as text. Rows with a null ``conv_id`` form
    one conversation. Text is never truncated, other columns are ignored, and empty input produces no rows.

    Each output row must fit in a task's memory. If a conversation might not, set ``turns_per_example`` to split
    every conversation at multiples of that turn number. Each chunk is formatted as a separate row and identified
    by ``example``, which is 0 when splitting is disabled.
    """
    example = (
        floor(col("turn") / turns_per_example)
        if turns_per_example
        else lit(0).cast("long")
    )
    normalized_df = turns_df.select(
        "conv_id",
        example.alias("example"),
        "turn",
        null_to_empty(col("role")).alias("role"),
        coalesce("parts", array()).alias("parts"),
    )
    conversation_window = Window.partitionBy("conv_id", "example")
    turn_window = conversation_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    numbered_df = normalized_df.withColumn("nth", row_number().over(turn_window))

    role = replace(escape(col("role")), lit("\n"), lit(_LINE_BREAK_IN_ROLE))
    header = _make_markup_segment(concat(lit(TURN_START), role, lit("\n")))
    footer = _make_markup_segment(lit(TURN_END))
    segments = concat(array(header), transform("parts", visitor.visit), array(footer))
    segments_df = numbered_df.select(
        "conv_id",
        "example",
        "nth",
        "role",
        size("parts").alias("n_parts"),
        posexplode(segments),
    ).select("*", "col.*", length("col.written").cast("long").alias("length"))
    running_window = conversation_window.orderBy("nth", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = segments_df.drop("col").withColumn(
        "start", F.sum("length").over(running_window) - col("length")
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_text = col("type").isNull() & col("pos").between(1, col("n_parts"))
    return offsets_df.groupBy("conv_id", "example").agg(
        array_join(collect_sorted(lit(True), "written").written, "").alias("formatted"),
        F.max("nth").cast("long").alias("n_turns"),
        collect_sorted(is_text & (col("role") == trained_role), "length").alias(
            "loss_spans"
        ),
        collect_sorted(col("type").isNotNull(), "type", "uri", "tokens").alias(
            "attachments"
        ),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and ``text``. Placeholders stay in the text."""

    def parse_turn(role_and_body: Column) -> Column:
        role = unescape(replace(role_and_body[0], lit(_LINE_BREAK_IN_ROLE), lit("\n")))
        return struct(
            role.alias("role"),
            unescape(substring_index(role_and_body[1], TURN_END, 1)).alias("text"),
        )

    raw_turns = array_remove(split(formatted, rf"\Q{TURN_START}\E"), "")
    return transform(
        raw_turns, lambda raw_turn: let(split(raw_turn, "\n", 2), parse_turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated in order."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span["length"])),
    )
    return array_join(texts, "")


def _make_segment(
    rendered: Column, kind: Column, uri: Column, tokens: Column
) -> Column:
    return struct(rendered, kind, uri, tokens).cast(
        "struct<written:string,type:string,uri:string,tokens:bigint>"
    )


def _make_markup_segment(rendered: Column) -> Column:
    return _make_segment(rendered, lit(None), lit(None), lit(None))
