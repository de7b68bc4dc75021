"""Render conversations as training text that is verified to parse back into the same turns.

The grammar is::

    conversation := turn*
    turn         := START role "\\n" text END "\\n"

Roles and texts must not contain markers, and roles must not contain newlines. The parser decodes
numeric character entities such as ``&#60;`` for ``&``, the newline and the first character of each
marker. Each turn is rendered, parsed and compared with its source at increasing escape levels until
it round-trips, so ordinary text is never modified.

Any sequence of complete turns is also a valid conversation. A conversation too large for one task
is therefore split into segments, which are assembled and verified independently and concatenate to
its full formatted text.

Everything here is DataFrame code; no Python runs on the executors.
"""

import enum
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    forall,
    format_string,
    lit,
    octet_length,
    raise_error,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tillbook.functions.evaluation import evaluate_once
from tillbook.sources.scratch import materialize

SEGMENT_BYTES = 16 << 20
# Estimated overhead beyond a turn's role and text, so empty turns also count toward segment size.
_TURN_OVERHEAD_BYTES = 64
_ENTITY_CHARACTERS = set("&#;0123456789\n")


class EscapeLevel(enum.IntEnum):
    """How much of a turn is escaped as entities. Each level includes the previous ones."""

    NOTHING = 0
    MARKERS = 1
    AMPERSANDS = 2
    MARKER_INITIALS = 3


@dataclass(frozen=True)
class ChatTemplate:
    """The turn markers, other ``reserved`` control strings, and the roles included in the loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(self._markers) or _ENTITY_CHARACTERS & set("".join(self._markers)):
            raise ValueError(
                "a marker must not be empty or hold a digit, '&', '#', ';' or newline"
            )
        if any(
            sum(marker in other for other in self._markers) > 1
            for marker in self._markers
        ):
            raise ValueError("no marker may be part of another")

    def parse(self, formatted: Column | str) -> Column:
        """Parse rendered text into an array of (``role``, ``text``) structs; null if malformed."""
        chunks = split(
            formatted, "".join(rf"\x{{{ord(char):x}}}" for char in self.start)
        )

        def parse_turns(chunks: Column) -> Column:
            bodies = F.slice(chunks, 2, size(chunks))
            well_formed = (chunks[0] == "") & forall(
                bodies, lambda body: self._is_turn(body)
            )
            return when(
                well_formed, transform(bodies, lambda body: self._read_turn(body))
            )

        return _let(chunks, parse_turns)

    def unescape(self, text: Column) -> Column:
        """Decode the character entities in an escaped role or text."""
        for character in [*self._initials, "\n", "&"]:
            text = _replace(text, _to_entity(character), character)
        return text

    def render_turn(
        self, role: Column, text: Column, escape_level: EscapeLevel
    ) -> Column:
        """Render one turn with its markers at the given escape level."""
        role = self._escape(role, escape_level)
        text = self._escape(text, escape_level)
        if escape_level >= EscapeLevel.MARKERS:
            role = _replace(role, "\n", _to_entity("\n"))
        return concat(lit(self.start), role, lit("\n"), text, lit(self.closing))

    @property
    def closing(self) -> str:
        """The suffix of every turn: the end marker and a newline."""
        return f"{self.end}\n"

    @property
    def _markers(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @property
    def _initials(self) -> list[str]:
        return sorted({marker[0] for marker in self._markers})

    def _escape(self, text: Column, escape_level: EscapeLevel) -> Column:
        targets = ["&"] if escape_level >= EscapeLevel.AMPERSANDS else []
        if escape_level >= EscapeLevel.MARKERS:
            targets += (
                self._initials
                if escape_level >= EscapeLevel.MARKER_INITIALS
                else self._markers
            )
        for target in targets:
            text = _replace(text, target, _to_entity(target[0]) + target[1:])
        return text

    def _is_turn(self, body: Column) -> Column:
        """Check that the body after a start marker is exactly a role, text and closing suffix."""
        content = substring_index(body, self.end, 1)
        well_formed = content.contains("\n") & (
            concat(content, lit(self.closing)) == body
        )
        for marker in self.reserved:
            well_formed &= ~body.contains(marker)
        return well_formed

    def _read_turn(self, body: Column) -> Column:
        role = substring_index(body, "\n", 1)
        text = substr(substring_index(body, self.end, 1), F.length(role) + 2)
        return struct(
            self.unescape(role).alias("role"), self.unescape(text).alias("text")
        )


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render and verify each turn independently, adding ``rendered`` and its ``escaping`` level.

    No shuffle is needed. Concatenating the rendered turns in ``turn`` order gives the formatted
    conversation. Nulls and duplicates are handled as in :func:`format_conversations`.
    """
    return _with_rendered_turns(_clean_turns(turns), template)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``formatted``, the number of ``escaped_turns``, ``loss_spans`` (the
    zero-based span in ``formatted`` of the text of each turn with a loss role, in both code points
    and UTF-8 bytes) and ``segment``. Every output gets a final round-trip check; the job fails
    rather than emit text that does not match its source.

    A conversation of up to ``segment_bytes`` produces one row with a null ``segment``. A longer one
    is split at turn boundaries into rows of about that size, sequenced by ``segment``, so no task
    holds all of it. A single turn is never split, regardless of its size.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by
    role and text; duplicates are kept. Rows with a null ``conv_id`` are dropped, other columns are
    ignored, and empty input gives an empty result.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be positive")

    def format_unsegmented(df: DataFrame) -> DataFrame:
        return _format_groups(df, template, "conv_id").withColumn(
            "segment", lit(None).cast("long")
        )

    turns = _clean_turns(turns)
    sizes_df = turns.groupBy("conv_id").agg(F.sum(_estimate_turn_bytes()).alias("size"))
    oversized_df = materialize(
        sizes_df.where(col("size") > segment_bytes), "long-conversations"
    )
    if oversized_df.isEmpty():
        return format_unsegmented(turns)
    segmented_turns_df = _with_segments(
        turns.join(oversized_df, "conv_id", "left_semi"), segment_bytes
    )
    segments_df = _format_groups(segmented_turns_df, template, "conv_id", "segment")
    return format_unsegmented(
        turns.join(oversized_df, "conv_id", "left_anti")
    ).unionByName(segments_df)


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate
) -> Column:
    """Return the training target: the concatenated, unescaped text of all ``spans``."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substring(data, span["byte_start"] + 1, span["byte_length"])
            return template.unescape(span_bytes.cast("string"))

        return transform(spans, extract_span)

    return array_join(_let(formatted.cast("binary"), extract_spans), "")


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _running_sum(value: Column, *keys: str) -> Column:
    """Return the inclusive running sum of ``value`` in turn order, partitioned by ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*_turn_order())
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Add ``segment``: a turn's byte offset in its conversation, floor-divided by ``segment_bytes``.

    Turns are range-partitioned, and each partition's running sum is offset by the size of the
    conversation's earlier partitions. Range bounds are sampled, so the partitioned data is
    materialized to give both steps the same bounds.
    """
    # The last key lets even duplicate rows be distributed across partitions.
    tagged_df = turns.withColumn("range", spark_partition_id())
    repartitioned_df = tagged_df.repartitionByRange("conv_id", *_turn_order(), "range")
    materialized_df = materialize(
        repartitioned_df.withColumn("range", spark_partition_id()), "long-turns"
    )
    keys = ["conv_id", "range"]
    partition_offset = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - col("size")
    offsets_df = (
        materialized_df.groupBy(*keys)
        .agg(F.sum(_estimate_turn_bytes()).alias("size"))
        .withColumn("earlier", partition_offset)
    )
    turn_offset = (
        col("earlier")
        + _running_sum(_estimate_turn_bytes(), *keys)
        - _estimate_turn_bytes()
    )
    segment = floor(turn_offset / segment_bytes).alias("segment")
    return materialized_df.join(offsets_df, keys).select(*turns.columns, segment)


def _format_groups(turns: DataFrame, template: ChatTemplate, *keys: str) -> DataFrame:
    """Build one verified text per ``keys`` group. The caller must bound the group size."""
    spans_df = _with_spans(_with_rendered_turns(turns, template), template, *keys)
    sorted_turns = sort_array(collect_list(struct("span", "role", "text", "rendered")))
    formatted_df = (
        spans_df.groupBy(*keys)
        .agg(
            sorted_turns.alias("turns"),
            count_if(col("escaping") > 0).alias("escaped_turns"),
        )
        .select("*", evaluate_once(array_join("turns.rendered", "").alias("formatted")))
    )
    source_turns = transform("turns", lambda turn: turn.dropFields("span", "rendered"))
    failure = raise_error(
        format_string("conversation %s does not parse back", "conv_id")
    )
    verified_text = when(
        template.parse("formatted") == source_turns, col("formatted")
    ).otherwise(failure)
    loss_turns = F.filter("turns", lambda turn: turn["role"].isin(*template.loss_roles))
    return formatted_df.select(
        *keys,
        verified_text.alias("formatted"),
        "escaped_turns",
        loss_turns["span"].alias("loss_spans"),
    )


def _with_rendered_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    rendered_df = turns.select(
        "*", evaluate_once(_render_with_minimal_escaping(template).alias("settled"))
    )
    return rendered_df.select(*turns.columns, "settled.*")


def _render_with_minimal_escaping(template: ChatTemplate) -> Column:
    """Return a struct of the ``rendered`` turn and the lowest ``escaping`` that round-trips."""
    role, text = col("role"), col("text")

    def try_render(escape_level: EscapeLevel) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            result = struct(
                rendered.alias("rendered"), lit(int(escape_level)).alias("escaping")
            )
            return when(template.parse(rendered) == array(struct(role, text)), result)

        return _let(template.render_turn(role, text, escape_level), check_round_trip)

    failure = raise_error(format_string("a turn of %s cannot be escaped", "conv_id"))
    return coalesce(*map(try_render, EscapeLevel), failure)


def _with_spans(turns: DataFrame, template: ChatTemplate, *keys: str) -> DataFrame:
    """Add the ``span`` of each turn's text within the formatted text of its ``keys`` group."""
    fields = []
    for prefix, length_fn in (("", F.length), ("byte_", octet_length)):
        closing_length = length_fn(lit(template.closing))
        length = (
            length_fn("rendered")
            - length_fn(substring_index("rendered", "\n", 1))
            - 1
            - closing_length
        )
        start = (
            _running_sum(length_fn("rendered"), *keys).cast("int")
            - closing_length
            - length
        )
        fields += [start.alias(f"{prefix}start"), length.alias(f"{prefix}length")]
    return turns.withColumn("span", struct(*fields))


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _to_entity(character: str) -> str:
    return f"&#{ord(character)};"
