"""Build training examples from multi-party conversations by rotating the perspective.

Each conversation is rendered once per participant: that speaker is the assistant, everyone else is a named user, and
only the assistant's messages contribute to the loss.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tablewright.functions.names import column
from tablewright.operators.joins import skew_join, lookup_join, anti_join
from tablewright.operators.ordering import add_prefix_sum
from tablewright.runtime.workspace import materialize

_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, the role and optional name, a newline, the content, `closing` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    unnamed_speaker: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape markers in `text` by inserting a space after their first character, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns_df: DataFrame,
    *,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    template: ChatTemplate | None = None,
    max_turns: int = 256,
) -> DataFrame:
    """Build one training example per conversation, participant (`perspective`) and `part`.

    Each example has the rendered `text`; per-message `speakers`, `roles` and `mask` (true for assistant messages);
    and `loss_spans`, the (start, end) code point offsets of the assistant's content including its closing marker.
    The system speaker keeps its role and is not a participant. Conversations longer than `max_turns` are split into
    zero-indexed parts so that no task has to hold an entire long conversation in memory.

    Turns are sorted by `order` with nulls last, then by speaker and text; duplicate rows are kept as separate turns.
    Null text is treated as empty and a null speaker defaults to the template's `unnamed_speaker`. A turn with a null
    conversation id forms its own conversation. Other columns are ignored. Empty input and system-only conversations
    produce no rows.
    """
    template = template or ChatTemplate()
    turn_struct = struct(
        column(order).isNull().alias("unordered"),
        column(order).alias("order"),
        coalesce(column(speaker).cast("string"), lit(template.unnamed_speaker)).alias(
            "speaker"
        ),
        coalesce(column(text), lit("")).alias("text"),
    )
    normalized_df = turns_df.select(
        column(conversation).alias("id"), turn_struct.alias("turn")
    )
    parts_df = _split_conversations(normalized_df, max_turns).filter(
        col("perspective") != template.system_speaker
    )
    messages = transform(
        "turns", lambda turn: _render_message(turn, col("perspective"), template)
    )
    return parts_df.withColumn("messages", messages).select(
        col("id").alias(conversation),
        "perspective",
        "part",
        array_join(
            transform("messages", lambda m: concat(m["head"], m["body"], lit("\n"))), ""
        ).alias("text"),
        col("turns.speaker").alias("speakers"),
        col("messages.role").alias("roles"),
        transform("messages", lambda m: m["role"] == "assistant").alias("mask"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _split_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Return (id, part, turns, perspective) for each conversation part and each speaker in the full conversation."""
    keyed_df = turns_df.filter(col("id").isNotNull())
    long_ids_df = materialize(
        keyed_df.groupBy("id").count().filter(col("count") > max_turns).select("id"),
        "long-conversations",
    )
    needs_split = not long_ids_df.isEmpty()
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    short_df = (
        (anti_join(keyed_df, long_ids_df, ["id"]) if needs_split else keyed_df)
        .groupBy("id")
        .agg(sorted_turns)
    )
    unsplit_df = short_df.union(
        turns_df.filter(col("id").isNull()).select("id", array("turn"))
    )
    speakers = explode(array_distinct("turns.speaker")).alias("perspective")
    parts_df = unsplit_df.select(
        "id", lit(0).cast("bigint").alias("part"), "turns", speakers
    )
    if not needs_split:
        return parts_df

    # The materialized row id breaks ties between duplicate rows, which are interchangeable.
    row_id = monotonically_increasing_id().alias("serial")
    long_df = materialize(
        lookup_join(keyed_df, long_ids_df, ["id"], "inner").select(
            "id", "turn", row_id
        ),
        "long-turns",
    )
    indexed_df = add_prefix_sum(
        long_df, [col("turn"), col("serial")], lit(1), "earlier", within=["id"]
    )
    long_parts_df = indexed_df.groupBy(
        "id", floor(col("earlier") / max_turns).alias("part")
    ).agg(sorted_turns)
    speakers_df = long_df.select(
        "id", col("turn.speaker").alias("perspective")
    ).distinct()
    return parts_df.unionByName(skew_join(long_parts_df, speakers_df, ["id"]))


def _render_message(
    turn: Column, perspective: Column, template: ChatTemplate
) -> Column:
    speaker = turn["speaker"]
    role = when(speaker == template.system_speaker, "system").when(
        speaker == perspective, "assistant"
    )
    user_header = concat(
        lit("user name="), template.defused(translate(speaker, "\r\n", "  "))
    )
    return struct(
        role.otherwise("user").alias("role"),
        concat(lit(template.opening), role.otherwise(user_header), lit("\n")).alias(
            "head"
        ),
        concat(template.defused(turn["text"]), lit(template.closing)).alias("body"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(message["head"])
        end = start + length(message["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + 1).alias("at"), spans.alias("spans"))

    initial = struct(lit(0).alias("at"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
