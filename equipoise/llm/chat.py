"""Convert multi-party conversations into one training example per participant.

In each example, the participant's own turns take the assistant role and contribute to the loss,
and every other participant is a named user. The text is in the ChatML format::

    <|im_start|>user name=ann
    Lunch?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from equipoise.llm.tables import sanitised_text
from equipoise.operators.common.ranking import rank_within_groups
from equipoise.operators.common.skew import ROWS_PER_TASK, find_hot_keys, salted_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    turns_per_part: int = 512,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    Turns from ``system_speakers`` become system messages in every example, and those speakers get
    no example of their own. Conversations are split into parts of ``turns_per_part`` turns to
    bound row size, and those with over ``rows_per_task`` turns are spread across several tasks.

    Returns ``conv_id``, ``perspective``, the zero-based ``part``, ``messages`` (``role``, ``name``,
    ``content`` and ``loss``), the rendered ``text`` and its ``loss_spans``. Spans cover the
    assistant's content and end tokens, as end-exclusive code point offsets.

    Null text is treated as empty, a null speaker becomes ``unknown``, and rows with a null
    ``conv_id`` form one conversation. Null turns sort last, ties are broken by speaker and text,
    and duplicate rows are dropped. Special tokens in text and names are escaped to prevent turn
    injection. Other columns are ignored. Empty input and system-only conversations yield no rows.
    """
    cleaned = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        sanitised_text(),
    )
    speakers = cleaned.filter(~col("speaker").isin(*system_speakers))
    participants = speakers.select(
        "conversation", col("speaker").alias("perspective")
    ).distinct()
    key = ["conversation"]
    order = [asc_nulls_last("turn"), col("speaker"), col("text")]

    def group_into_parts(ranked: DataFrame) -> DataFrame:
        part = floor((col("rank") - 1) / turns_per_part).alias("part")
        sorted_turns = sort_array(collect_list(struct("rank", "speaker", "text")))
        return ranked.groupBy(*key, part).agg(sorted_turns.alias("turns"))

    def build_unsalted_parts(df: DataFrame) -> DataFrame:
        rank = (
            row_number().over(Window.partitionBy(*key).orderBy(*order)).cast("bigint")
        )
        ranked = df.repartition(*key).distinct().withColumn("rank", rank)
        return group_into_parts(ranked).join(participants, key)

    hot_keys = find_hot_keys(cleaned, key, rows_per_task)
    if hot_keys is None:
        return _render_conversations(build_unsalted_parts(cleaned), system_speakers)
    skewed_parts = group_into_parts(
        rank_within_groups(
            cleaned.join(hot_keys, key, "left_semi").distinct(), key, order
        )
    )
    salted_parts = salted_join(skewed_parts, participants, key, "part", rows_per_task=1)
    return _render_conversations(
        build_unsalted_parts(cleaned.join(hot_keys, key, "left_anti")).unionByName(
            salted_parts
        ),
        system_speakers,
    )


def _render_conversations(
    parts: DataFrame, system_speakers: Sequence[str]
) -> DataFrame:
    def build_message(turn: Column) -> Column:
        is_assistant = turn.speaker == col("perspective")
        is_system = turn.speaker.isin(*system_speakers)
        name = regexp_replace(_escape_special_tokens(turn.speaker), r"(?U)\s", "_")
        return struct(
            when(is_assistant, "assistant")
            .when(is_system, "system")
            .otherwise("user")
            .alias("role"),
            when(~is_assistant & ~is_system, name).alias("name"),
            _escape_special_tokens(turn.text).alias("content"),
            is_assistant.alias("loss"),
        )

    def render_header(msg: Column) -> Column:
        sender = concat_ws(" name=", msg.role, msg["name"])
        return concat(lit(TURN_START), sender, lit("\n"))

    def accumulate_loss_spans(acc: Column, msg: Column) -> Column:
        start = acc.length + length(render_header(msg))
        end = start + length(msg.content) + len(TURN_END)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(msg.loss, concat(acc.spans, array(span))).otherwise(acc.spans)
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).cast("bigint").alias("length"), array().cast(_SPANS_TYPE).alias("spans")
    )
    rendered_messages = transform(
        "messages",
        lambda msg: concat(render_header(msg), msg.content, lit(f"{TURN_END}\n")),
    )
    messages = transform("turns", build_message).alias("messages")
    return parts.select(
        "conversation.conv_id", "perspective", "part", messages
    ).withColumns(
        {
            "text": array_join(rendered_messages, ""),
            "loss_spans": aggregate("messages", initial, accumulate_loss_spans).spans,
        }
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
