"""Build ChatML training examples per conversation participant, using only built-in functions.

Each participant is rendered once as the assistant, with the others as named users:

    <|im_start|>user name=ana
    Who has the key?<|im_end|>
    <|im_start|>assistant
    I do.<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    nvl,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tidetable.llm.lookups import lookup_join
from tidetable.operators.skew import scan_in_order, sum_preceding
from tidetable.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
MAX_PART_CHARS = 1_000_000
MAX_PART_TURNS = 1_000

_SPECIAL_TOKEN_PREFIX_PATTERN = r"<\|(?=im_(start|end)\|>)"
_TURN_FIELDS = ["turn", "speaker", "content_hash"]


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_column: str = "role",
    part_chars: int = MAX_PART_CHARS,
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    The input needs ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_column``. The
    output has ``conv_id``, ``part``, the participant as ``perspective``, and:

    - ``text``: the rendered part of the conversation, containing ``n_turns`` turns.
    - ``spans``: each turn's ``role``, ``name``, and the ``start`` and ``end`` of its content plus
      end token, as zero-based code point offsets. ``trained`` is the loss mask, which is true for
      the participant's own turns.
    - ``n_trained_chars``: the total length of the trained spans.

    The ``system`` speaker keeps its role, and a null speaker becomes an unnamed user. Neither is a
    participant, and conversations without participants produce no rows. Null text is treated as
    empty. Special tokens in the text are escaped with a space after ``<|`` to prevent injection.
    Turns are sorted by number (nulls first), speaker and content hash. Rows are deduplicated, and
    null IDs are grouped as one conversation. Other columns are ignored.

    Long conversations are split so they don't have to fit in a single task. Each multiple of
    ``part_chars`` characters or ``part_turns`` turns starts a new part at a turn boundary. Part
    numbers start at 0 and may have gaps. Each part is rendered for every participant, even those
    with no turns in it, so concatenating a perspective's parts in order gives the full conversation.
    """
    keyed_df = turns_df.select(
        struct(col("conv_id").alias("conv_id")).alias("conversation"),
        col("turn").alias("turn"),
        col(speaker_column).cast("string").alias("speaker"),
        regexp_replace(
            nvl("text", lit("")), _SPECIAL_TOKEN_PREFIX_PATTERN, "<| "
        ).alias("content"),
    ).withColumn("content_hash", xxhash64("content"))
    perspectives_df = _split_parts_per_participant(keyed_df, part_chars, part_turns)
    messages_df = perspectives_df.withColumn(
        "messages", transform("turns", _build_message)
    )
    message_texts = transform(
        "messages", lambda m: concat(m["header"], m["body"], lit("\n"))
    )
    trained_chars_sql = (
        "aggregate(spans, 0L, (total, s) -> total + IF(s.trained, s.end - s.start, 0))"
    )
    return messages_df.select(
        "conversation.conv_id",
        "part",
        "perspective",
        array_join(message_texts, "").alias("text"),
        size("turns").cast("long").alias("n_turns"),
        _compute_spans(col("messages")).alias("spans"),
    ).withColumn("n_trained_chars", expr(trained_chars_sql))


def _split_parts_per_participant(
    turns_df: DataFrame, part_chars: int, part_turns: int
) -> DataFrame:
    """Return one row of ``turns`` per conversation, ``part`` and ``perspective``.

    Only long conversations need running totals and a participant lookup, both computed without the
    message text. All others have a single part, whose participants come from its own turns.
    """
    speakers = array_except(array_compact("turns.speaker"), array(lit(SYSTEM)))
    turn_lengths_df = turns_df.select(
        "conversation", *_TURN_FIELDS, length("content").cast("long").alias("chars")
    )
    long_convs_df = materialize(
        turn_lengths_df.groupBy("conversation")
        .agg(
            ((F.sum("chars") >= part_chars) | (count("*") > part_turns)).alias(
                "is_long"
            )
        )
        .filter("is_long")
        .select("conversation")
    )
    if long_convs_df.isEmpty():
        parts_df = _collect_turns(turns_df.withColumn("part", lit(0).cast("long")))
        return parts_df.withColumn("perspective", explode(speakers))
    long_conv_turns_df = materialize(
        lookup_join(
            turn_lengths_df, long_convs_df, ["conversation"], "left_semi", _TURN_FIELDS
        ).distinct()
    )
    running_totals_df = scan_in_order(
        long_conv_turns_df,
        ["conversation"],
        _TURN_FIELDS,
        chars_before=sum_preceding(col("chars")),
        turns_before=sum_preceding(lit(1)),
    )
    join_key = struct("conversation", *_TURN_FIELDS).alias("key")
    part = expr(
        f"chars_before DIV {part_chars} + turns_before DIV {part_turns} AS part"
    )
    turns_with_part_df = lookup_join(
        turns_df.select("*", join_key),
        running_totals_df.select(join_key, part),
        ["key"],
        "left",
    )
    parts_df = _collect_turns(turns_with_part_df.fillna({"part": 0}))
    participants_df = (
        long_conv_turns_df.filter(col("speaker") != SYSTEM)
        .select("conversation", "speaker")
        .distinct()
    )
    joined_df = lookup_join(
        parts_df, participants_df, ["conversation"], "left", ["part"]
    )
    participants = when(isnull("speaker"), speakers).otherwise(array("speaker"))
    return joined_df.withColumn("perspective", explode(participants)).drop("speaker")


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_TURN_FIELDS, "content")))
    return turns_df.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _build_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == col("perspective"), "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    label = concat(lit("name="), regexp_replace(speaker, r"(?U)[\s\p{Cc}<|>]", "_"))
    header = concat_ws(" ", role, when(role == "user", label))
    return struct(
        role.alias("role"),
        speaker.alias("name"),
        concat(lit(START), header, lit("\n")).alias("header"),
        concat(turn["content"], lit(END)).alias("body"),
    )


def _compute_spans(messages: Column) -> Column:
    def append_end_offset(end_offsets: Column, message: Column) -> Column:
        start = nvl(try_element_at(end_offsets, lit(-1)) + 1, lit(0))
        return array_append(
            end_offsets, start + length(message["header"]) + length(message["body"])
        )

    def build_span(message: Column, end: Column) -> Column:
        return struct(
            message["role"].alias("role"),
            message["name"].alias("name"),
            (end - length(message["body"])).alias("start"),
            end.alias("end"),
            (message["role"] == "assistant").alias("trained"),
        )

    return zip_with(
        messages,
        aggregate(messages, array().cast("array<long>"), append_end_offset),
        build_span,
    )
