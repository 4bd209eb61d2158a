"""Chat formatting by perspective rotation: each participant is rendered once as the assistant.

Uses only built-in Spark functions. A normal-sized conversation is shuffled once. One that is too
large for a single row goes through a distributed sort and is rendered in consecutive parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import join_skewed, salt_with_partition_id
from stormledger.operators.sequences import with_preceding_sum
from stormledger.storage.scratch import materialize

# Fixed overhead added to each turn's text size, which bounds the number of turns in a part.
TURN_BYTES = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters, in ChatML format by default."""

    system_header: str = "<|im_start|>system\n"
    assistant_header: str = "<|im_start|>assistant\n"
    user_header: str = "<|im_start|>user name={name}\n"
    message_end: str = "<|im_end|>"
    separator: str = "\n"
    unknown_name: str = "unknown"


CHATML = ChatTemplate()


def render_perspectives(
    conversations: DataFrame,
    *,
    template: ChatTemplate = CHATML,
    system_speaker: str = "system",
    part_bytes: int = 1 << 20,
    id_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "speaker",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per participant, as the assistant among named users.

    The input has one row per turn. The output has one row per conversation, ``assistant`` and
    ``part``, with ``n_turns``, the rendered ``text`` and its loss mask: ``loss_spans`` are the
    zero-based ``[start, end)`` code point ranges covering the assistant's message text and end
    markers, and ``loss_chars`` is their total length.

    A conversation of up to ``part_bytes`` has only part 0. Longer ones are split at turn
    boundaries; every participant gets every part, and the parts in order form the full dialogue.

    Turns from ``system_speaker`` remain system messages, and turns with a null speaker belong to an
    unknown user. Neither becomes the assistant, so a conversation with only such turns yields no
    rows, as does empty input. Null text is treated as empty; text is never split or escaped.
    Identical turns are deduplicated. Turns with a null order sort last, ties are broken by speaker
    and text, and turns with a null id form one conversation. Other columns are ignored.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    turn = F.struct(
        F.col(order_column).isNull().alias("unordered"),
        F.col(order_column).alias("order"),
        F.col(speaker_column).cast("string").alias("speaker"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    turns = conversations.select(F.col(id_column).alias("id"), turn.alias("turn"))
    perspectives = _build_perspectives(turns, system_speaker, part_bytes).withColumn(
        "messages",
        F.transform("turns", lambda x: _render_message(x, template, system_speaker)),
    )
    rendered = F.transform(
        "messages",
        lambda msg: F.concat(msg["header"], msg["body"], F.lit(template.separator)),
    )
    span_lengths = F.transform("loss_spans", lambda span: span["end"] - span["start"])
    return perspectives.withColumn(
        "loss_spans", _loss_spans(F.col("messages"), template)
    ).select(
        F.col("id").alias(id_column),
        "assistant",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        "loss_spans",
        F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x).alias("loss_chars"),
    )


def _build_perspectives(
    turns: DataFrame, system_speaker: str, part_bytes: int
) -> DataFrame:
    """Return one row per ``id``, ``part`` and ``assistant`` with the part's sorted ``turns``."""
    turn_size = F.octet_length("turn.text").cast("bigint") + TURN_BYTES
    long_ids = materialize(
        turns.groupBy("id")
        .agg(F.sum(turn_size).alias("size"))
        .filter(F.col("size") > part_bytes)
    ).select("id")
    if long_ids.isEmpty():
        return _build_unsplit_perspectives(turns, system_speaker)

    salt = salt_with_partition_id("turn")
    short_df, long_df = (
        join_skewed(turns, long_ids, ["id"], how, spread_by=salt, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    offsets_df = with_preceding_sum(
        long_df.distinct(), ["id"], ["turn"], turn_size, "before"
    )
    parts = _collect_turns(
        offsets_df.withColumn("part", F.floor(F.col("before") / part_bytes))
    )
    speakers = long_df.select("id", F.col("turn.speaker").alias("assistant"))
    participants = materialize(
        speakers.filter(F.col("assistant") != system_speaker).distinct()
    )
    split_perspectives = join_skewed(
        parts,
        participants,
        ["id"],
        "inner",
        spread_by="part",
        probe=turns,
        null_safe=True,
    )
    return _build_unsplit_perspectives(short_df, system_speaker).unionByName(
        split_perspectives
    )


def _build_unsplit_perspectives(turns: DataFrame, system_speaker: str) -> DataFrame:
    speakers = F.filter(
        F.array_distinct("turns.speaker"), lambda name: name != system_speaker
    )
    conversations = _collect_turns(turns.withColumn("part", F.lit(0).cast("bigint")))
    return conversations.withColumn("assistant", F.explode(speakers))


def _collect_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy("id", "part").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )


def _render_message(
    turn: Column, template: ChatTemplate, system_speaker: str
) -> Column:
    """Render a turn from the perspective of the row's ``assistant``."""
    speaker = turn["speaker"]
    is_assistant = speaker.eqNullSafe(F.col("assistant"))
    name = F.coalesce(F.translate(speaker, "\r\n", "  "), F.lit(template.unknown_name))
    header = (
        F.when(is_assistant, template.assistant_header)
        .when(speaker == system_speaker, template.system_header)
        .otherwise(F.replace(F.lit(template.user_header), F.lit("{name}"), name))
    )
    body = F.concat(turn["text"], F.lit(template.message_end))
    return F.struct(
        header.alias("header"), body.alias("body"), is_assistant.alias("is_own")
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["chars"] + F.length(message["header"])
        end = start + F.length(message["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + len(template.separator)).alias("chars"),
            F.when(message["is_own"], with_span).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_state = F.struct(F.lit(0).alias("chars"), empty_spans.alias("spans"))
    return F.aggregate(
        messages, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
