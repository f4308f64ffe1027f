"""Render each conversation once per participant, so that a model is trained on every side of the dialogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import running_totals
from starloom.llm.tables import stage
from starloom.operators.balance import skew_aware_join
from starloom.operators.ordered import with_window_columns

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Row size limit in characters: a task holds several copies of a row, and Parquet buffers up to 100 rows at a time.
ROW_CHARS = 2**22

_ORDER = ["turn", "speaker", "tie"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, header, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    user_header: str = "user name="

    def defuse(self, text: Column) -> Column:
        """Escape message delimiters in `text` by inserting a space, so that it cannot spoof a message boundary."""
        for delimiter in (self.opening, self.closing):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[:1]} {delimiter[1:]}")
            )
        return text


def build_participant_examples(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = ROW_CHARS,
) -> DataFrame:
    """Build one training example per conversation and participant, with that participant as the assistant.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker_col`; other columns are ignored. The
    `system` speaker keeps its role in every view and is not a participant. All other speakers become named users.
    The output has `conv_id`, `part`, `participant`, `n_messages`, the rendered `text`, and its loss mask:
    `trained_spans` lists the `start` and exclusive `end` character offsets of each of the participant's message texts,
    including the closing delimiter, and `n_trained_chars` is their total length.

    A conversation of up to `part_chars` characters is rendered whole, as `part` 0. Longer ones are split at message
    boundaries, and `part` is the offset of a part's messages divided by `part_chars`. Every part is rendered for every
    participant in the conversation, with an empty mask if they do not speak in it. Later parts are prefixed with
    context from earlier ones: all system messages, the last non-system message and, if that is the participant's own,
    the last message from another speaker. The context counts towards `n_messages`, is never trained on, and occupies
    the first `n_context_chars` characters of `text`. Concatenating a participant's parts without these prefixes
    reproduces the full conversation.

    Null text is treated as an empty message. A null or blank speaker becomes the user `unknown`, who gets no view.
    Null turns sort first, and ties on turn are broken by speaker and a hash of the text. Exact duplicate rows are
    dropped. Rows with a null `conv_id` form one conversation. Empty input produces an empty result.
    """
    name = F.nullif(
        F.trim(
            F.regexp_replace(
                template.defuse(F.col(speaker_col).cast("string")), r"\s+", " "
            )
        ),
        F.lit(""),
    )
    text = template.defuse(F.coalesce("text", F.lit("")))
    messages = stage(
        turns.select(
            "conv_id", "turn", name.alias("speaker"), text.alias("text")
        ).distinct(),
        "messages",
    )

    overhead_chars = len(
        f"{template.opening}{template.user_header}\n{template.closing}\n"
    )
    length = (
        F.length("text")
        + F.length(F.coalesce("speaker", F.lit(UNKNOWN_SPEAKER)))
        + overhead_chars
    )
    messages = messages.withColumns({"length": length, "tie": F.xxhash64("text")})
    sizes = messages.groupBy("conv_id").agg(F.sum("length").alias("length"))
    oversized = stage(
        sizes.filter(F.col("length") > part_chars).select("conv_id"), "oversized"
    )
    if oversized.isEmpty():
        views = _build_full_views(messages)
    else:
        small, large = (
            skew_aware_join(messages, oversized, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        views = _build_full_views(small).unionByName(
            _build_chunked_views(large, part_chars)
        )

    def render_message(message: Column) -> Column:
        header = (
            F.when(message.speaker == SYSTEM, SYSTEM)
            .when(message.speaker == F.col("participant"), template.assistant_header)
            .otherwise(
                F.concat(
                    F.lit(template.user_header),
                    F.coalesce(message.speaker, F.lit(UNKNOWN_SPEAKER)),
                )
            )
        )
        return F.concat(
            F.lit(template.opening),
            header,
            F.lit("\n"),
            message.text,
            F.lit(f"{template.closing}\n"),
        )

    def get_trained_span(message: Column, end: Column) -> Column:
        start = end - 1 - len(template.closing) - F.length(message.text)
        is_trained = (message.speaker == F.col("participant")) & (
            end > F.col("n_context_chars")
        )
        return F.when(
            is_trained, F.struct(start.alias("start"), (end - 1).alias("end"))
        )

    views = views.withColumn("blocks", F.transform("messages", render_message))
    views = views.withColumn(
        "n_context_chars",
        F.length(F.array_join(F.slice("blocks", 1, F.col("n_context")), "")),
    )
    ends = running_totals(F.transform("blocks", lambda block: F.length(block)))
    trained_chars = F.aggregate(
        "trained_spans", F.lit(0), lambda total, span: total + span.end - span.start
    )
    return views.withColumn(
        "trained_spans", F.array_compact(F.zip_with("messages", ends, get_trained_span))
    ).select(
        "conv_id",
        "part",
        "participant",
        F.size("messages").alias("n_messages"),
        F.array_join("blocks", "").alias("text"),
        "trained_spans",
        trained_chars.alias("n_trained_chars"),
        "n_context_chars",
    )


def _build_full_views(messages: DataFrame) -> DataFrame:
    """Return one row per conversation and `participant` with all `messages` in order, as one part without context."""
    conversations = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*_ORDER, "text"))).alias("messages"),
        F.collect_set(F.nullif("speaker", F.lit(SYSTEM))).alias("participants"),
    )
    return conversations.selectExpr(
        "conv_id",
        "0L AS part",
        "explode(participants) AS participant",
        "messages",
        "0 AS n_context",
    )


def _build_chunked_views(messages: DataFrame, part_chars: int) -> DataFrame:
    """Return ordered `messages` per conversation, `part` and `participant`; the first `n_context` are context."""
    chunked = with_window_columns(
        messages, ["conv_id"], _ORDER, running={"reached": F.col("length")}
    )
    chunked = stage(
        chunked.withColumn("part", F.expr(f"(reached - length) DIV {part_chars:d}")),
        "placed",
    )
    parts = chunked.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(*_ORDER, "text"))).alias("own")
    )
    return skew_aware_join(
        parts, _build_part_contexts(chunked), ["conv_id", "part"]
    ).selectExpr(
        "conv_id",
        "part",
        "participant",
        "concat(context, own) AS messages",
        "size(context) AS n_context",
    )


def _build_part_contexts(chunked: DataFrame) -> DataFrame:
    """Return the earlier messages to prepend as context, for every part and participant of a conversation.

    Only a summary of each part is carried forward: its system messages and the last message from each of its last two
    speakers. For any participant, at least one of those two is a different speaker.
    """
    message = F.struct(*_ORDER, "text")
    is_system = F.col("speaker").eqNullSafe(SYSTEM)
    per_speaker = chunked.groupBy("conv_id", "part", "speaker").agg(
        F.collect_list(F.when(is_system, message)).alias("prompts"),
        F.max(F.when(~is_system, message)).alias("last"),
    )
    summaries = per_speaker.groupBy("conv_id", "part").agg(
        F.flatten(F.collect_list("prompts")).alias("prompts"),
        F.slice(F.sort_array(F.collect_list("last"), asc=False), 1, 2).alias(
            "last_words"
        ),
    )
    participants = (
        chunked.filter(F.col("speaker") != SYSTEM)
        .selectExpr("conv_id", "speaker AS participant")
        .distinct()
    )

    preceding = (
        Window.partitionBy("conv_id", "participant")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prompts = F.flatten(
        F.collect_list(F.when(F.size("prompts") > 0, F.col("prompts"))).over(preceding)
    )
    by_others = F.filter(
        "last_words", lambda msg: ~msg.speaker.eqNullSafe(F.col("participant"))
    )
    latest = F.array(
        *(
            F.last(F.get(msgs, 0), ignorenulls=True).over(preceding)
            for msgs in ("last_words", by_others)
        )
    )
    history = skew_aware_join(summaries, participants, ["conv_id"]).withColumns(
        {"prompted": prompts, "latest": latest}
    )
    context = F.sort_array(
        F.concat("prompted", F.array_distinct(F.array_compact("latest")))
    )
    return history.select("conv_id", "part", "participant", context.alias("context"))
