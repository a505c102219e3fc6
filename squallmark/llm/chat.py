"""Build training examples from multi-speaker conversations by rotating the assistant role.

Each conversation is rendered once per participant. That participant takes the assistant role, the
others become named users, and the loss mask covers only the assistant's messages. Every non-system
message therefore contributes to the loss exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from squallmark.llm.batches import chunk_texts
from squallmark.llm.columns import fits_broadcast
from squallmark.llm.vocabulary import Vocabulary
from squallmark.operators.joins import large, lookup
from squallmark.operators.ordered import with_slice_id, with_running_totals
from squallmark.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
MESSAGES_PER_PART = 256

_CHUNK_BYTES = 2**20
_SORT_COLUMNS = ["undated", "turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    user: str = "user name="

    def __post_init__(self):
        if min(len(self.start), len(self.end)) < 2:
            raise ValueError("the markers must have two characters or more")

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so the text cannot inject a message."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, speaker: Column, is_assistant: Column) -> Column:
        """Build the message header: start marker, role and newline."""
        name = F.regexp_replace(
            F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"\s+", "_"
        )
        role = (
            F.when(is_assistant, self.assistant)
            .when(speaker == SYSTEM, self.system)
            .otherwise(F.concat(F.lit(self.user), self.defused(name)))
        )
        return F.concat(F.lit(self.start), role, F.lit("\n"))


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``speaker_col`` and ``text`` once per participant.

    Returns ``conv_id``, ``perspective`` (the participant), ``part``, ``n_messages``, the rendered
    ``text``, ``loss_spans`` and ``n_loss_chars``. Each span is a zero-based ``[start, end)`` range
    of code points covering the text and end marker of one assistant message. Conversations longer
    than ``part_messages`` are split into parts numbered from 0, which are never collected in one
    task. Concatenating the parts gives the full conversation. Messages are never truncated.

    Rows are deduplicated on all four columns. Ties on turn are broken by speaker and text, and null
    turns sort last. Null text is treated as empty, and null ids form a single conversation. The
    ``system`` speaker and null speakers (rendered as the user ``unknown``) are not participants. A
    conversation with no participants is rendered once, with a null perspective and no spans. Other
    columns are ignored, and empty input gives empty output.
    """
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("undated"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    message_counts = messages.groupBy("conversation").count()
    long_keys = materialize(
        message_counts.filter(F.col("count") > part_messages).drop("count")
    )
    key_bytes = 64 + F.octet_length(F.col("conversation").cast("string"))
    long_keys = (F.broadcast if fits_broadcast(long_keys, key_bytes) else large)(
        long_keys
    )

    short_df = _group_conversations(
        lookup(messages, long_keys, ["conversation"], "left_anti")
    )
    long_df = _split_conversations(
        lookup(messages, long_keys, ["conversation"], "left_semi"), part_messages
    )
    return _apply_template(short_df.unionByName(long_df), template)


def with_token_masks(
    rendered_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace the token ``ids`` of each rendered ``text`` and a same-length ``loss_mask``.

    The mask is true for tokens that start inside one of the ``loss_spans``. Nulls count as empty.
    """
    vocabulary = Vocabulary.load(rendered_df.sparkSession, tokenizer_path)
    result_type = pa.struct(
        {"ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
    )

    def encode_with_mask(text: str, bounds: list[int]) -> dict[str, list]:
        ids, starts = vocabulary.codec().encode_with_starts(text)
        return {
            "ids": ids,
            "loss_mask": np.searchsorted(bounds, starts, side="right") % 2 == 1,
        }

    @F.arrow_udf(from_arrow_type(result_type))
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, bounds in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                rows = map(
                    encode_with_mask,
                    texts[chunk].to_pylist(),
                    bounds[chunk].to_pylist(),
                )
                yield pa.array(list(rows), result_type)

    bounds = F.flatten(
        F.transform("loss_spans", lambda span: F.array(span["start"], span["end"]))
    )
    tokens = encode_udf(F.coalesce("text", F.lit("")), F.coalesce(bounds, F.array()))
    return rendered_df.withColumns({name: tokens[name] for name in result_type.names})


def _collect_messages() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_SORT_COLUMNS))).alias("messages")


def _group_conversations(messages: DataFrame) -> DataFrame:
    speakers = F.filter(
        F.array_distinct("messages.speaker"), lambda speaker: speaker != SYSTEM
    )
    return (
        messages.groupBy("conversation")
        .agg(_collect_messages())
        .withColumn("part", F.lit(0).cast("long"))
        .withColumn("perspective", F.explode_outer(speakers))
    )


def _split_conversations(messages: DataFrame, part_messages: int) -> DataFrame:
    sliced_df = with_slice_id(messages.distinct(), ["conversation"], _SORT_COLUMNS)
    participants = (
        sliced_df.filter(F.col("speaker") != SYSTEM)
        .select("conversation", F.col("speaker").alias("perspective"))
        .distinct()
    )
    return (
        with_running_totals(
            sliced_df, ["conversation"], _SORT_COLUMNS, {"place": F.lit(1)}
        )
        .groupBy(
            "conversation", F.floor((F.col("place") - 1) / part_messages).alias("part")
        )
        .agg(_collect_messages())
        .join(large(participants), "conversation", "left")
    )


def _apply_template(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_message(message: Column) -> Column:
        is_assistant = F.coalesce(
            message["speaker"] == F.col("perspective"), F.lit(False)
        )
        return F.struct(
            template.header(message["speaker"], is_assistant).alias("header"),
            F.concat(template.defused(message["text"]), F.lit(template.end)).alias(
                "body"
            ),
            is_assistant.alias("learned"),
        )

    def add_span(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["header"])
        end = start + F.length(message["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message["learned"], F.array_append(acc["spans"], span))
        return F.struct(
            (end + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    lines = F.transform(
        "pieces", lambda msg: F.concat(msg["header"], msg["body"], F.lit("\n"))
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        perspectives.withColumn("pieces", F.transform("messages", render_message))
        .select(
            "conversation.conv_id",
            "perspective",
            "part",
            F.size("pieces").cast("long").alias("n_messages"),
            F.concat_ws("", lines).alias("text"),
            F.aggregate("pieces", initial, add_span, lambda acc: acc["spans"]).alias(
                "loss_spans"
            ),
        )
        .withColumn("n_loss_chars", n_loss_chars)
    )
