"""Convert multi-party chats to training examples, with each participant in turn as the assistant.

Spark groups the turns, rotates the roles and renders ChatML. Python only adds the token ids and
loss masks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import ByteBpe
from tagtide.llm.tasks import (
    make_batch_udf,
    flatten_lists,
    to_list_array,
    iter_slices,
    whole_text,
    with_struct_fields,
)
from tagtide.llm.tokens import broadcast_tokenizer
from tagtide.operators.lookup import lookup
from tagtide.operators.ranking import split_into_ranges, with_running_total
from tagtide.sources.workspace import materialize_and_measure

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"
MAX_PART_CHARS = 1 << 20
MARKUP_CHARS_PER_TURN = 32
TURN_ORDER = ("unnumbered", "turn", "speaker", "text_hash")
MASKS_SCHEMA = """struct<target_spans: array<struct<start: int, end: int>>,
    input_ids: array<int>, loss_mask: array<boolean>>"""


@dataclass(frozen=True)
class ChatColumns:
    """Column names of the turns table, and the speaker value that marks system prompts."""

    conversation: str = "conv_id"
    turn: str = "turn"
    speaker: str = "role"
    text: str = "text"
    system_speaker: str = "system"


def _split_conversations(turns: DataFrame, max_chars: int) -> DataFrame:
    """Add ``part``: a turn's character offset in its conversation, floor-divided by ``max_chars``.

    Only oversized conversations need the running total. It is computed over equal-sized ranges to
    handle skew, so even a conversation with a third of all turns never lands in a single task.
    """
    text_chars = F.length("text") + F.coalesce(F.length("speaker"), F.lit(0))
    sized_turns = turns.withColumns(
        {
            "key": F.xxhash64("conversation"),
            "spread": F.xxhash64(*TURN_ORDER),
            "chars": text_chars + MARKUP_CHARS_PER_TURN,
        }
    )
    totals = sized_turns.groupBy("key").agg(F.sum("chars").alias("all_chars"))
    oversized, num_oversized = materialize_and_measure(
        totals.filter(F.col("all_chars") > max_chars)
    )
    first_part = F.lit(0).cast("long").alias("part")
    if not num_oversized:
        return turns.select("*", first_part)
    flagged = lookup(sized_turns, oversized, "key", "spread")
    ranges = split_into_ranges(
        flagged.dropna(subset="all_chars"), "conversation", *TURN_ORDER
    )
    cumulative = with_running_total(
        ranges, "so_far", F.col("chars"), ["conversation"], TURN_ORDER
    )
    split_turns = cumulative.selectExpr(
        *turns.columns, f"(so_far - chars) div {max_chars} AS part"
    )
    return (
        flagged.filter("all_chars IS NULL")
        .select(*turns.columns, first_part)
        .unionByName(split_turns)
    )


def _build_message(turn: Column, system_speaker: str) -> Column:
    role = (
        F.when(turn.speaker == F.col("speaker"), "assistant")
        .when(turn.speaker == system_speaker, "system")
        .otherwise("user")
    )
    name = F.when(role == "user", F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER)))
    return F.struct(role.alias("role"), name.alias("name"), turn.text.alias("content"))


def rotate_perspectives(
    turns: DataFrame,
    columns: ChatColumns = ChatColumns(),
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Return one row of ``messages`` per conversation, ``part`` and ``speaker``.

    Each message has a ``role``, ``name`` and ``content``. The row's speaker is the assistant,
    other participants are named users, and system turns keep their role. Conversations longer than
    ``max_part_chars`` are split into parts at turn boundaries, and each part is rotated among its
    own speakers. Every participant turn is thus an assistant turn exactly once; none is truncated.

    Turns are ordered by number, nulls last, with ties broken by speaker and text hash. Duplicate
    rows are preserved. Null text is treated as empty. A null speaker becomes the user ``unknown``
    and is never the assistant; a part with no participants is emitted once, with a null
    ``speaker``. Rows with a null conversation id form one conversation. Other columns are ignored.
    """
    text = whole_text(columns.text)
    normalized_turns = turns.select(
        F.col(columns.conversation).alias("conversation"),
        F.col(columns.turn).isNull().alias("unnumbered"),
        F.col(columns.turn).alias("turn"),
        F.make_valid_utf8(F.col(columns.speaker).cast("string")).alias("speaker"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    speakers = F.array_sort(F.array_distinct("turns.speaker"))
    participants = F.filter(speakers, lambda speaker: speaker != columns.system_speaker)
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, columns.system_speaker)
    )
    return (
        _split_conversations(normalized_turns, max_part_chars)
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*TURN_ORDER, "text"))).alias("turns"))
        .withColumn("speaker", F.explode_outer(participants))
        .select("conversation", "part", "speaker", messages.alias("messages"))
        .withColumnRenamed("conversation", columns.conversation)
    )


def _message_segments(message: Column, place: Column) -> Column:
    """Render a message as header and body segments. Only assistant bodies are loss targets."""

    def escape_markers(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("<\\|"))

    def make_segment(text: Column, is_target: Column) -> Column:
        return F.struct(text.alias("text"), is_target.alias("is_target"))

    name = F.concat(
        F.lit("name="),
        F.regexp_replace(escape_markers(message["name"]), r"(?U)\s", "_"),
    )
    start_marker = F.when(place == 0, TURN_START).otherwise(f"\n{TURN_START}")
    header = F.concat(start_marker, F.concat_ws(" ", message.role, name), F.lit("\n"))
    body = F.concat(escape_markers(message.content), F.lit(TURN_END))
    return F.array(
        make_segment(header, F.lit(False)),
        make_segment(body, message.role == "assistant"),
    )


def _build_loss_masks(tokenizer: ByteBpe, dialogues: pa.ListArray) -> pa.StructArray:
    texts, is_target = dialogues.flatten().flatten()
    is_target = is_target.to_numpy(zero_copy_only=False)
    offsets = dialogues.offsets.to_numpy() - dialogues.offsets[0].as_py()
    encoded = [tokenizer.encode(texts[rows]) for rows in iter_slices(texts)]
    ids, id_offsets = flatten_lists(
        pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
    )

    char_offsets = np.append(0, np.cumsum(pc.utf8_length(texts)))
    base = np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
    bounds = [
        (pos - base)[is_target].astype(np.int32)
        for pos in (char_offsets[:-1], char_offsets[1:])
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            to_list_array(spans, np.append(0, np.cumsum(is_target))[offsets]),
            to_list_array(ids, id_offsets[offsets]),
            to_list_array(
                np.repeat(is_target, np.diff(id_offsets)), id_offsets[offsets]
            ),
        ],
        ["target_spans", "input_ids", "loss_mask"],
    )


def render_dialogues(
    dialogues: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Render the rotated ``messages`` as ``text`` and add ``input_ids`` and the loss targets.

    The loss covers assistant content and its end marker, given as ``target_spans`` in code points
    and ``loss_mask`` per token. Headers and bodies are encoded separately, so no token crosses a
    span boundary. Any ``<|`` in content or names is backslash-escaped to prevent turn injection.
    """
    get_tokenizer = broadcast_tokenizer(dialogues.sparkSession, tokenizer_path)
    mask_udf = make_batch_udf(
        lambda: lambda segments: _build_loss_masks(get_tokenizer(), segments),
        MASKS_SCHEMA,
    )
    segmented = dialogues.withColumn(
        "text", F.flatten(F.transform("messages", _message_segments))
    )
    masked = with_struct_fields(segmented, mask_udf(F.col("text")))
    return masked.withColumn("text", F.array_join(F.col("text")["text"], ""))
