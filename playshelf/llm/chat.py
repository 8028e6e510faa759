r"""Build training examples from conversations: one per assistant turn, with all preceding turns as context.

A turn is formatted as `<turn>role<text>text</turn>` plus a newline. Roles and texts are escaped by doubling
backslashes and inserting a backslash after the `<` of any marker, as in `<\/turn>`. Content therefore cannot open
or close a turn, and the escaping is lossless. Everything runs on built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    last,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from playshelf.operators.joins import replicate_rows
from playshelf.sources.scratch import materialize

TURN_OPEN = "<turn>"
TEXT_OPEN = "<text>"
TURN_CLOSE = "</turn>\n"
PART_TURNS = 1024
EXAMPLES_PER_TASK = 32

_SEGMENT_KEYS = ["conversation", "stretch"]


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?turn>|text>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_OPEN, 1), lit(len(TURN_OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT_OPEN, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, TURN_CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _build_segments(turns: DataFrame, trained_role: str, part_turns: int) -> DataFrame:
    """Build one (conversation, stretch, transcript, replies) segment per `part_turns` turn numbers of a conversation.

    If turn numbers are null or duplicated, segments are split further so that none exceeds `part_turns` turns.
    `replies` holds the end offset in the transcript and the text length of each `trained_role` turn.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    segment_id = coalesce(floor(col("turn") / part_turns), lit(2**63 - 1)).alias(
        "stretch"
    )
    # Wrap the ID in a struct to make it a null-safe join key.
    turns = turns.select(
        struct("conv_id").alias("conversation"), segment_id, "turn", role, text
    )
    body = escape(col("text"))
    formatted = concat(
        lit(TURN_OPEN), escape(col("role")), lit(TEXT_OPEN), body, lit(TURN_CLOSE)
    )
    turn_window = (
        Window.partitionBy(_SEGMENT_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    overflow = floor((row_number().over(turn_window) - 1) / part_turns)
    end = F.sum(length(formatted)).over(turn_window)
    turns_with_offsets = turns.withColumns(
        {"end": end, "overflow": overflow}
    ).withColumn("written", formatted)
    reply = when(
        col("role") == trained_role, struct("end", length(body).alias("trained"))
    )
    segments = turns_with_offsets.groupBy(*_SEGMENT_KEYS, "overflow").agg(
        array_join(
            sort_array(collect_list(struct("end", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(reply)).alias("replies"),
        F.min(col("end") - length("written")).alias("start"),
    )
    replies = transform(
        "replies", lambda x: x.withField("end", x["end"] - col("start"))
    ).alias("replies")
    return segments.select(
        "conversation",
        struct("stretch", "overflow").alias("stretch"),
        "transcript",
        replies,
    )


def build_prefix_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    part_turns: int = PART_TURNS,
    per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Build training examples from `turns` (conv_id, turn, role, text).

    Returns (conv_id, example, n_examples, part, text, loss_start, loss_end).

    Examples are numbered from 1. Each ends with a `trained_role` turn, and only that turn's text is trainable: the
    code points in [`loss_start`, `loss_end`). Turns after the last reply are dropped unless `keep_unanswered` is
    set, which adds an example with the full conversation and an empty loss mask.

    An example is a single row with `part` 1 unless it spans multiple segments of `part_turns` turns or turn
    numbers. It then has one row per segment, so no task has to collect a very long conversation. Output size is
    quadratic in conversation length, so each task generates at most `per_task` rows from a segment.

    Null roles and texts become empty strings. Turns with a null number sort last, in their own segments. Turns with
    duplicate numbers are all kept, ordered by role and text. Rows with a null conv_id form one conversation.
    """
    segments = materialize(_build_segments(turns, trained_role, part_turns))
    running_window = Window.partitionBy("conversation").orderBy("stretch")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unanswered = ~array_max("replies.end").eqNullSafe(length("transcript")) & lit(
        keep_unanswered
    )
    segment_stats = segments.select(
        *_SEGMENT_KEYS,
        size("replies").alias("own"),
        is_unanswered.cast("int").alias("open"),
    ).select(
        *_SEGMENT_KEYS,
        row_number().over(running_window).alias("part"),
        (F.sum("own").over(running_window) - col("own")).cast("int").alias("earlier"),
        (F.sum("own").over(full_window) + last("open").over(full_window))
        .cast("int")
        .alias("n_examples"),
    )
    # A segment is truncated in examples that end within it and included in full as context in all later ones.
    num_copies = col("n_examples") - col("earlier")
    replicated = replicate_rows(
        segments.join(segment_stats.filter(num_copies > 0), _SEGMENT_KEYS),
        num_copies,
        "use",
        per_task,
    )
    reply = get("replies", col("use") - 1)
    loss_end = zeroifnull(reply["end"] - len(TURN_CLOSE))
    return replicated.select(
        "conversation.conv_id",
        (col("earlier") + col("use")).alias("example"),
        "n_examples",
        "part",
        coalesce(left("transcript", reply["end"]), "transcript").alias("text"),
        (loss_end - zeroifnull(reply["trained"])).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
