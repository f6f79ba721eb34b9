"""Format conversations as training examples, one per assistant reply.

Each turn is rendered as `<turn>role<text>text</turn>` followed by a newline. If a role or text contains one
of these three markers, it is escaped by inserting a backslash after the `<`, in addition to any already there.
Escaping is reversible, prevents a text from injecting another turn, and leaves all other text unchanged.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.workspace import get_shuffle_partitions

ASSISTANT = "assistant"
TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
MARKER_SUFFIX_PATTERN = r"(\\*(?:turn|text|/turn)>)"
# Output size is quadratic in conversation length, so examples are spread across tasks in blocks of this size.
EXAMPLES_PER_BLOCK = 16


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + MARKER_SUFFIX_PATTERN, "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), TEXT_START)
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))")
    )


def expand_replies(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn, containing all turns up to it, with only that reply's text trainable.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. The result has `conv_id`,
    `n_turns`, the formatted `text`, the loss mask as `loss_start` and `loss_end` (zero-based character offsets,
    end exclusive), and `is_complete`, which marks the example containing the full conversation. With
    `keep_unanswered`, a conversation that doesn't end in a reply gets an extra, complete example with an empty mask.

    A null role or text is treated as empty. Turns are ordered by `turn` with nulls last, then by role and text.
    Duplicate rows are kept as repeated turns. Rows with a null `conv_id` form a single conversation. Each
    conversation must fit in one row, because its last example contains all of it.
    """
    conversations = _format_transcripts(turns, keep_unanswered)
    is_long = F.size("examples") > EXAMPLES_PER_BLOCK
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("examples"), F.lit(EXAMPLES_PER_BLOCK))
    )
    block = F.slice("examples", "first", F.lit(EXAMPLES_PER_BLOCK))
    transcript_prefix = F.left("transcript", F.element_at(block, -1)["end"].cast("int"))
    exploded = conversations.filter(is_long).withColumn("first", block_starts)
    blocks = exploded.withColumns({"examples": block, "transcript": transcript_prefix})
    repartitioned = blocks.repartition(
        get_shuffle_partitions(turns.sparkSession), "conv_id", "first"
    ).drop("first")
    examples = (
        conversations.filter(~is_long)
        .unionByName(repartitioned)
        .select("*", F.inline("examples"))
    )
    return examples.select(
        "conv_id",
        "n_turns",
        F.left("transcript", F.col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == F.col("total_turns")).alias("is_complete"),
    )


def _format_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Render one transcript per conversation, along with the offsets of its `examples`."""
    filled = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    role = escape(F.col("role"))
    text = escape(F.col("text"))
    is_reply = F.col("role") == ASSISTANT
    template = F.concat(
        F.lit(TURN_START), role, F.lit(TEXT_START), text, F.lit(TURN_END)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = filled.withColumn("rendered", template).withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": F.sum(F.length("rendered")).over(cumulative_window),
            "is_last": F.isnull(F.lead("role").over(turn_window)),
        }
    )
    loss_end = F.col("end") - len(TURN_END)
    loss_start = loss_end - F.when(is_reply, F.length(text)).otherwise(0)
    example = F.struct(
        "n_turns", "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    ends_example = is_reply | (F.col("is_last") & F.lit(keep_unanswered))
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "rendered")))["rendered"],
            "",
        ).alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, example))).alias("examples"),
        F.count("*").alias("total_turns"),
    )
