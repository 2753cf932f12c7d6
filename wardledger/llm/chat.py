"""Chat formatting by prefix-target expansion, using only built-in DataFrame functions.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline.
Control sequences in roles and texts are escaped so that a message cannot inject a turn.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Applied in this order when escaping, and in reverse when unescaping.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
# Output size is quadratic in conversation length, so long conversations are split across tasks.
EXAMPLES_PER_TASK = 64


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply from the columns `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, `n_turns`, the formatted `text` of the reply and all preceding
    turns, and `is_last`. The loss mask covers only the reply text: the code points in
    `[loss_start, loss_end)`. With `keep_unanswered`, a conversation that doesn't end in a reply
    gets an extra example with all its turns and an empty loss mask.

    Every row is a turn, including duplicates. Ties on `turn` are broken by role and text, and a
    null `turn` sorts last. Null roles and texts are treated as empty. Rows with a null `conv_id`
    form one conversation. Other columns are ignored. The last example contains the full
    conversation, which must fit in a single row.
    """
    is_reply = F.col("is_reply")
    formatted_turns = _format_turns_with_offsets(turns, target_role)
    target = F.struct(
        "n_turns",
        "end",
        F.when(is_reply, F.col("loss_start"))
        .otherwise(F.col("loss_end"))
        .alias("loss_start"),
        "loss_end",
    )
    is_target = is_reply | F.col("is_final") if keep_unanswered else is_reply
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "piece")))
    conversations = formatted_turns.groupBy("conv_id").agg(
        F.array_join(sorted_turns["piece"], "").alias("whole"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
        F.max(F.when(is_target, F.col("n_turns"))).alias("most_turns"),
    )
    examples = _repartition_long_conversations(conversations).select(
        "*", F.inline("targets")
    )
    return examples.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.substring("whole", 1, F.col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == F.col("most_turns")).alias("is_last"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted chat text back into an array of `role` and `text` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            _unescape(parts[0], _ROLE_ESCAPES).alias("role"),
            _unescape(parts[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask of an `expand_replies` example."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return _unescape(F.substring("text", start + 1, end - start), _TEXT_ESCAPES)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation metrics from the examples to reconcile against the source.

    Returns `n_turns` and a digest of the newline-terminated roles and texts; the length and digest
    of all trainable text, in turn order; and the total length and count of the examples.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda x: F.concat_ws("\n", x["role"], x["text"], F.lit(""))
    )
    parsed_examples = examples.select(
        "conv_id",
        turns.alias("turns"),
        F.struct("n_turns", extract_trainable_text().alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    trainable_text = F.array_join(F.sort_array(F.collect_list("target"))["text"], "")
    return parsed_examples.groupBy("conv_id").agg(
        F.max(F.size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.length(trainable_text).cast("long").alias("loss_chars"),
        F.sha2(trainable_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _format_turns_with_offsets(turns: DataFrame, target_role: str) -> DataFrame:
    """Format each turn and add its turn number and offsets in the formatted conversation."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.concat(
        F.lit(TURN_START), _replace_all(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("n_turns", F.row_number().over(turn_window))
        .withColumn("body", _replace_all(F.col("text"), _TEXT_ESCAPES))
        .withColumn("piece", F.concat(header, "body", F.lit(TURN_END)))
        .withColumn("end", F.sum(F.length("piece")).over(cumulative_window))
        .withColumn("is_final", F.lead("role").over(turn_window).isNull())
        .withColumn("is_reply", F.col("role") == target_role)
        .withColumn("loss_end", F.col("end") - len(TURN_END))
        .withColumn("loss_start", F.col("loss_end") - F.length("body"))
    )


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    """Repartition the targets of long conversations across tasks without reshuffling the rest."""
    is_long = F.size("targets") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(EXAMPLES_PER_TASK))
    target_chunks = (
        conversations.where(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("targets", F.slice("targets", F.col("first"), EXAMPLES_PER_TASK))
        .repartition("conv_id", "first")
        .drop("first")
    )
    return conversations.where(~is_long).unionByName(target_chunks)


def _replace_all(text: Column, replacements) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _unescape(text: Column, escapes) -> Column:
    return _replace_all(
        text, [(escaped, plain) for plain, escaped in reversed(escapes)]
    )
