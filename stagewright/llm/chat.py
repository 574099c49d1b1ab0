"""Render multi-party conversations once from every participant's side.

In each rendering one participant is the assistant, whose words are trained on, and the others are
users called by name. System messages stay system messages for everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
OPENING = "<|im_start|>"
CLOSING = "<|im_end|>"
#: Turns in one rendered sample; longer conversations continue in the next part.
TURNS_PER_PART = 64


def render_perspectives(messages: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row for each conversation, participant and part of at most ``turns_per_part`` turn numbers.

    ``messages`` has conv_id, turn, role (who speaks) and text. Columns returned: conv_id,
    perspective (the participant shown as assistant), part (from 0, by turn number), n_turns, text, and ``mask``:
    runs of (length in characters, trained or not) that add up to the text. The speaker's own words
    and their closing mark are trained on; headers are not.

    Messages sort by turn, then speaker and text; repeated rows are repeated messages. Null text is
    an empty message. A message without a speaker is shown as a user without a name, and without a
    turn it stands in a part of its own, numbered null. Rows without a conversation number form one conversation. A
    conversation of system messages alone has no participant and gives no row. Other columns are ignored.
    """
    said = messages.select(
        "conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"),
        F.floor(F.col("turn") / turns_per_part).cast("long").alias("part"),
    )
    speakers = (
        said.where(F.col("speaker") != SYSTEM)
        .select(F.col("conv_id").alias("in_conv"), F.col("speaker").alias("perspective")).distinct()
    )
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    name = F.regexp_replace("speaker", r"[\s<>|]+", "_")
    header = (
        F.when(own, F.lit("assistant"))
        .when(F.col("speaker") == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), name), F.lit(""))))
    )
    shown = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("in_conv"))).select(
        "conv_id", "perspective", "part",
        F.struct(
            "turn", "speaker", "text",
            F.concat(F.lit(OPENING), header, F.lit("\n")).alias("header"),
            F.concat("text", F.lit(CLOSING)).alias("body"),
            own.alias("trained"),
        ).alias("m"),
    )
    run = lambda text, trained: F.struct(F.length(text).alias("length"), trained.alias("trained"))
    return (
        shown.groupBy("conv_id", "perspective", "part")
        .agg(F.sort_array(F.collect_list("m")).alias("m"))
        .select(
            "conv_id", "perspective", "part", F.size("m").alias("n_turns"),
            F.array_join(F.transform("m", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))), "").alias("text"),
            F.flatten(F.transform("m", lambda m: F.array(
                run(m["header"], F.lit(False)), run(m["body"], m["trained"]), run(F.lit("\n"), F.lit(False))
            ))).alias("mask"),
        )
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered for each of their speakers."""
    return render_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
