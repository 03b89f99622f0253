"""Chat formatting from every participant's point of view.

A dialogue between several speakers gives one training example for each of them: that speaker
becomes the assistant, the others are users with a name, and only the assistant's words are
trained on.  System messages stay what they are.  Rows are messages, not whole dialogues, so even
a conversation that never ends is spread over tasks; joined in the order of ``start``, the
``rendered`` messages of one perspective are its example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlake.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
#: Turns whose lengths are summed up in one task.
BLOCK = 256


def plain(text: Column) -> Column:
    """The text with nothing in it that reads as a mark of the format; empty for NULL."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """Every message once for each participant of its conversation.

    Returns ``conversation``, ``perspective``, ``turn``, ``role``, ``name``, ``rendered``,
    ``start`` (characters of the example before the message) and ``trained_from`` and
    ``trained_to`` (the part of the example to train on; NULL where there is none).  A message
    without a speaker is a nameless user's, one without a turn comes last, and repeated rows
    are messages of their own.  A conversation with no speaker but the system gives no example.
    """
    said = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("turn"),
                        F.col(speaker).alias("speaker"), F.col(text).alias("text"))
    views = said.filter(F.col("speaker") != SYSTEM).select(
        F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct()
    role = (F.when(F.col("speaker") == SYSTEM, SYSTEM)
            .when(F.col("speaker") == F.col("perspective"), "assistant").otherwise("user"))
    name = F.when(F.col("role") == "user", F.col("speaker"))
    named = F.when(F.col("name").isNotNull(), F.concat(F.lit(" name="), plain(F.col("name"))))
    head = F.concat(F.lit(OPEN), "role", F.coalesce(named, F.lit("")), F.lit("\n"))
    seen = (said.join(views, F.col("conversation").eqNullSafe(F.col("of")))
            .withColumn("role", role).withColumn("name", name).withColumn("head", head)
            .withColumn("rendered", F.concat("head", plain(F.col("text")), F.lit(CLOSE + "\n")))
            .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK),
                                            F.lit((1 << 62)).cast("long"))))
    example = ["conversation", "perspective"]
    earlier = (Window.partitionBy(*example, "block")
               .orderBy(F.col("turn").asc_nulls_last(), "speaker", "text")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = seen.groupBy(*example, "block").agg(F.sum(F.length("rendered")).alias("chars"))
    carried = blocks.select(
        *[F.col(c).alias(f"at_{c}") for c in (*example, "block")],
        F.coalesce(F.sum("chars").over(Window.partitionBy(*example).orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"))
    placed = seen.withColumn("within", F.coalesce(F.sum(F.length("rendered")).over(earlier),
                                                  F.lit(0)))
    placed = placed.join(carried, [F.col(c).eqNullSafe(F.col(f"at_{c}"))
                                   for c in (*example, "block")])
    start = F.col("carried") + F.col("within")
    own = F.col("role") == "assistant"
    return placed.select(
        *example, "turn", "role", "name", "rendered", start.alias("start"),
        F.when(own, start + F.length("head")).alias("trained_from"),
        F.when(own, start + F.length("rendered") - 1).alias("trained_to"))


def perspectives_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations as training examples for every speaker in them."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations")).withColumnRenamed(
        "conversation", "conv_id")
