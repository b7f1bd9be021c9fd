"""Training dialogues from every participant's perspective.

For each participant of a conversation, the turns of that speaker are rendered as the
assistant's and those of all others as named users.  The mask lists the character ranges of
the assistant's own words, which are what a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
ASSISTANT, SYSTEM, USER = OPEN + "assistant\n", OPEN + "system\n", OPEN + "user name="
# The role of instructions: they belong to every dialogue, but nobody speaks them.
INSTRUCTIONS = "system"


def rotate_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """One dialogue per conversation and participant of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, part, speaker, dialogue, mask, n_turns``; ``mask`` holds the
    ``(start, end)`` code points of the speaker's texts.  Turns are ordered by number, then role,
    then text.  Equal rows are one turn.  A null text is empty, a null role speaks as
    ``unknown``, a null turn comes first.  Markers inside a text are defused by a space, so a
    text can't open a turn.  Turns of the role ``system`` stay instructions in every dialogue and
    get none of their own, so a conversation of nothing else has no dialogue; nor has an empty table.

    A dialogue holds the whole conversation.  With ``part_turns`` set, every range of so many turn
    numbers becomes a dialogue of its own, numbered by ``part``, for its participants.
    """
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1|>")
    name = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"<\|(im_start|im_end)\|>|\n", " ")
    part = F.floor(F.coalesce("turn", F.lit(0)) / part_turns) if part_turns else F.lit(0)
    said = turns.select(
        "conv_id", part.cast("long").alias("part"), F.col("turn").cast("long").alias("turn"), name.alias("role"), safe.alias("text")
    ).distinct()

    # Where each turn would end if everybody were a user; one running sum serves all perspectives.
    as_user = F.when(F.col("role") == INSTRUCTIONS, F.lit(SYSTEM)).otherwise(F.concat(F.lit(USER), "role", F.lit("\n")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("head", as_user).withColumn("end", F.sum(F.length("head") + F.length("text") + len(CLOSE)).over(so_far) - len(CLOSE))
    dialogues = placed.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "head", "end"))).alias("said"),
        F.array_remove(F.collect_set("role"), INSTRUCTIONS).alias("speakers"),
    )
    seen = dialogues.select("conv_id", "part", "said", F.explode("speakers").alias("speaker"))

    # Each own turn has the assistant's heading instead, which moves all that follows.
    moved = F.length("speaker") + len(USER) + 1 - len(ASSISTANT)
    own = F.transform(
        F.filter("said", lambda t: t["role"] == F.col("speaker")),
        lambda t, i: F.struct(
            (t["end"] - F.length(t["text"]) - (i + 1) * moved).cast("int").alias("start"), (t["end"] - (i + 1) * moved).cast("int").alias("end")
        ),
    )
    lines = F.transform(
        "said", lambda t: F.concat(F.when(t["role"] == F.col("speaker"), F.lit(ASSISTANT)).otherwise(t["head"]), t["text"], F.lit(CLOSE))
    )
    return seen.select(
        "conv_id", "part", "speaker", F.array_join(lines, "").alias("dialogue"), own.alias("mask"), F.size("said").cast("long").alias("n_turns")
    )
