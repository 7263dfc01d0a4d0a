"""Multi-party dialogues as training text, once from the view of each participant.

In a participant's view, their own turns are the assistant's and are trained on;
everyone else speaks as a named user.  A system turn stays a system turn.  The
dialogue is given turn by turn, so a conversation of any length never has to fit
into one row: a view's text is its segments in order of ``turn`` and ``place``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn and participant of its conversation.

    ``perspective`` is the participant who speaks as the assistant, ``role`` and
    ``name`` say who speaks this turn in that view, ``segment`` is the rendered
    turn, and its characters from ``train_from`` on are trained on (null: none).
    ``place`` orders turns that share a number, repeated rows included.

    Speakers are told apart by their exact names.  A turn without a speaker is
    an unnamed user's; a null text is empty; turns without a conversation belong
    to one conversation with a null id.  A conversation that only has system or
    unnamed turns has no participant and gives no rows.  Other columns are left
    behind.
    """
    said = turns.select(turns[conv_col].alias("conv_id"), turns[turn_col].alias("turn"),
                        turns[role_col].alias("speaker"),
                        F.coalesce(turns[text_col], F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("place"))
    people = (said.where((F.col("speaker") != SYSTEM) & F.col("speaker").isNotNull())
              .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct())
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = (F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user"))
    name = F.when(role == "user", F.col("speaker"))
    head = F.concat(F.lit("<|im_start|>"), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")),
                    F.lit("\n"))
    return said.join(people, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "perspective", "turn", "place", role.alias("role"), name.alias("name"),
        F.concat(head, "text", F.lit("<|im_end|>\n")).alias("segment"),
        F.when(own, F.length(head)).alias("train_from"))
