"""Training dialogues of several speakers, seen by each of them in turn.

A dialogue is rendered once for every participant: that speaker's messages
become the assistant's, to be learnt, and all other messages come from users
named after their speakers, to be read only. Every message stays a row of its
own, so a conversation of any length is never gathered in one task; the rows of
one perspective, in the order of their turns, make up the rendered dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around each message, as in ChatML.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _unmarked(text: Column) -> Column:
    """A text in which no mark can stand."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def speaker_views(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    instructions: tuple[str, ...] = ("system",),
) -> DataFrame:
    """Render every conversation from the perspective of each participant.

    Returns one row per message and perspective: the conversation, ``perspective``
    (the participant who speaks as assistant), the turn, ``role`` (assistant,
    user or system), ``name`` (the speaker of a user's message, else null),
    ``prompt`` and ``reply``: the rendered message, cut where learning starts.
    An assistant's content and closing mark are the reply; everything else is
    prompt. ``learn_from`` is the number of characters before the reply, and
    null where nothing is learnt. Messages that share a turn follow each other in
    the order of ``tie``, which is the same in every perspective.

    Texts and names cannot open or close a message: ``<|`` in them is written
    ``< |``, and line ends in names become spaces.

    Speakers in ``instructions`` set the scene: they are no participants, and
    their messages are system messages in every perspective. A null speaker is
    a user without a name and has no perspective; a conversation without any
    participant gives no rows. Null texts count as empty, null turns are kept,
    repeated messages are rendered once each, and messages without a
    conversation are left out. Other columns are ignored.
    """
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(speaker, text).alias("tie"),
    ).filter("conversation is not null")
    sets_scene = F.col("speaker").isin(*instructions) if instructions else F.lit(False)
    participants = (
        rows.filter(F.col("speaker").isNotNull() & ~sets_scene)
        .select("conversation", F.col("speaker").alias("perspective"))
        .distinct()
    )
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.coalesce(sets_scene, F.lit(False)), "system").otherwise("user")
    views = rows.join(participants, "conversation").select(
        "conversation", "perspective", "turn", role.alias("role"), "speaker", "text", "tie"
    )
    name = F.when(F.col("role") == "user", F.col("speaker"))
    header = F.concat(F.lit(OPEN), "role", F.coalesce(F.concat(F.lit(" name="), _unmarked(F.regexp_replace(name, r"\R", " "))), F.lit("")), F.lit("\n"))
    content = F.concat(_unmarked(F.col("text")), F.lit(CLOSE))
    learnt = F.col("role") == "assistant"
    return views.select(
        F.col("conversation").alias(conversation),
        "perspective",
        F.col("turn").alias(turn),
        "tie",
        "role",
        name.alias("name"),
        F.when(learnt, header).otherwise(F.concat(header, content)).alias("prompt"),
        F.when(learnt, content).otherwise("").alias("reply"),
        F.when(learnt, F.length(header)).alias("learn_from"),
    )


def rendered(view: DataFrame) -> Column:
    """The whole rendered message of a row of ``speaker_views``."""
    return F.concat(view["prompt"], view["reply"])
