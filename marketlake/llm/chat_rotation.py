"""Multi-party dialogues from the view of each participant.

For every speaker of a dialogue, one rendering takes this speaker as the assistant and the others as users with
names. Character ranges mark what the assistant says, the only text that a model should learn from. Everything is
built from Spark's own functions. Only dialogues of more than a thousand messages come in parts, so no row grows without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import table

#: Messages that a dialogue's rendering holds at most; the following ones begin another part.
PART_TURNS = 1_000


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    r"""Render each dialogue once per speaker.

    One row per dialogue, part and speaker: the dialogue's id, ``part`` (0 unless there are over ``part_turns`` messages), ``assistant`` (the speaker), ``messages`` (array of
    role, name, content), ``rendered`` (``<|role name|>`` line, content and ``<|end|>`` line per message) and ``trained``
    (ranges of characters in ``rendered``, end excluded, that the assistant says, its end marks included).

    A mark inside a message, as in ``<|end|>``, is written ``<\|end|>`` (and one backslash more where there are some), so that
    no text can pose as another speaker; in marks, white space and ``<|>`` in names become underscores.

    System messages keep their role and are nobody's perspective, so a dialogue of only those gives no rows. Exact repeats of a
    turn count once; different texts with one turn number follow each other by speaker and text. Turns without a number come
    last, an unnamed speaker is called ``unknown``, null texts are empty. Very long texts are rendered whole, and an empty
    table gives an empty result. Other columns are ignored.
    """
    said = turns.select(
        turns[conv_col].alias("conv"),
        F.floor(turns[turn_col] / part_turns).alias("span"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[speaker_col].cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(turns[text_col], F.lit("")).alias("text"),
    ).distinct()
    # a message's place is the number of those in earlier spans of turns and of those before it in its own
    earlier = Window.partitionBy("conv").orderBy(F.asc_nulls_last("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = said.groupBy("conv", "span").count().select(F.col("conv").alias("_conv"), F.col("span").alias("_span"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv", "span").orderBy("turn", "speaker", "text"))
    placed = said.withColumn("place", inside).join(spans, F.col("conv").eqNullSafe(F.col("_conv")) & F.col("span").eqNullSafe(F.col("_span")))
    place = F.col("before") + F.col("place") - 1
    numbered = placed.select("conv", F.floor(place / part_turns).alias("part"), place.alias("place"), "speaker", "text")
    parts = numbered.groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias("said"))
    speakers = said.where("speaker <> 'system'").select(F.col("conv").alias("of"), F.col("speaker").alias("assistant")).distinct()
    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("of")))
    messages = F.expr("""transform(said, m -> named_struct(
        'role', CASE m.speaker WHEN 'system' THEN 'system' WHEN assistant THEN 'assistant' ELSE 'user' END,
        'name', CASE WHEN m.speaker NOT IN ('system', assistant) THEN m.speaker END,
        'content', m.text))""")
    # each message as its head line and what follows, so that ranges can be summed up
    pieces = F.expr("""transform(messages, m -> named_struct(
        'head', concat('<|', concat_ws(' ', m.role, regexp_replace(m.name, '[\\\\s<|>]', '_')), '|>\n'),
        'body', concat(regexp_replace(m.content, '<(\\\\\\\\*)[|]', '<$1\\\\\\\\|'), '\n<|end|>\n'),
        'learn', m.role = 'assistant'))""")
    ranges = F.expr("""filter(aggregate(pieces, named_struct('at', 0L, 'ranges', array(named_struct('start', 0L, 'end', 0L))), (s, p) -> named_struct(
        'at', s.at + length(p.head) + length(p.body),
        'ranges', IF(p.learn, concat(s.ranges, array(named_struct('start', s.at + length(p.head), 'end', s.at + length(p.head) + length(p.body)))), s.ranges))).ranges, r -> r.end > 0)""")
    return (
        views.withColumn("messages", messages)
        .withColumn("pieces", pieces)
        .select(F.col("conv").alias(conv_col), "part", "assistant", "messages", F.expr("array_join(transform(pieces, p -> concat(p.head, p.body)), '')").alias("rendered"), ranges.alias("trained"))
    )


def conversation_views(spark, folder: str) -> DataFrame:
    """Every dialogue of the ``conversations`` table from the view of each of its speakers."""
    return rotate_perspectives(table(spark, folder, "conversations"))
