"""Render conversations once from the view of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.tables import table

TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(messages: DataFrame, turns: int = TURNS) -> DataFrame:
    """Training dialogues in which each participant in turn is the assistant.

    ``messages`` holds conv_id, turn, role (the speaker) and text. For every speaker but
    'system' the whole conversation is rendered with that speaker as ``assistant`` and the
    others as ``user name=<speaker>``; system messages stay system messages. ``spans``
    lists what the model learns: start and end (code points, end exclusive) of the
    assistant's texts with their end marks, in order.

    Returns conv_id, perspective, part, piece, messages, rendered and spans. Part n holds
    turns n*turns to (n+1)*turns - 1, and messages without a turn form part -1. A part of
    more than ``turns`` messages is cut into pieces of that many, numbered from 0, so
    neither a long conversation nor a crowded turn is ever gathered whole; the dialogue is
    its parts and their pieces in order. A message that
    repeats another one's turn, speaker and text is rendered once; different messages of
    one turn are ordered by speaker and text. A null role speaks as 'unknown' and gets no
    perspective, a null text is empty, and marks inside a text are written with blanks.
    Conversations without participants and an empty table give no rows. Rows without a
    conv_id form one conversation. Other columns are not read.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< | $1 | >")
    said = messages.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.when(F.col("role") != "system", F.col("role")).alias("participant"),
        text.alias("text"),
    )
    part = F.coalesce(F.floor(F.col("turn") / turns), F.lit(-1)).alias("part")
    # Written in order, the messages of a part have consecutive places within each cell (a task's rows).
    said = said.distinct().orderBy("conv_id", "turn", "speaker", "text").select("*", part, F.monotonically_increasing_id().alias("place"))
    folder = run_folder(messages.sparkSession, "chat")
    said.write.parquet(folder)
    said = messages.sparkSession.read.schema(said.schema).parquet(folder).withColumn("cell", F.shiftright("place", 33))
    people = said.where("participant is not null").select("conv_id", F.col("participant").alias("perspective")).distinct()
    cells = said.groupBy("conv_id", "part", "cell").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = "coalesce(sum(n) over (partition by conv_id, part order by cell rows between unbounded preceding and 1 preceding), 0)"
    cells = cells.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.col("cell").alias("_cell"), F.expr(f"{before} - first").alias("shift"))
    cells = cells.join(people, F.col("_conv").eqNullSafe(F.col("conv_id"))).drop("conv_id")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")) & (F.col("cell") == F.col("_cell"))
    views = said.join(cells, same).withColumn("piece", F.floor((F.col("place") + F.col("shift")) / turns))
    views = views.groupBy("conv_id", "perspective", "part", "piece").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "text", "participant"))).alias("said")
    )
    head = f"""concat('{START}', case when m.participant = perspective then 'assistant'
                                       when m.speaker = 'system' then 'system'
                                       else concat('user name=', m.speaker) end, '\\n')"""
    views = views.withColumn(
        "lines",
        F.expr(
            f"""transform(said, m -> struct({head} as head, concat(m.text, '{END}') as body,
                                           coalesce(m.participant = perspective, false) as own))"""
        ),
    )
    spans = F.expr(
        """aggregate(lines, struct(0 as at, cast(array() as array<struct<start: int, end: int>>) as spans),
             (s, l) -> struct(s.at + length(l.head) + length(l.body) + 1 as at,
                              if(l.own, array_append(s.spans, struct(s.at + length(l.head) as start,
                                                                     s.at + length(l.head) + length(l.body) as end)),
                                 s.spans) as spans),
             s -> s.spans)"""
    )
    return views.select(
        "conv_id",
        "perspective",
        "part",
        "piece",
        F.size("lines").alias("messages"),
        F.array_join(F.expr("transform(lines, l -> concat(l.head, l.body, '\\n'))"), "").alias("rendered"),
        spans.alias("spans"),
    )


def rotate_perspectives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participant's view of the ``conversations`` table."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))
