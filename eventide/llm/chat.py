"""Chat template with a loss mask that reads back exactly.

A turn is rendered as

    ### role:
    text
    </turn>

and the parser takes back one backslash before every control string (``###`` or
``</turn>``) that has one. Each turn is first rendered as it is and parsed again.
If the parser does not recover the turn, or its text holds a control string at
all, every control string gets one more backslash. The round trip is then exact,
and no text can look like the mark of a turn.

Turns are ordered by number, then role and text. A null text or role is empty.
Everything is Spark SQL expressions; a conversation is one row, and its turns
are gathered by one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import let
from eventide.session import materialize

TURN_END = "\n</turn>\n"
CONTROL = r"(?:###|</turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{CONTROL})", "$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(":\n"))


def parse(formatted: Column) -> Column:
    """Turns (role, text) of rendered text."""

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, ":\n")
        return F.struct(
            F.url_decode(F.substring(piece, F.lit(5), colon - 5)).alias("role"),
            unescape(F.substring(piece, colon + 2, F.char_length(piece))).alias("text"),
        )

    return let(F.split(formatted, TURN_END, -1), lambda pieces: F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: formatted text and the loss spans of its assistant turns.

    Spans are code points, end exclusive, of the texts as they are rendered.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    plain = F.concat(_head(F.col("role")), F.col("text"), F.lit(TURN_END))
    same = let(parse(plain), lambda back: (F.size(back) == 1) & (F.get(back, F.lit(0))["text"] == F.col("text")))
    same = same & ~F.col("text").rlike(CONTROL)
    rows = rows.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("head_chars", F.char_length(_head(F.col("role")))).withColumn("body_chars", F.char_length("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.col("head_chars") + F.col("body_chars") + len(TURN_END)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("stop", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.col("stop") - len(TURN_END)
    gathered = rows.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("place", F.concat(_head(F.col("role")), F.col("body"), F.lit(TURN_END)).alias("rendered"))
            )
        ).alias("turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == "assistant", F.struct((end - F.col("body_chars")).alias("start"), end.alias("end"))))
        ).alias("loss_spans"),
    )
    return gathered.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), "loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold: all turns, and the text under the loss mask."""
    text = F.col("formatted")
    under_loss = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), ""
    )
    read = formatted.select("conv_id", text, parse(text).alias("turns"), under_loss.alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length(text).cast("long").alias("formatted_chars"),
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, write them, and digest what the written table says."""
    return read_back(materialize(format_conversations(turns), "chat"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return formatted_digests(spark.read.parquet(f"{data_dir}/conversations.parquet"))
