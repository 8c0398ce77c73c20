"""Quality rules for documents and for the hosts they come from.

Rules on a single text are noisy; a host whose documents mostly fail them is
not. Failures are counted by host, each host's failure rate is shrunk towards
that of all hosts by a beta prior fitted to the hosts themselves, and documents
of a host whose shrunk rate is too high are dropped with it.

Everything is Spark SQL expressions. Texts are read once, for a narrow table of
counts; only that table is grouped and joined. A null text has no words. A null
host is a host of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import join_measured, let
from eventide.session import materialize

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOLS_PERCENT = 50
MOST_DUPLICATE_LINES = 50
# A host is dropped when more than this share of its documents is expected to fail.
HOST_FAILURE_RATE = 0.6

BLANKS = r"[ \x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SHINGLE_WORDS = 5


def _repeated_words(words: Column) -> Column:
    """Words covered by five-word windows that the text has twice or more.

    Windows are compared by 64-bit hashes within one text.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(ordered: Column) -> Column:
            def same(i: Column, x: Column) -> Column:
                return F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))

            twice = F.filter(ordered, lambda x, i: same(i - 1, x) | same(i + 1, x))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            lengths = F.transform(
                starts, lambda s, i: F.least(F.lit(SHINGLE_WORDS), F.coalesce(F.get(starts, i + 1) - s, F.lit(SHINGLE_WORDS)))
            )
            return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(let(placed, repeated), total)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]),
    )
    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))
    return F.when(F.size(words) <= SHINGLE_WORDS, F.lit(0).cast("long")).otherwise(found)


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules use, of one whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS, -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, BLANK_CHARACTERS, "") != "")
    length = F.char_length(text)
    counted = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    by_line = let(
        lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    )
    return F.struct(
        counted.alias("words"),
        by_line.alias("lines"),
        F.char_length(F.translate(text, BLANK_CHARACTERS, "")).cast("long").alias("word_chars"),
        (length - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )


def count_documents(documents: DataFrame) -> DataFrame:
    """Counts and rule failures of every document, as a written table."""
    counted = documents.select("doc_id", F.col("source").alias("host"), text_counts(F.col("text")).alias("c"))
    counts = materialize(counted, "text-counts").select(
        "doc_id", "host", "c.words.n_words", "c.word_chars", "c.n_symbols", "c.lines.n_dup_lines", "c.words.n_repeat_words", "c.lines.n_lines"
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    failed = (
        base_failed
        | (100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.col("n_lines"))
    )
    return counts.withColumn("base_failed", base_failed).withColumn("failed", failed)


def host_verdicts(counts: DataFrame) -> DataFrame:
    """Each host's documents, failures, shrunk failure rate and verdict, as a written table."""
    hosts = materialize(
        counts.groupBy("host").agg(F.count("*").alias("n_documents"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "hosts"
    )
    rate = F.col("n_failed") / F.col("n_documents")
    # One row, whatever the number of hosts: moments of the hosts' failure rates.
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).first()
    mean, variance = spread["mean"] or 0.0, spread["variance"] or 0.0
    strength = min(max(mean * (1 - mean) / variance - 1, 2.0), 1000.0) if variance > 0 else 1000.0
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    return materialize(
        hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", shrunk <= HOST_FAILURE_RATE), "host-verdicts"
    )


def judge(documents: DataFrame) -> DataFrame:
    """Counts, rule verdict and final verdict of every document (doc_id, source, text)."""
    counts = count_documents(documents).withColumn("host", F.coalesce(F.concat(F.lit("="), "host"), F.lit("")))
    hosts = host_verdicts(counts).select("host", "failure_rate", "host_kept")
    return join_measured(counts, hosts, "host", F.octet_length("host") + 64).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"), "failure_rate",
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
