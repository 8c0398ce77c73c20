"""Secret scans that read each text once for each version of a rule.

A ledger table holds, for every distinct text (by its SHA-256) and every rule
version that has seen it, the places of what was found. A scan hashes the given
texts, looks up which (text, rule version) pairs the ledger lacks, searches only
those, appends them, and joins the findings back to every row that holds the
text. Copies and old versions of a file are thus searched once, and a new rule
version searches only what it has not seen.

Everything is Spark SQL expressions. A null text counts as empty. If a scan
breaks off after writing, a repeated scan finds its pairs in the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import join_measured, let
from eventide.session import materialize, work_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have ``least`` characters for a match to count.

    ``search`` finds the same matches that count, but passes over short ones quickly.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    search: str | None = None

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# In the order in which findings at one place are listed.
RULES = (
    Rule(
        "assign", 1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32, r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
LEDGER = "blob string, rule string, spans array<struct<start:bigint,stop:bigint>>"


def _pieces(text: Column, rule: Rule) -> Column:
    """For every match in order: characters since the last match, its own, and whether it counts."""
    pattern = rule.search or rule.pattern
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
        matches,
        lambda gap, match: F.struct(
            F.char_length(gap).alias("gap"),
            F.char_length(match).alias("length"),
            (F.char_length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("counts"),
        ),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), pieces)


def _search(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of the texts (blob, text, seen) for the rules each has not seen."""
    searched = F.array(
        *[
            F.struct(
                F.lit(rule.key).alias("rule"),
                F.array_contains("seen", rule.key).alias("known"),
                F.when(~F.array_contains("seen", rule.key), _pieces(F.col("text"), rule)).alias("pieces"),
            )
            for rule in rules
        ]
    )
    found = texts.select("blob", F.inline(searched)).where("not known")
    # Each match's place is the sum of what precedes it. The rows of a text stay in one
    # partition from the search on, so neither this sum nor the grouping shuffles.
    placed = found.select("blob", "rule", F.posexplode_outer("pieces").alias("i", "piece"))
    so_far = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("stop", F.sum(F.col("piece.gap") + F.col("piece.length")).over(so_far))
    span = F.struct((F.col("stop") - F.col("piece.length")).alias("start"), "stop")
    return placed.groupBy("blob", "rule").agg(F.sort_array(F.collect_list(F.when(F.col("piece.counts"), span))).alias("spans"))


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table at ``path``, created if there is none."""
    columns = [f"cast(null as {field.split(' ', 1)[1]}) as {field.split(' ', 1)[0]}" for field in LEDGER.split(", ")]
    spark.range(0).selectExpr(*columns).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def scan(rows: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``rows`` without their text, with the blob id and all findings of the rules' versions.

    ``findings`` holds (start, place of the kind in ``rules``, kind, stop) in order; null if none.
    """
    spark = rows.sparkSession
    ledger = open_ledger(spark, ledger_path)
    keys = [rule.key for rule in rules]
    whole = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(whole.cast("binary"), 256)
    distinct = rows.select(blob.alias("blob"), whole.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    seen = ledger.where(F.col("rule").isin(keys)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    unseen = distinct.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    _search(unseen.where(F.size("seen") < len(rules)), rules).write.mode("append").parquet(ledger_path)

    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    finding = F.struct(
        F.col("span.start").alias("start"), order[F.col("rule")].alias("place"),
        F.split_part("rule", F.lit("@"), F.lit(1)).alias("kind"), F.col("span.stop").alias("stop"),
    )
    # A set, since a scan that was repeated after a failure may have written a pair twice.
    found = (
        spark.read.schema(LEDGER).parquet(ledger_path)
        .where(F.col("rule").isin(keys) & (F.size("spans") > 0))
        .select("blob", "rule", F.explode("spans").alias("span"))
        .groupBy("blob").agg(F.sort_array(F.collect_set(finding)).alias("findings"))
    )
    keep = [F.col(f"`{name}`") for name in rows.columns if name != text]
    return rows.select(*keep, blob.alias("blob")).join(materialize(found, "findings"), "blob", "left")


def scanned_documents(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Findings of every document, by count, digest and places; by default with a new ledger."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scanned = scan(documents, ledger_path or work_dir(spark, "secret-ledger"))
    found = F.coalesce("findings", F.array().cast(scanned.schema["findings"].dataType))
    spans = F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    kinds = F.transform(found, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return scanned.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"), "blob")


def redacted(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with every secret in their texts replaced by its kind in brackets.

    ``n_chars``, where there is one, is the new text's length.
    """
    # Findings are joined to the texts' hashes first, so that texts are not joined with them twice.
    blob = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    scanned = scan(documents.select("doc_id", "text"), work_dir(spark, "secret-ledger")).where("findings is not null")
    # Each finding with the end of what comes before it, so that a text is cut in one pass.
    spans = scanned.select("blob", "findings").dropDuplicates(["blob"]).select("blob", F.inline("findings"))
    before = Window.partitionBy("blob").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.max("stop").over(before), F.lit(0)))
    cuts = F.sort_array(F.collect_list(F.struct("start", "place", "kind", "before", "stop")))
    found = materialize(spans.groupBy("blob").agg(cuts.alias("findings"), F.max("stop").alias("last")), "redactions")
    return _redact(documents.withColumn("__blob", blob), found, documents.columns)


def _redact(documents: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    found = found.select(F.col("blob").alias("__blob"), F.col("findings").alias("__found"), F.col("last").alias("__last"))
    joined = join_measured(documents, found, "__blob", 80 + 56 * F.size("__found"))

    def part(chars: Column, start: Column, stop: Column) -> Column:
        """Text between two places; with four bytes a character, it is found without a walk through the text."""
        return F.decode(F.substring(chars, (4 * start + 1).cast("int"), (4 * F.greatest(stop - start, F.lit(0))).cast("int")), "UTF-32")

    def masked(chars: Column) -> Column:
        pieces = F.transform("__found", lambda x: F.concat(
            part(chars, x["before"], x["start"]),
            F.when(x["start"] >= x["before"], F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise(""),
        ))
        return F.concat(F.array_join(pieces, ""), part(chars, F.col("__last"), F.char_length("text").cast("long")))

    text = F.when(F.col("__found").isNull(), F.col("text")).otherwise(let(F.encode("text", "UTF-32"), masked))
    out = joined.withColumn("text", text)
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.col("__found").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return out.select(*[F.col(f"`{name}`") for name in columns])
