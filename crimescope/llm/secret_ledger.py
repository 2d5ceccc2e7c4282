"""Scans for secrets with a ledger of the text versions already scanned.

Every version of a document is named by the SHA-256 of its text (its blob).  The ledger records
which rules, by version, each blob has been scanned with, and what they found.  A run scans one
copy of each blob, and only with rules the ledger lacks, then joins the findings back to every
document that holds the blob.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimescope.llm.tables import free_name, read_table
from crimescope.session import output_root


class Rule(NamedTuple):
    """What one kind of secret looks like; raise the version when the pattern changes."""

    kind: str
    version: int
    pattern: str
    group: int = 0  # the part of a match whose length counts
    least: int = 1


# The keywords and characters of assigned secrets, the prefix of access keys, and runs of hex digits.
RULES = (
    Rule("assign", 1, r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
SPAN = "struct<start:int,place:int,end:int,kind:string,version:int>"
PART = 4096  # characters; texts are cut into such parts before secrets are taken out
MATCHES = "array<struct<place:int,turn:int,gap:int,size:int,value:int>>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


def _name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _matches(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost non-overlapping matches in turn, each with the lengths of the gap before it, of itself and of its value."""
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    lengths = F.transform(steps, lambda item, turn: F.struct(
        F.lit(place).alias("place"), turn.alias("turn"), F.length(item["gap"]).alias("gap"),
        F.length(item["match"]).alias("size"), F.length(item["value"]).alias("value")))
    return F.when(text.rlike(rule.pattern), lengths).otherwise(F.array().cast(MATCHES))


def _locate(matches: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans of each blob, from `matches` (blob, rules, matches); end is exclusive, in characters.

    Positions are running sums over the matches of one text, whose number doesn't matter to any other.
    A blob that several rows hold is counted once.
    """
    rows = matches.select("blob", "rules", F.explode_outer("matches").alias("m")).repartition("blob").distinct()
    end = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(
        Window.partitionBy("blob", "m.place").orderBy("m.turn")).cast("int")
    named = F.array(*[F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"))
                      for rule in rules])
    placed = rows.withColumn("end", end).withColumn("rule", F.get(named, F.col("m.place")))
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), F.col("m.place").alias("place"), "end",
                    F.col("rule.kind").alias("kind"), F.col("rule.version").alias("version"))
    kept = F.when(F.col("m.value") >= F.col("rule.least"), span)
    return placed.groupBy("blob", "rules").agg(F.sort_array(F.collect_list(kept)).cast(f"array<{SPAN}>").alias("spans"))


def _versions(docs: DataFrame, *columns: str) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", *columns, text.alias("version"), F.sha2(text, 256).alias("blob"))


def scan_versions(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, and return blob and spans of all blobs in it that hold secrets.

    `ledger` is the folder of the ledger, made if absent and added to.
    """
    spark = docs.sparkSession
    versions = _versions(docs)
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    past = spark.read.schema(LEDGER).parquet(ledger)
    names = F.array(*[F.lit(_name(rule)) for rule in rules])
    seen = past.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    unseen = (versions.groupBy("blob").agg(F.min("doc_id").alias("holder")).join(seen, "blob", "left")
              .select(F.col("blob").alias("unseen_blob"), "holder",
                      F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
              .filter(F.size("rules") > 0))
    texts = versions.join(unseen, (F.col("blob") == F.col("unseen_blob")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    found = [F.when(F.array_contains("rules", _name(rule)), _matches(F.col("version"), rule, place))
             .otherwise(F.array().cast(MATCHES)) for place, rule in enumerate(rules)]
    _locate(texts.select("blob", "rules", F.concat(*found).alias("matches")), rules).write.mode("append").parquet(ledger)
    return (spark.read.schema(LEDGER).parquet(ledger).filter(F.size("spans") > 0)
            .select("blob", F.explode("spans").alias("span"))
            .filter(F.concat_ws("@", "span.kind", "span.version").isin([_name(rule) for rule in rules]))
            .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in each document: doc_id, blob and spans, ordered by start, then by rule.

    Null texts count as empty.  There is one row for each row of `docs`, whose other columns are
    ignored.
    """
    return _versions(docs).select("doc_id", "blob").join(scan_versions(docs, ledger, rules), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each secret replaced by its kind in brackets.

    Spans that overlap are replaced once.  Texts without secrets stay as they are, null ones included.
    A column n_chars, if there, follows the text.
    """
    text = F.col("text").cast("string")
    blob, cuts, parts = free_name(docs, "blob"), free_name(docs, "cuts"), free_name(docs, "parts")

    def between(start: Column, end: Column) -> Column:
        """The text from start to end, taken from the parts that hold it."""
        first = F.floor(start / PART).cast("int")
        held = F.slice(F.col(parts), first + 1, F.floor(end / PART).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * PART + 1, end - start)

    # Where the text left of each span was last cut: the farthest end of the spans before it.
    before = Window.partitionBy("blob").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (scan_versions(docs, ledger, rules).select("blob", F.explode("spans").alias("span"))
             .withColumn("after", F.coalesce(F.max("span.end").over(before), F.lit(0))))
    found = spans.groupBy(F.col("blob").alias(blob)).agg(F.struct(
        F.sort_array(F.collect_list(F.struct("span.start", "span.place", "after", "span.kind"))).alias("spans"),
        F.max("span.end").alias("last")).alias(cuts))
    marked = (docs.withColumn(blob, F.sha2(F.coalesce(text, F.lit("")), 256)).join(found, blob, "left")
              .withColumn(parts, F.when(F.col(cuts).isNotNull(), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)))))
    pieces = F.transform(F.col(cuts)["spans"], lambda span: F.when(
        span["start"] >= span["after"],
        F.concat(between(span["after"], span["start"]), F.lit("["), span["kind"], F.lit("]"))).otherwise(""))
    clean = marked.withColumn("text", F.when(F.col(cuts).isNull(), F.col("text")).otherwise(
        F.concat(F.array_join(pieces, ""), between(F.col(cuts)["last"], F.length(text)))))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col(cuts).isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(kind)))
    return clean.select(*docs.columns)


def standing_ledger(spark: SparkSession) -> str:
    """The ledger under the session's output folder, which all runs add to."""
    return f"{output_root(spark)}/secret-ledger"


def scan_corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans, and their digest.

    Texts that an earlier run has scanned with the same rules are not scanned again.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"), standing_ledger(spark))
    joined = F.concat_ws(",", F.transform(
        "spans", lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
