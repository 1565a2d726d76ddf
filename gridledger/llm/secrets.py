"""Find secrets in versioned texts with an incremental ledger of scanned blobs.

A text is addressed by its SHA-256.  The ledger remembers which (blob, rule
version) pairs were scanned and what was found.  A scan looks only at blobs
that the ledger lacks for the current rules, once each, however many paths or
versions hold them, and then joins the findings back to every row.

Spans are code-point offsets, end exclusive, found from left to right without
overlap per kind.  A null text is an empty one.  Very long texts are scanned
whole.  Repeated rows get the same findings.  Columns named like the findings
are replaced; others pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.common import let
from gridledger.session import fresh_dir, table_path

#: Rules change together; a new version makes every blob unseen again.
RULE_VERSION = 1


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length its ``group`` must have for a match to count."""

    kind: str
    pattern: str
    group: int
    at_least: int
    #: A cheap test that every text with a match passes.
    hint: str


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12, r"""(?i)(?:word|passwd|secret|token|key)["']?\x20*[:=]"""),
    # A run that is long enough starts where any match starts, so the length can stand in the pattern.
    Rule("access", "AKIA[A-Z0-9]{14,}", 0, 18, "AKIA[A-Z0-9]{14}"),
    Rule("hex", "[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
)
FOUND = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """All spans of one rule.  The pieces between matches and the matches add up to the offsets."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(between.alias("gap"), whole.alias("length"), tested.alias("tested"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(FOUND).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["length"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        found = F.coalesce(state["found"], F.array().cast(FOUND))
        return F.struct(end.alias("at"), F.when(
            x["tested"] >= rule.at_least, F.concat(found, F.array(span))).otherwise(found).alias("found"))

    return F.when(text.rlike(rule.hint), F.aggregate(steps, start, step, lambda s: s["found"])) \
        .otherwise(F.array().cast(FOUND))


def find_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The spans of all rules by start, then in the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, rule, rank) for rank, rule in enumerate(rules)]))


class BlobLedger:
    """Scanned (blob, rule version) pairs and their findings, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def findings(self) -> DataFrame:
        """All pairs scanned so far; one row per blob and rule version."""
        schema = f"blob binary, rule_version int, spans {FOUND}"
        try:
            return self.spark.read.schema(schema).parquet(self.folder)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return self.spark.createDataFrame([], schema)

    def scan(self, docs: DataFrame, rules: tuple[Rule, ...] = RULES,
             rule_version: int = RULE_VERSION) -> DataFrame:
        """Scan what is new and return every row with the ``spans`` of its text."""
        docs = docs.drop("spans")
        text = F.coalesce("text", F.lit(""))
        blob = F.unhex(F.sha2(text.cast("binary"), 256))
        known = self.findings().where(F.col("rule_version") == rule_version)
        # Tasks drop copies before texts are shuffled.
        unseen = (docs.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
                  .join(known.select("blob"), "blob", "left_anti"))
        unseen.select("blob", F.lit(rule_version).alias("rule_version"),
                      let(F.col("text"), lambda t: find_spans(t, rules)).alias("spans")) \
            .write.mode("append").parquet(self.folder)
        seen = self.findings().where(F.col("rule_version") == rule_version).select("blob", "spans")
        return (docs.select(F.struct("*").alias("row"), blob.alias("blob"))
                .join(seen, "blob", "left").select("row.*", "spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document, counted by kind, with their spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = BlobLedger(spark, fresh_dir(spark, "secrets")).scan(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
                        F.sha2(as_text(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        as_text(F.col("spans")).alias("spans"))
