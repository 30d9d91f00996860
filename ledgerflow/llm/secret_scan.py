"""Find credentials in texts, scanning every distinct text once per rule version.

Texts are blobs named by their SHA-256.  The ledger is a table of findings by
(blob, rule version): a scan takes only the blobs that it does not hold yet,
appends them, and joins the findings back to every document that has the text,
so the history of a corpus is not scanned again when a new version arrives.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir
from ledgerflow.sources.tables import path_exists

#: The lines around a private key, after BEGIN or END.
_LABEL = r" [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: Line breaks of a key may be written as backslash and letter, as in JSON.
_GAP = r"(?:\s|\\[nr])+"
_LINE = r"(?=[ \t\r]*(?:\n|\\[nr]|\Z))"
#: A key reaches to its END line.  Without one, it reaches over its headers and all base64 that follows:
#: long or padded runs, and short ones that end a line.
_KEY = (
    rf"-----BEGIN{_LABEL}(?:(?:(?!-----BEGIN )[\s\S])*?-----END{_LABEL}"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*)*"
    rf"(?:{_GAP}(?:[A-Za-z0-9+/]{{16,}}=*|[A-Za-z0-9+/]*=+|[A-Za-z0-9+/]+{_LINE}))*)"
)

#: kind, pattern, group whose length counts, least length.
RULES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private_key", _KEY, 0, 1),
]
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


def rule_version(rules: list[tuple] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, patterns: list[tuple[str, re.Pattern, int, int]]) -> list[dict]:
    """Spans of each kind, leftmost and without overlap, by start and then in the order of the rules."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(patterns):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _scan(rules: list[tuple]):
    version = rule_version(rules)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in rules]
        for batch in batches:
            found = [find_secrets(t, patterns) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(found), pa.string()), pa.array(found, spans)], names=["blob", "rules", "spans"]
            )

    return run


def _blob() -> Column:
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)


def update_ledger(docs: DataFrame, ledger: str, rules: list[tuple] = RULES) -> DataFrame:
    """Scan the texts that the ledger folder does not hold for these rules, append them and return its rows."""
    spark = docs.sparkSession
    blobs = docs.groupBy(_blob().alias("blob")).agg(F.first(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    own = F.col("rules") == rule_version(rules)
    if path_exists(spark, ledger):
        blobs = blobs.join(spark.read.schema(LEDGER).parquet(ledger).where(own), "blob", "left_anti")
    blobs.mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(own).dropDuplicates(["blob"])


def scan_secrets(docs: DataFrame, ledger: str | None = None, rules: list[tuple] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty.  ``ledger`` is a folder on shared storage that
    later scans go on with; without one, a new ledger is kept for this run.
    """
    found = update_ledger(docs, ledger or work_dir(docs.sparkSession, "secrets"), rules)
    return docs.select("doc_id", _blob().alias("blob")).join(found, "blob").select("doc_id", "spans")


def mask_secrets(docs: DataFrame, ledger: str | None = None, rules: list[tuple] = RULES) -> DataFrame:
    """``docs`` with every character of a secret replaced by an asterisk; all rows and columns stay.

    Columns may have any names; a null text stays null.
    """
    found = update_ledger(docs, ledger or work_dir(docs.sparkSession, "secrets"), rules).where(F.size("spans") > 0)
    found = found.select(F.col("blob").alias("found_blob"), F.col("spans").alias("found_spans"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _blob().alias("blob"))
    rows = rows.join(found, F.col("blob") == F.col("found_blob"), "left")
    hide = lambda text, s: F.overlay(text, F.repeat(F.lit("*"), (s["end"] - s["start"]).cast("int")), (s["start"] + 1).cast("int"))
    text = F.when(F.col("found_spans").isNull(), F.col("row.text")).otherwise(F.aggregate("found_spans", F.col("row.text"), hide))
    return rows.select(*((text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
