"""Prepare a text corpus for training: filter, deduplicate, mask secrets, pack.

Each stage takes (spark, docs, source folder) and returns a DataFrame, which is
written to the shared work folder and read again as the next stage's input.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exact_dedup import drop_copies
from ledgerflow.llm.jaccard_join import jaccard_components
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality_rules import keep_good
from ledgerflow.llm.queries import tokenizer_path
from ledgerflow.llm.secret_scan import mask_secrets
from ledgerflow.llm.storage import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows without an id stay.

    Near-duplicates share four fifths of their distinct five-word runs.
    """
    extra = jaccard_components(docs, threshold="0.8", length=5).where("doc_id != component_id").select(F.col("doc_id").alias("_extra_id"))
    return docs.join(extra, docs["doc_id"] == extra["_extra_id"], "left_anti")


def secret_scans(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Mask the secrets in every text; all documents stay."""
    return mask_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("secret scans", secret_scans),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, source)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source)
