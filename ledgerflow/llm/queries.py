"""Runnable corpus jobs: each reads its tables from a folder and returns a DataFrame.

Texts and ids stay in the operators' own results; the jobs return counts and
digests of them, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import secret_scan
from ledgerflow.llm.bpe import encode_documents
from ledgerflow.llm.exact_dedup import duplicate_groups
from ledgerflow.llm.html_text import extract_text
from ledgerflow.llm.jaccard_join import jaccard_components
from ledgerflow.llm.license_scan import scan_licenses
from ledgerflow.llm.nearest import nearest_neighbours
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality_rules import passes, quality_measures
from ledgerflow.llm.resampling import resample
from ledgerflow.llm.storage import documents
from ledgerflow.llm.substring_dedup import remove_repeats


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Counts, shares and the verdict of the quality rules for every document."""
    measures = quality_measures(documents(spark, source))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [c for c in measures.columns if c not in counts]
    return measures.select(*counts, failed.alias("base_failed"), (~failed & passes()).alias("kept"), *rest)


def license_scans(spark: SparkSession, source: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return scan_licenses(documents(spark, source))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scans(spark: SparkSession, source: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_scan.scan_secrets(documents(spark, source))
    many = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *map(many, secret_scan.BASE_KINDS), F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans")
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{source.rstrip('/')}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Importance weight of every document, and which are drawn.

    The share that the labels call good is drawn; without labels, nothing is.
    """
    labels = spark.read.parquet(f"{source.rstrip('/')}/labels.parquet")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return resample(documents(spark, source), labels.where("quality = 1"), share or 0.0)


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it stays."""
    return duplicate_groups(documents(spark, source))


def bpe_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    coded = encode_documents(documents(spark, source), tokenizer_path())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document an earlier one has, and a digest of the others."""
    rest = remove_repeats(documents(spark, source))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """A place in a sequence of 1024 tokens for every piece of every document."""
    return pack_documents(documents(spark, source), tokenizer_path())


def ngram_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_components(documents(spark, source))


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{source.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
