"""Ready-made jobs ``job(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendlens.llm.byte_bpe import encoding_round_trip
from lendlens.llm.decontamination import benchmark_overlaps
from lendlens.llm.license_scan import scan_licenses
from lendlens.llm.near_duplicates import near_duplicate_groups
from lendlens.llm.personal_data import find_personal_data
from lendlens.llm.quality_rules import quality_report
from lendlens.llm.secret_scan import scan_secrets
from lendlens.llm.token_counts import token_counts
from lendlens.llm.top_products import scaled_components, top_products
from lendlens.llm.toxicity import toxicity_scores


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict per document."""
    return quality_report(read(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score per document, learned from the labels that aren't held out."""
    return toxicity_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return benchmark_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices per document."""
    return scan_licenses(read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document; a document's source is their owner."""
    return scan_secrets(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens per document."""
    return token_counts(read(spark, tables_dir, "documents"), tokenizer_file())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers per document."""
    return find_personal_data(read(spark, tables_dir, "documents"))


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids per document and the text they decode to, as digests."""
    return encoding_round_trip(read(spark, tables_dir, "documents"), tokenizer_file())


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product with every twentieth one, over all vectors."""
    return top_products(scaled_components(read(spark, tables_dir, "embeddings")), "vec_id % 20 = 0")
