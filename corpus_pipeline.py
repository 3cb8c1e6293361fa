"""From raw documents to training tokens, in stages written one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import workspace
from lendlens.llm.byte_bpe import encode_documents
from lendlens.llm.decontamination import drop_contaminated
from lendlens.llm.jobs import read, tokenizer_file
from lendlens.llm.near_duplicates import near_duplicate_groups
from lendlens.llm.quality_rules import keep_good_documents
from lendlens.llm.secret_scan import mask_secrets
from lendlens.operators.components import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % alike).

    Rows that repeat a ``doc_id`` stay or go together; rows without one stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=5, percent=80)
    # Written first, so that Spark knows their size and moves the texts only if the ids are too many to broadcast.
    copies = written(groups.where("not kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked and lengths brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's table is kept in the shared folder."""
    docs, folder = read(spark, sf_dir, "documents"), workspace.new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
