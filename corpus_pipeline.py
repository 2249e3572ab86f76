"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the corpus folder. All stages but the last
preserve their input columns, regardless of column names, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.llm.bpe import encode
from bindery.llm.decontamination import drop_contaminated
from bindery.llm.documents import read_table
from bindery.llm.quality import drop_low_quality
from bindery.llm.queries import round_trip_digests
from bindery.llm.simhash import drop_near_duplicates
from bindery.llm.suffix_trees import strip_repeated_passages
from bindery.sources.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop emptied documents. Unaffected rows pass through."""
    return strip_repeated_passages(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text), token count, and digests of the IDs and decoded text."""
    return encode(docs, decoded=True).select("doc_id", *round_trip_digests(), "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir), name)
            scratch.release(previous_docs)
        return scratch.result(final_stage(spark, docs, sf_dir), final_stage_name)
