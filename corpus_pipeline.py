"""Turn raw documents into packed training sequences: two quality filters, near-deduplication, and sequence packing.

Each stage takes a session, the previous stage's output, and the table directory. Every stage processes full texts of
any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.line_quality import filter_by_quality
from tallyhouse.llm.quality_rules import filter_by_quality_rules
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.files import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the line-level quality classifier.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, queries.fit_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and are not outliers for their language and source, which may be null.

    Null and blank texts are dropped. Duplicate rows are counted individually, and are either all kept or all dropped.
    """
    return filter_by_quality_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. A null text yields one chunk containing the EOS token id.

    Duplicate rows are packed separately.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    The filtering stages preserve all columns, regardless of name. Empty input produces an empty result.
    """
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
