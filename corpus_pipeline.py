"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The
three filters return rows of ``docs`` unchanged, including any extra columns. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import jaccard, jobs, language, quality
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return quality.keep_good(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop unidentified texts.

    Classification uses only the text, so a null label does not cause a document to be dropped.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document chunk."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
