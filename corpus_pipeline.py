"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the directory of corpus
tables. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm.language import filter_by_language, train_language_model
from stormledger.llm.mixing import apply_mix, plan_mix
from stormledger.llm.packing import pack_best_fit
from stormledger.llm.quality import fit_to_labels, filter_by_quality
from stormledger.llm.queries import (
    MIX_PARAMS,
    NEAR_DEDUP_PARAMS,
    SEQUENCE_COSTS,
    read_table,
    token_counts,
)
from stormledger.llm.simhash import drop_near_duplicates
from stormledger.storage.scratch import ScratchSpace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents ranked below the quantile threshold that separates bad labels from good."""
    return filter_by_quality(
        docs, fit_to_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus languages."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return apply_mix(docs, plan_mix(docs, **MIX_PARAMS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents, including repeats, into training sequences."""
    return pack_best_fit(token_counts(docs), SEQUENCE_COSTS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table.

    Each stage's output is materialized as Parquet in shared storage, and cleaned up once the next
    stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        with scratch.in_use():
            docs = materialize(stage(spark, docs, sf_dir))
        if previous_scratch is not None:
            previous_scratch.free()
        previous_scratch = scratch
    return docs
