"""Queries that run the operators with production settings on a folder of corpus tables.

The folder holds ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``, each as
``<table>.parquet``. A query needs only the tables that it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.batches import configure_arrow_batch_size
from stormledger.llm.chat import render_perspectives
from stormledger.llm.knn import top_inner_products
from stormledger.llm.language import identify_languages, train_language_model
from stormledger.llm.mixing import plan_mix
from stormledger.llm.packing import pack_best_fit, training_costs
from stormledger.llm.quality import fit_to_labels, score_quality
from stormledger.llm.simhash import near_duplicate_groups
from stormledger.llm.token_store import (
    look_up_tokens,
    read_stored_keys,
    read_unindexed_tokens,
    write_token_store,
)
from stormledger.llm.tokens import broadcast_tokenizer, token_count
from stormledger.llm.urls import ALLOW, BLOCK, classify_urls
from stormledger.operators.frames import create_literal_df
from stormledger.operators.sizing import repartition_small_input
from stormledger.storage.scratch import new_scratch_folder

END_ID = 0
SEQUENCE_COSTS = training_costs([512, 1024, 2048, 4096, 8192])
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
MIX_PARAMS = {"weights": (3, 1, 2), "share": 1.5, "max_copies": 2}
# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, including the end-of-document token."""
    configure_arrow_batch_size(docs.sparkSession)
    count = token_count(
        F.col("text"), broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    )
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return texts.select("doc_id", (count + 1).alias("n_tokens"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation and its loss mask once per role, with that role as the assistant."""
    return render_perspectives(
        read_table(spark, folder, "conversations"), speaker_column="role"
    )


def stored_token_digests(
    spark: SparkSession,
    folder: str,
    store_folder: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then look each up in the index and checksum its tokens.

    Rows with a null or duplicate id are also read back, so every row gets a checksum. Without a
    ``store_folder``, the store is temporary and lasts for the lifetime of the application.
    """
    store_path = store_folder or new_scratch_folder(spark)
    docs = read_table(spark, folder, "documents")
    write_token_store(docs, store_path, end_id=END_ID, tokenizer_path=tokenizer_path)
    indexed = look_up_tokens(
        read_stored_keys(spark, store_path), store_path, as_bytes=True
    )
    all_tokens = indexed.unionByName(
        read_unindexed_tokens(spark, store_path, as_bytes=True)
    )
    return all_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantized to 1/1024."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(1024 * value))

    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), **NEAR_DEDUP_PARAMS
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding a third of the labels out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    ranker = fit_to_labels(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_quality(docs, ranker).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's tokens to positions in packed sequences of 512 to 8,192 tokens."""
    return pack_best_fit(
        token_counts(read_table(spark, folder, "documents")), SEQUENCE_COSTS
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute copies per document for source weights 3:1:2 and a budget of 150% of all words."""
    return plan_mix(read_table(spark, folder, "documents"), **MIX_PARAMS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(
    spark: SparkSession, folder: str, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Classify pages as allowed or blocked by ``URL_RULES``, falling back to a host blocklist."""
    rules = create_literal_df(
        spark, "verdict string, host string, path string", URL_RULES
    )
    return classify_urls(read_table(spark, folder, "pages"), rules, blocked_hosts)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
