"""Token ids stored as raw binary shards, with a minimal perfect hash index from key to location.

Texts are range-partitioned by key in a single shuffle, and each task encodes and writes its own
shard. The index is built from the keys alone, in partitions of bounded size. See ``token_files``
for the file format. The folder must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormledger.llm.batches import (
    changes,
    slice_by_size,
    configure_arrow_batch_size,
    slice_runs,
)
from stormledger.llm.hashing import digest, digest_matrix
from stormledger.llm.token_files import (
    IDS,
    INDEX,
    MANIFEST,
    TokenStoreReader,
    create_file,
    file_name,
    serialize_index,
    write_file_entries,
)
from stormledger.llm.tokens import CachingEncoder, sanitize_text, broadcast_tokenizer
from stormledger.operators.frames import create_literal_df
from stormledger.storage.files import SharedPath

_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard int, offset bigint, n_tokens int"
_IDS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    keys_per_index_part: int = 100_000,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending key order.

    Keys are integers or strings. Ids use two bytes if the vocabulary fits, otherwise four. The
    folder must be new or empty; existing data is never overwritten.

    A null or empty text is stored as just the end id, and long texts are never truncated. Every row
    is stored. Rows with duplicate keys are ordered by text hash, and only the first is indexed.
    Null keys sort last. Use ``read_unindexed_tokens`` to read the rows that are not indexed.
    Empty input produces an empty store. Other columns are ignored.
    """
    if not 0 <= end_id < 2**31 or keys_per_index_part < 1:
        raise ValueError(
            "end_id must fit 31 bits and keys_per_index_part must be positive"
        )
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    if root.children():
        raise FileExistsError(f"{folder} is not empty")
    configure_arrow_batch_size(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    max_id = max(end_id, *Tokenizer.from_str(tokenizer.value).get_vocab().values())
    id_type = "<u2" if max_id < 2**16 else "<u4"
    for name in (IDS, INDEX):
        (root / name).make_folder()

    texts = docs.select(
        F.col(key_column).alias("key"), F.col(text_column).alias("text")
    )
    shard_output = _write_shards(texts, root.uri, tokenizer, id_type, end_id)
    shard_output.write.parquet(str(root / "keys"))
    locations = spark.read.schema(shard_output.schema).parquet(str(root / "keys"))
    row_count = locations.count()
    part_count = row_count // keys_per_index_part + 1
    # As in Spark's commit protocol, the driver collects only per-file metadata.
    by_shard = locations.groupBy(F.col("shard").alias("number"), "attempt")
    shards = by_shard.agg(F.sum("n_tokens").alias("size")).toArrow()
    shard_count = int(shards["number"].to_numpy().max(initial=-1)) + 1
    write_file_entries(root.uri, IDS, shards, shard_count)
    index_parts = _write_index(locations, root.uri, part_count).toArrow()
    write_file_entries(root.uri, INDEX, index_parts, part_count)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": shard_count,
        "index_parts": part_count,
        "unindexed_rows": row_count - int(index_parts["size"].to_numpy().sum()),
    }
    (root / MANIFEST).create_text(json.dumps(manifest))


def read_stored_keys(
    spark: SparkSession, folder: str, key_column: str = "doc_id"
) -> DataFrame:
    """Read the key of every stored document. The index itself holds only key fingerprints."""
    return spark.read.parquet(f"{folder}/keys").select(F.col("key").alias(key_column))


def look_up_tokens(
    keys: DataFrame, folder: str, *, as_bytes: bool = False, key_column: str = "doc_id"
) -> DataFrame:
    """Look up documents in the index and return one row per distinct key found.

    Each row has the key, ``start`` (the number of ids stored before the document), ``n_tokens`` and
    ``ids`` (an array or, with ``as_bytes``, packed little-endian 32-bit integers). Null and unknown
    keys are dropped; an unknown key is a false positive with probability 2**-64.
    """
    root = SharedPath(keys.sparkSession, folder)
    uri = root.uri
    part_count = json.loads((root / MANIFEST).read_text())["index_parts"]

    def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenStoreReader(uri)
        for batch in batches:
            parts = batch["part"].to_numpy()
            for rows in slice_runs(changes(parts)):
                found, slots = reader.locate(
                    parts[rows.start], digest_matrix(batch["digest"][rows])
                )
                location = {
                    name: np.ascontiguousarray(slots[name])
                    for name in _LOCATION_COLUMNS
                }
                yield pa.record_batch(
                    {"key": batch["key"][rows].filter(found), **location}
                )

    lookup_keys = keys.select(F.col(key_column).alias("key")).dropna().distinct()
    locations = (
        lookup_keys.withColumns(_index_address(part_count))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(locate_keys, f"{lookup_keys.schema.toDDL()}, {_LOCATION_SCHEMA}")
    )
    return _fetch_tokens(locations, uri, as_bytes).withColumnRenamed("key", key_column)


def read_unindexed_tokens(
    spark: SparkSession,
    folder: str,
    *,
    as_bytes: bool = False,
    key_column: str = "doc_id",
) -> DataFrame:
    """Read the rows that are not indexed because their key is null or duplicates an earlier row's.

    The schema matches ``look_up_tokens``. These rows and the lookup results for all keys from
    ``read_stored_keys`` together cover the whole store.
    """
    root = SharedPath(spark, folder)
    locations = spark.read.parquet(str(root / "keys")).select("key", *_LOCATION_COLUMNS)
    if json.loads((root / MANIFEST).read_text())["unindexed_rows"]:
        locations = locations.join(
            _get_first_locations(locations), ["shard", "offset"], "left_anti"
        )
        return _fetch_tokens(locations, root.uri, as_bytes).withColumnRenamed(
            "key", key_column
        )
    return create_literal_df(
        spark, _fetched_schema(locations, as_bytes)
    ).withColumnRenamed("key", key_column)


def _fetch_tokens(locations: DataFrame, uri: str, as_bytes: bool) -> DataFrame:
    """Read the token ids at the given locations, coalescing adjacent reads."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenStoreReader(uri)
        for batch in batches:
            for rows in slice_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_READ):
                yield _read_token_batch(batch[rows], reader, as_bytes)

    # Tiny location rows expand to large id arrays, so Spark must not coalesce these partitions.
    partition_count = int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        locations.repartition(partition_count, *_read_range_keys())
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(fetch_partition, _fetched_schema(locations, as_bytes))
    )


def _fetched_schema(locations: DataFrame, as_bytes: bool) -> str:
    key_field = locations.select("key").schema.toDDL()
    ids_type = "binary" if as_bytes else "array<int>"
    return f"{key_field}, start bigint, n_tokens bigint, ids {ids_type}"


def _write_shards(
    texts: DataFrame, uri: str, tokenizer: Broadcast[str], id_type: str, end_id: int
) -> DataFrame:
    """Write one shard per key range and return each row's location and task ``attempt`` id."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        task = TaskContext.get()
        encoder = CachingEncoder(tokenizer.value)
        tokens_written = 0
        with create_file(
            uri, file_name(IDS, task.partitionId(), task.taskAttemptId())
        ) as file:
            for batch in chain([first_batch], batches):
                lengths = [np.zeros(0, np.int32)]
                for ids in encoder.encode(batch["text"]):
                    ends = ids.offsets.to_numpy()[1:]
                    file.write(
                        np.insert(ids.values.to_numpy().astype(id_type), ends, end_id)
                    )
                    lengths.append(ids.value_lengths().to_numpy() + 1)
                n_tokens = np.concatenate(lengths)
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "attempt": np.full(len(batch), task.taskAttemptId(), np.int64),
                        "shard": np.full(len(batch), task.partitionId(), np.int32),
                        "offset": tokens_written + np.cumsum(n_tokens) - n_tokens,
                        "n_tokens": n_tokens,
                    }
                )
                tokens_written += int(n_tokens.sum())

    # The input partition id breaks ties between exact duplicates, which could otherwise cause skew.
    tiebreakers = {"text_hash": F.xxhash64("text"), "split": F.spark_partition_id()}
    sort_keys = [F.asc_nulls_last("key"), *tiebreakers]
    key_field = texts.select("key").schema.toDDL()
    return (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("key", sanitize_text(F.col("text")).alias("text"))
        .mapInArrow(write_shard, f"{key_field}, attempt bigint, {_LOCATION_SCHEMA}")
    )


def _write_index(locations: DataFrame, uri: str, part_count: int) -> DataFrame:
    """Write the index partitions and return the ``number``, ``attempt`` and ``size`` of each."""

    def write_index_part(part: pa.Table) -> pa.Table:
        part_id = part["part"][0].as_py()
        attempt_id = TaskContext.get().taskAttemptId()
        with create_file(uri, file_name(INDEX, part_id, attempt_id)) as file:
            file.write(serialize_index(digest_matrix(part["digest"]), part))
        return pa.table(
            {"number": [part_id], "attempt": [attempt_id], "size": [len(part)]}
        )

    return (
        _get_first_locations(locations)
        .withColumns(_index_address(part_count))
        .select("part", "digest", *_LOCATION_COLUMNS)
        .groupBy("part")
        .applyInArrow(write_index_part, "number bigint, attempt bigint, size bigint")
    )


def _get_first_locations(locations: DataFrame) -> DataFrame:
    """Return the first location of each non-null key, which is the one that is indexed."""
    return (
        locations.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("first"))
        .select("key", "first.*")
    )


def _index_address(part_count: int) -> dict[str, Column]:
    key_digest = digest(F.col("key"))
    return {"digest": key_digest, "part": F.pmod(key_digest["high"], F.lit(part_count))}


def _read_range_keys() -> list[Column]:
    """Return partition keys for the shard range, about one read long, where a document starts."""
    return [F.col("shard"), F.floor(F.col("offset") / _IDS_PER_READ)]


def _read_token_batch(
    locations: pa.RecordBatch, reader: TokenStoreReader, as_bytes: bool
) -> pa.RecordBatch:
    shards, offsets, lengths = (
        locations[name].to_numpy() for name in _LOCATION_COLUMNS
    )
    values = reader.read(shards, offsets, lengths).astype("<i4")
    list_offsets = np.r_[0, np.cumsum(lengths)]
    if as_bytes:
        byte_offsets = pa.array(list_offsets * values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, byte_offsets, pa.py_buffer(values)]
        ids = pa.Array.from_buffers(pa.binary(), len(locations), buffers)
    else:
        ids = pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)
    return pa.record_batch(
        {
            "key": locations["key"],
            "start": reader.starts(shards, offsets),
            "n_tokens": lengths.astype(np.int64),
            "ids": ids,
        }
    )
