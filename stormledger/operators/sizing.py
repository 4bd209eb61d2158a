"""Size checks that decide when to broadcast, salt or use a single-task fast path.

These checks affect performance only, never results. Both thresholds are Spark session settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName
from stormledger.storage.scratch import materialize

SMALL_INPUT_BYTES = "spark.stormledger.smallInputBytes"
HOT_KEY_ROWS = "spark.stormledger.hotKeyRows"
DEFAULTS = {SMALL_INPUT_BYTES: 8 * 1024 * 1024, HOT_KEY_ROWS: 50_000}

# A key outside the top n holds less than 1/n of all rows, so it needs no skew handling.
MAX_HOT_KEYS = 5_000
# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLE_HITS = 50
# A source with fewer bytes per core than this may have fewer row groups than cores.
_BYTES_PER_BUSY_CORE = 16 * 1024 * 1024
# Logical plan nodes that neither shuffle nor send batches of rows to Python.
_SCAN_STEPS = {"LogicalRelation", "Range", "Project", "Filter", "Generate", "Union"}


def is_small(df: DataFrame) -> bool:
    """Return whether every source of ``df`` is a small fraction of a typical task's input.

    If the threshold is set to 0, only an empty input counts as small.
    """
    return _largest_source_bytes(df) <= _get_int_setting(df, SMALL_INPUT_BYTES)


def has_few_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` reads from small files and has at most ``max_rows`` rows."""
    return is_small(df) and df.count() <= max_rows


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its inputs are large, making it cheap to reread and measure."""
    return df if is_small(df) else materialize(df)


def materialize_unless_scan(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is a plain scan that is just as cheap to rerun."""
    return df if _is_plain_scan(df) else materialize(df)


def materialize_and_check_size(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Return ``df``, materialized if needed, and whether it is small and within ``max_rows``."""
    df = materialize_unless_scan(df)
    return df, has_few_rows(df, max_rows)


def repartition_small_input(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too small to use all cores.

    Small files often have a single row group, which only one task can read. Larger inputs are
    returned unchanged, as are inputs with at least one file per two cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_large = _largest_source_bytes(df) > num_cores * _BYTES_PER_BUSY_CORE
    if is_large or 2 * len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores, *partition_cols)


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys detected by sampling, or None if there are none."""
    key_hash = F.xxhash64(*keys)
    threshold = _get_int_setting(df, HOT_KEY_ROWS)
    hot_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction=min(1.0, _SAMPLE_HITS / threshold), seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") >= min(threshold, _SAMPLE_HITS))
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def _largest_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest source, from the statistics Spark uses to plan broadcasts.

    An unknown size is treated as very large. No Spark job is triggered. PySpark has no wrapper for
    these statistics, and ``inputFiles`` would fetch every file name.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    max_bytes = 0
    while sources.hasNext():
        max_bytes = max(
            max_bytes, int(str(sources.next().computeStats().sizeInBytes()))
        )
    return max_bytes


def _is_plain_scan(df: DataFrame) -> bool:
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _SCAN_STEPS:
            return False
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return True


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(DEFAULTS[name])))
