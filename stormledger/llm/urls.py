"""URL filtering with allow/block rules and a host blocklist, backed by a Bloom filter cascade.

A URL can only match an entry made of a suffix of its host and a prefix of its path. Across the
corpus, these candidates form the cascade's universe. One pass over the URLs builds the cascade and
a second classifies them, so the pages are never joined or shuffled, and hosts with many pages
cause no skew.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.bloom_cascade import check_membership, build_cascade
from stormledger.operators.frames import with_columns_no_pushdown
from stormledger.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_CASCADE_KEYS = 10_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    max_cascade_keys: int = MAX_CASCADE_KEYS,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns. A rule
    matches URLs on its host or any subdomain by path prefix. The longest match wins; ties go to the
    block rule, then to the longer host. If no rule matches, a URL is blocked when its ``host`` or a
    parent domain is in ``blocked_hosts``, and allowed otherwise.

    Lists with more than ``max_cascade_keys`` entries are split into hash buckets, each with its own
    cascade and pass, to bound the broadcast size.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Entries with a
    null or empty host or a null verdict match nothing, a null path matches every path, and an
    invalid verdict raises an error. Duplicate entries count once, while duplicate input rows are
    preserved. Ids may be null, URLs may be any length, and empty input returns no rows. Other
    columns are ignored.
    """
    urls = pages.select(F.col(id_column).alias("row"), F.col(url_column).alias("url"))
    classified = _apply_url_rules(urls, rules, blocked_hosts, max_cascade_keys)
    return classified.withColumnRenamed("row", id_column)


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    max_cascade_keys: int = MAX_CASCADE_KEYS,
    url_column: str = "url",
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with all their columns."""
    urls = pages.select(F.struct("*").alias("row"), F.col(url_column).alias("url"))
    classified = _apply_url_rules(urls, rules, blocked_hosts, max_cascade_keys)
    return classified.filter(F.col("verdict") == ALLOW).select("row.*")


def url_host(url: Column) -> Column:
    """Extract the host of a URL, as defined by ``classify_urls``."""
    return _ascii_lower(_url_part(url, 1))


def _apply_url_rules(
    urls: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None,
    max_cascade_keys: int,
) -> DataFrame:
    entries = materialize(_entries(rules, blocked_hosts))
    shape = F.struct(
        "is_rule",
        "blocks",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("chars"),
    )
    # The number of distinct shapes is bounded by entry length, not by entry count.
    entry_stats = entries.agg(
        F.count("*"), F.to_json(F.collect_set(shape)), F.count_distinct(shape)
    )
    entry_count, shapes_json, shape_count = entry_stats.first()
    shapes_schema = (
        "array<struct<is_rule: boolean, blocks: boolean, labels: int, chars: int>>"
    )
    candidates = _candidate_entries(F.from_json(F.lit(shapes_json), shapes_schema))

    url = F.col("url")
    matches = with_columns_no_pushdown(
        urls, host=url_host(url), path=_url_part(url, 2)
    ).drop("url")
    matches = matches.withColumn("best", F.lit(None))
    bucket_count = max(math.ceil(entry_count / max_cascade_keys), 1)
    universe_size = urls.count() * shape_count // bucket_count
    for bucket in range(bucket_count):
        matches = _update_best_match(
            matches, candidates, entries, bucket, bucket_count, universe_size
        )

    best_match = F.col("best")
    return matches.select(
        "row",
        "host",
        "path",
        F.when(
            best_match["is_rule"], F.concat(best_match["host"], best_match["path"])
        ).alias("rule"),
        F.when(best_match["blocks"], BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _update_best_match(
    urls: DataFrame,
    candidates: Column,
    entries: DataFrame,
    bucket: int,
    bucket_count: int,
    universe_size: int,
) -> DataFrame:
    """Update ``best`` for URLs that have a better match in the given hash bucket of entries."""

    def in_bucket(entry: Column) -> Column:
        return F.pmod(F.hash(_key(entry)), F.lit(bucket_count)) == bucket

    bucket_candidates = (
        F.filter(candidates, in_bucket) if bucket_count > 1 else candidates
    )
    entry = F.struct(*entries.columns)
    levels = build_cascade(
        entries.filter(in_bucket(entry)).select(_key(entry).alias("key")),
        urls.select(F.explode(F.transform(bucket_candidates, _key)).alias("key")),
        universe_size,
    )
    membership = check_membership(F.transform("asked", _key), levels)
    matches = F.zip_with(
        "asked", membership, lambda candidate, found: F.when(found, candidate)
    )
    best_match = F.greatest("best", F.array_max(matches))
    urls = with_columns_no_pushdown(
        urls.withColumn("asked", bucket_candidates), best=best_match
    ).drop("asked")
    if bucket + 1 < bucket_count:
        urls = materialize(urls)
        for level in levels:
            level.unpersist()
    return urls


def _entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    host = _ascii_lower(F.col("host").cast("string")).alias("host")
    verdict = F.col("verdict")
    is_block = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        F.raise_error(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    )
    path = F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path")
    rules_with_verdict = rules.filter(verdict.isNotNull())
    entries = rules_with_verdict.select(
        F.lit(True).alias("is_rule"), is_block.alias("blocks"), host, path
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(F.lit(False), F.lit(True), host, F.lit(""))
        )
    return entries.filter(F.col("host").rlike(r"\A[^/?#]+\z"))


def _candidate_entries(shapes: Column) -> Column:
    """Build the one entry per shape that would match the row. The best match sorts highest."""

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.struct(
            shape["is_rule"].alias("is_rule"),
            (F.length(host) + shape["chars"]).alias("length"),
            shape["blocks"].alias("blocks"),
            F.length(host).alias("host_length"),
            host.alias("host"),
            F.left(F.col("path"), shape["chars"]).alias("path"),
        )

    return F.transform(
        F.filter(shapes, lambda s: s["chars"] <= F.length("path")), build_candidate
    )


def _key(entry: Column) -> Column:
    flags = (entry[name].cast("int").cast("string") for name in ("is_rule", "blocks"))
    return F.concat(*flags, entry["host"], F.lit("#"), entry["path"])


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url.cast("string"), _HOST_AND_PATH, group), F.lit("")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
