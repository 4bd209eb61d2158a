"""Streaming jobs that update tables incrementally as files arrive.

Corrections are published months late and must still be applied, so these streams have no watermark
and can never evict a key. They therefore avoid Spark's state store and keep each row only in the
target table: each micro-batch is aggregated independently, merged with the existing rows for its
keys, and upserted. Unaffected year and month partitions are neither read nor written.
"""
