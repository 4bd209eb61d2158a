"""Read ZIP archives of station files from rows of ``archive_id``, ``file_year`` and ``zip_bytes``.

Python is used only for decompression, which Spark cannot do, and emits members in blocks of whole
lines. The block size bounds memory use, and blocks can be repartitioned across the cluster, so
parsing a very large archive is not limited to the task that opened it.
"""

from __future__ import annotations

import io
import logging
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

ENCODING = "iso-8859-1"
BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_year": pa.int32(),
        "member_name": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class UnpackedArchives:
    """Extracted archive contents, exposed as views over ``blocks``.

    A block's ``text`` holds a member's newline-separated lines, starting at ``first_line_no``.
    An empty member has one block with null text. An archive that cannot be read in full produces
    a single ``error`` row instead of blocks.
    """

    blocks: DataFrame

    @property
    def lines(self) -> DataFrame:
        """One row per archive, member and line."""
        exploded_lines = F.posexplode(F.split("text", "\n")).alias(
            "offset", "line_text"
        )
        line_no = (F.col("first_line_no") + F.col("offset")).alias("line_no")
        return self.blocks.select("*", exploded_lines).select(
            "archive_id", "member_name", line_no, "file_year", "line_text"
        )

    @property
    def empty_members(self) -> DataFrame:
        """One row per empty archive member."""
        empty = self.blocks.where(
            F.col("member_name").isNotNull() & F.col("text").isNull()
        )
        return empty.select("archive_id", "member_name", "file_year")

    @property
    def unreadable(self) -> DataFrame:
        """One row per unreadable archive, with its ``error``."""
        failed = self.blocks.where(F.col("error").isNotNull())
        return failed.select("archive_id", "file_year", "error")


def read_archive_files(
    spark: SparkSession, paths: Sequence[str], year: int
) -> DataFrame:
    """Read the ZIP files delivered for ``year``, using a hash of each path as ``archive_id``."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(
            F.shiftrightunsigned(F.xxhash64("path"), 1).alias("archive_id"),
            F.lit(year).alias("file_year"),
            F.col("content").alias("zip_bytes"),
        )
    )


def unpack(
    archives: DataFrame, name_filter: str, block_bytes: int = BLOCK_BYTES
) -> UnpackedArchives:
    """Extract members whose name contains ``name_filter``, keeping the last of duplicate names.

    A task that encounters an unreadable archive also logs a warning.
    """

    # Nested so that they are pickled by value and executors do not need this package installed.
    def open_and_validate(zip_bytes):
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for entry in archive.infolist():
            with archive.open(entry) as member:
                while member.read(block_bytes):
                    pass
        return archive

    def iter_blocks(archive_id, zip_bytes):
        try:
            archive = open_and_validate(zip_bytes)
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt archives raise many exception types, from the container and from each codec.
            logging.getLogger(__name__).warning(
                "Archive %s is unreadable: %r", archive_id, error
            )
            yield {"error": f"{type(error).__name__}: {error}"}
            return
        for name in dict.fromkeys(archive.namelist()):
            if name_filter not in name or name.endswith("/"):
                continue
            line_no = 1
            with archive.open(name) as member:
                while data := member.read(block_bytes) + member.readline():
                    text = (
                        data.decode(ENCODING).replace("\r\n", "\n").removesuffix("\n")
                    )
                    yield {"member_name": name, "first_line_no": line_no, "text": text}
                    line_no += text.count("\n") + 1
            if line_no == 1:
                yield {"member_name": name, "first_line_no": 1}

    def decompress_batches(batches):
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for archive_id, file_year, zip_bytes in zip(*batch.columns):
                metadata = {
                    "archive_id": archive_id.as_py(),
                    "file_year": file_year.as_py(),
                }
                for block in iter_blocks(archive_id, zip_bytes.as_py()):
                    buffer.append(metadata | block)
                    buffered_bytes += sum(len(str(value)) for value in block.values())
                    if buffered_bytes >= block_bytes:
                        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)

    compressed = archives.select("archive_id", "file_year", "zip_bytes")
    return UnpackedArchives(
        compressed.mapInArrow(decompress_batches, from_arrow_schema(_BLOCK_SCHEMA))
    )
