"""Token store file format and I/O for a single Spark task or training process.

``ids/<shard>-<attempt>.ids``
    Raw little-endian token ids. Documents are stored in key order across the shards.
``index/<part>-<attempt>.mph``
    The pilots of a minimal perfect hash over one partition of the keys, then one ``SLOT`` per key.
``ids/files`` and ``index/files``
    One ``FILE_ENTRY`` per shard or index partition, so readers fetch only the entries they need.
``manifest.json``
    The token id dtype and the number of shards and index partitions. It is written last.

Each task attempt writes to a unique file name, and the entries reference only the attempts that
Spark accepted, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from stormledger.llm.batches import changes, slice_runs
from stormledger.llm.hashing import compute_digest
from stormledger.llm.perfect_hash import (
    PILOT,
    bucket_count,
    get_buckets,
    find_pilots,
    get_slots,
)

MANIFEST = "manifest.json"
IDS, INDEX = "ids", "index"
# Size is a file's id or key count (0 if there is no file). Start is the sum of all preceding sizes.
FILE_ENTRY = np.dtype([("attempt", "<i8"), ("size", "<i8"), ("start", "<i8")])
# The fingerprint is the low half of the key's digest. Offset and length are measured in tokens.
SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)


def file_name(kind: str, number: int, attempt: int) -> str:
    """Return the relative path of a shard or index partition."""
    return f"{kind}/{number:06d}-{attempt}.{'ids' if kind == IDS else 'mph'}"


def create_file(uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing in the store at ``uri``."""
    file_system, root = FileSystem.from_uri(uri)
    return file_system.open_output_stream(f"{root}/{name}", compression=None)


def write_file_entries(uri: str, kind: str, files: pa.Table, count: int) -> None:
    """Write ``count`` file entries from each file's ``number``, ``attempt`` and ``size``."""
    entries = np.zeros(count, FILE_ENTRY)
    for field in ("attempt", "size"):
        entries[field][files["number"].to_numpy()] = files[field].to_numpy()
    entries["start"] = np.cumsum(entries["size"]) - entries["size"]
    with create_file(uri, f"{kind}/files") as file:
        file.write(entries.tobytes())


def serialize_index(digests: np.ndarray, locations: pa.Table) -> bytes:
    """Serialize an index that maps distinct digests to ``shard``, ``offset`` and ``n_tokens``."""
    n_keys = len(digests)
    pilots = find_pilots(digests)
    slot_indices = get_slots(digests, pilots[get_buckets(digests, n_keys)], n_keys)
    slots = np.zeros(n_keys, SLOT)
    slots["fingerprint"][slot_indices] = digests[:, 1]
    for field in ("shard", "offset", "n_tokens"):
        slots[field][slot_indices] = locations[field].to_numpy()
    return pilots.tobytes() + slots.tobytes()


class TokenStoreReader:
    """Key-based reader for a completed store at a URI or absolute path. Needs no Spark session."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = FileSystem.from_uri(uri)
        with self._open(MANIFEST) as file:
            manifest = json.loads(file.read())
        self._id_type = np.dtype(manifest["id_type"])
        self._shard_count = manifest["shards"]
        self._part_count = manifest["index_parts"]
        self._entries: dict[tuple[str, int], np.void] = {}

    def shard_names(self) -> list[str]:
        """Return the file names of all non-empty shards in key order."""
        with self._open(f"{IDS}/files") as file:
            entries = np.frombuffer(file.read(), FILE_ENTRY, self._shard_count)
        return [
            file_name(IDS, n, entries["attempt"][n])
            for n in np.flatnonzero(entries["size"])
        ]

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        A lookup reads one pilot, one slot, the token ids and two file entries.
        """
        digests = compute_digest(key)
        found, slots = self.locate(
            int(digests.view(np.int64)[0, 0]) % self._part_count, digests
        )
        return (
            self.read(slots["shard"], slots["offset"], slots["n_tokens"])
            if found[0]
            else None
        )

    def locate(
        self, partition: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up digests in an index partition and return a match mask and the matching slots."""
        attempt, n_keys, _ = self._entry(INDEX, partition).item()
        if not n_keys:
            return np.zeros(len(digests), bool), np.zeros(0, SLOT)
        slots_offset = bucket_count(n_keys) * PILOT.itemsize
        with self._open(file_name(INDEX, partition, attempt)) as file:
            pilots = _read_items(file, 0, PILOT, get_buckets(digests, n_keys))
            slots = _read_items(
                file, slots_offset, SLOT, get_slots(digests, pilots, n_keys)
            )
        found = slots["fingerprint"] == digests[:, 1]
        return found, slots[found]

    def starts(self, shards: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert shard-relative token offsets to global offsets in the store."""
        unique_shards, inverse = np.unique(shards, return_inverse=True)
        return (
            np.array([self._entry(IDS, n)["start"] for n in unique_shards])[inverse]
            + offsets
        )

    def read(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids at these locations, coalescing adjacent reads."""
        width = self._id_type.itemsize
        chunks = []
        for shard_slice in slice_runs(changes(shards)):
            shard = shards[shard_slice.start]
            starts = offsets[shard_slice]
            ends = offsets[shard_slice] + lengths[shard_slice]
            with self._open(
                file_name(IDS, shard, self._entry(IDS, shard)["attempt"])
            ) as file:
                for adjacent in slice_runs(np.r_[True, starts[1:] != ends[:-1]]):
                    start, end = starts[adjacent][0], ends[adjacent][-1]
                    chunks.append(
                        _read_exactly(file, start * width, (end - start) * width)
                    )
        return np.frombuffer(b"".join(chunks), self._id_type)

    def _entry(self, kind: str, number: int) -> np.void:
        if (kind, number) not in self._entries:
            with self._open(f"{kind}/files") as file:
                entries = _read_items(file, 0, FILE_ENTRY, np.array([number], np.int64))
            self._entries[kind, number] = entries[0]
        return self._entries[kind, number]

    def _open(self, name: str) -> pa.NativeFile:
        return self._file_system.open_input_file(f"{self._root}/{name}")


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read items by index from the array starting at byte ``offset``, using a single range read."""
    first, count = indices.min(), np.ptp(indices) + 1
    content = _read_exactly(
        file, offset + first * dtype.itemsize, count * dtype.itemsize
    )
    return np.frombuffer(content, dtype)[indices - first]


def _read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    content = file.read_at(int(size), int(offset))
    if len(content) != size:
        raise OSError("a file of the token store is cut short")
    return content
