"""Token ids of a corpus in shards with a minimal perfect hash index, for constant-time access by document.

A store is a folder of two Parquet tables.  A row of ``shards`` is a shard: the
token ids of consecutive documents as raw little-endian integers, and the index
over its keys.  ``bases`` has the number of tokens before each range of shards,
so a document's place in the whole sequence follows from its shard.

The index hashes n keys to n slots without a collision: keys fall into small
buckets, and each bucket stores the seed that sends its keys to free slots.  A
slot holds where the document's ids begin and end and a 32-bit fingerprint of
its key, by which a key that was never stored is told apart.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache, reduce
from operator import or_

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txflow.llm.text import ROW_GROUP, Memo, documents, map_batches, strings, tokenizer_file
from txflow.llm.token_counts import SPACE
from txflow.session import scratch_path

#: A shard is closed once its ids take this many bytes; only a longer document makes a larger shard.
SHARD_BYTES = 1 << 22
#: White space and the word after it: no token of a byte-level vocabulary spans the start of white space.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Where splitting at spaces would not give such stretches.
UNEVEN = re.compile(f" [{SPACE}]|^ | $")
#: Places inside a stretch that no token spans either: a single line feed, and a mark at the end after a Latin letter.
TWO_LINES = re.compile(r"(.*\S)\n(\S.*)", re.DOTALL)
MARKED = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ɏ])([.,;:!?])", re.DOTALL)
SLOT = np.dtype([("fingerprint", "<u4"), ("begin", "<u4"), ("end", "<u4")])
WORD = (1 << 64) - 1


def mixed(key: int, seed: int) -> int:
    """A 64-bit hash of ``key`` for ``seed`` (multiply and shift, twice)."""
    x = (key ^ seed * 0x9E3779B97F4A7C15) & WORD
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & WORD
    x = (x ^ x >> 27) * 0x94D049BB133111EB & WORD
    return x ^ x >> 31


def hash_seeds(keys: list[int]) -> np.ndarray:
    """A seed for each bucket of the distinct ``keys`` under which every key gets a slot of its own.

    Buckets with several keys come first and search a seed; a bucket with one
    key takes any slot left, stored as a negative number.
    """
    n = len(keys)
    seeds, taken, buckets = np.zeros(n // 2 + 1, "<i8"), bytearray(n), {}
    for key in keys:
        buckets.setdefault(mixed(key, 0) % len(seeds), []).append(key)
    free = iter(range(n))
    for bucket, own in sorted(buckets.items(), key=lambda x: -len(x[1])):
        if len(own) == 1:
            slot = next(i for i in free if not taken[i])
            seeds[bucket] = -slot - 1
            taken[slot] = 1
            continue
        seed = 1
        while len(slots := {mixed(key, seed) % n for key in own}) < len(own) or any(taken[i] for i in slots):
            seed += 1
        seeds[bucket] = seed
        for i in slots:
            taken[i] = 1
    return seeds


def slot_of(key: int, seeds: np.ndarray, n: int) -> int:
    seed = int(seeds[mixed(key, 0) % len(seeds)])
    return -seed - 1 if seed < 0 else mixed(key, seed) % n


def hashed(doc_id: int | None, repeat: int) -> int:
    """The index key of a document: its id and how many rows before it have the same id."""
    return mixed(-1 if doc_id is None else doc_id, repeat + (1 << 32) * (doc_id is None) + 1)


def repeats(doc_ids: list) -> list[int]:
    """How many equal ids come directly before each one (the ids are sorted)."""
    found = []
    for i, x in enumerate(doc_ids):
        found.append(found[-1] + 1 if i and doc_ids[i - 1] == x else 0)
    return found


def shard(doc_ids: list, ids: list[bytes]) -> dict:
    """One shard of consecutive documents: payload and index."""
    keys = [hashed(x, k) for x, k in zip(doc_ids, repeats(doc_ids))]
    seeds, slots = hash_seeds(keys), np.zeros(len(keys), SLOT)
    ends = np.cumsum([len(x) // 4 for x in ids])
    for key, begin, end in zip(keys, [0, *ends[:-1]], ends):
        slots[slot_of(key, seeds, len(keys))] = (key & 0xFFFFFFFF, begin, end)
    real = [x for x in doc_ids if x is not None]
    return {
        "first_id": min(real, default=None), "last_id": max(real, default=None), "n_tokens": int(ends[-1]),
        "doc_ids": doc_ids, "payload": b"".join(ids), "seeds": seeds.tobytes(), "slots": slots.tobytes(),
    }


def find(doc_id: int | None, repeat: int, seeds: np.ndarray, slots: np.ndarray) -> tuple[int, int] | None:
    """Where the ids of a document begin and end in its shard's payload; None if the shard doesn't hold it."""
    key = hashed(doc_id, repeat)
    fingerprint, begin, end = slots[slot_of(key, seeds, len(slots))].item()
    return (begin, end) if fingerprint == key & 0xFFFFFFFF else None


class Encoder:
    """Encodes text with the tokenizers library, remembering the ids of recurring stretches and their parts."""

    def __init__(self, tokenizer: bytes):
        self.library = Tokenizer.from_str(tokenizer.decode())
        self.known = Memo(lambda text: self._encoded(text, "", self.known), 500_000)
        self.after_space = Memo(lambda word: self._encoded(word, " ", self.after_space), 500_000)

    def _encoded(self, text: str, before: str, alike: Memo) -> bytes:
        """Ids of ``before + text``; ``alike`` has those of other texts after ``before``."""
        if len(text) <= alike.longest:
            if parts := TWO_LINES.fullmatch(text):
                return alike[parts[1]] + self.known["\n"] + self.known[parts[2]]
            if parts := MARKED.fullmatch(text):
                return alike[parts[1]] + self.known[parts[2]]
        return pack(self.library.encode(before + text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text or UNEVEN.search(text):
            return b"".join(map(self.known.__getitem__, STRETCH.findall(text)))
        first, *words = text.split(" ")
        return self.known[first] + b"".join(map(self.after_space.__getitem__, words))


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(tokenizer: bytes) -> Encoder:
    return Encoder(tokenizer)


def write_store(docs: DataFrame, tokenizer: bytes, end_id: int, path: str) -> None:
    """Encode every whole text and write the store to ``path`` in ascending ``doc_id`` order.

    A null text has only the end id.  A null ``doc_id`` comes first.  Rows that
    repeat an id are all stored; access by id gives the first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = pack([end_id])

    def step(batches):
        own_encoder = encoder(shared.value)
        part, start = TaskContext.get().partitionId(), 0
        held_ids, held, size = [], [], 0

        def closed():
            own = shard(held_ids, held)
            return {k: [v] for k, v in (own | {"part": part, "start": start}).items()}, own["n_tokens"]

        for doc_ids, texts in batches:
            for doc_id, ids in zip(doc_ids.to_pylist(), map(own_encoder.encode, strings(texts))):
                if size >= SHARD_BYTES and doc_id != held_ids[-1]:
                    row, n = closed()
                    yield row
                    held_ids, held, size, start = [], [], 0, start + n
                held_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1])
        if held:
            yield closed()[0]

    step.whole = True
    schema = (
        "part int, start bigint, first_id bigint, last_id bigint, n_tokens bigint, doc_ids array<bigint>,"
        " payload binary, seeds binary, slots binary"
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, step, schema).write.options(compression="zstd", **ROW_GROUP).parquet(f"{path}/shards")
    # One row for each range of ids: as many as the shuffle had partitions, whatever the corpus holds.
    sizes = docs.sparkSession.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")).write.parquet(f"{path}/bases")


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, or of the given few, each found through its shard's index.

    ``start`` is the number of ids of all documents before it.  For given ids
    only shards whose range can hold them are read; ids not stored give no row.
    """
    shards = spark.read.parquet(f"{path}/shards")
    if doc_ids is not None:
        # Plain comparisons, so that the files' statistics rule out most shards before their payload is read.
        reach = ((F.col("first_id") <= x) & (F.col("last_id") >= x) for x in doc_ids)
        wanted = F.array(*map(F.lit, doc_ids)).cast("array<bigint>")
        shards = shards.where(reduce(or_, reach, F.lit(False))).withColumn("doc_ids", wanted)
    shards = shards.join(F.broadcast(spark.read.parquet(f"{path}/bases")), "part")
    given = doc_ids is not None

    def step(starts, asked, payloads, seeds, slots):
        out = {"doc_id": [], "start": [], "n_tokens": [], "ids": []}
        for start, keys, payload, seed, slot in zip(*(x.to_pylist() for x in (starts, asked, payloads, seeds, slots))):
            seed, slot = np.frombuffer(seed, "<i8"), np.frombuffer(slot, SLOT)
            for key, repeat in zip(keys, [0] * len(keys) if given else repeats(keys)):
                if place := find(key, repeat, seed, slot):
                    begin, end = place
                    for name, value in zip(out, (key, start + begin, end - begin, payload[4 * begin : 4 * end])):
                        out[name].append(value)
        return out

    rows = shards.select((F.col("start") + F.col("base")).alias("start"), "doc_ids", "payload", "seeds", "slots")
    return map_batches(rows, step, "doc_id bigint, start bigint, n_tokens bigint, ids binary", batch_rows=4)


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and list each one's place and checksum as read back from its files."""
    path = scratch_path(spark, "token-store")
    write_store(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), 2, path)
    crc = F.crc32("ids").alias("ids_crc32")
    return read_store(spark, path).select("doc_id", "start", "n_tokens", crc)
