"""Near-duplicate documents by SimHash fingerprints, found through Golay code keys.

Two 64-bit fingerprints that differ in at most four bits must meet under some
key.  The bits are cut into three segments.  A segment is read as a word of the
binary Golay code and decoded to all codewords within four bits of it (one or
six); segments that differ in up to two bits always have a codeword in common,
because the codeword next to their midpoint is near both.  By the pigeonhole
principle, four errors over three segments leave either

* one segment equal and another with at most two errors: key on the equal
  segment and a codeword of the other, or
* one error in each of two segments, so one half of each is equal, and at most
  two in the third: key on two halves and a codeword of the third.

Fingerprints that share a key are compared bit by bit, so no pair within the
distance is missed and none beyond it is linked.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.text import as_bytes, documents, map_batches
from txflow.plans.graph import components
from txflow.session import materialize

MAX_BITS = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) binary Golay code.
GENERATOR = 0b101011100011
#: Fingerprints under one key are compared with each other up to this many; a larger group is linked by shared neighbours.
GROUP = 20_000
#: Those of a larger group are linked so many at a time, about 2,000 links each.
PART = 256


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over the text's word shingles: a bit is set if more than half of the shingle hashes have it."""
    found = text.lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not found:
        return 0
    joined, size = b" ".join(found), min(words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = (ends - [len(w) + 1 for w in found])[: len(found) - size + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())), "<u8", len(starts))
    counts = np.zeros(64, "i8")
    for i in range(0, len(hashes), 255 * 256):  # sums of 255 rows fit in a byte
        bits = np.unpackbits(hashes[i : i + 255 * 256].view("u1"), bitorder="little").reshape(-1, 64)
        for j in range(0, len(bits), 255):
            counts += np.add.reduce(bits[j : j + 255], axis=0, dtype="u1")
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every byte at each of three places, and for every remainder the error patterns of up to four bits."""

    def remainder(x: int) -> int:
        for i in range(23, 10, -1):
            if x >> i & 1:
                x ^= GENERATOR << i - 11
        return x

    remainders = np.array([[remainder(b << 8 * k) for b in range(256)] for k in range(3)])
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            patterns[remainder(pattern)].append(pattern)
    return remainders, np.array([p + [-1] * (6 - len(p)) for p in patterns])


def codewords(segment: np.ndarray) -> np.ndarray:
    """Index (12 bits) of each codeword within four bits of each segment value: six columns, unused ones negative."""
    remainders, patterns = golay_tables()
    errors = patterns[remainders[0][segment & 255] ^ remainders[1][segment >> 8 & 255] ^ remainders[2][segment >> 16]]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and for each key which fingerprint (by place) it belongs to."""
    parts = [(prints >> np.uint64(a) & np.uint64((1 << n) - 1)).astype("i8") for a, n in SEGMENTS]
    near = [codewords(part) for part in parts]
    halves = [(part & 1023, part >> 10) for part in parts]
    exact = [(parts[i], near[j]) for i in range(3) for j in range(3) if i != j]
    for k in range(3):
        a, b = (halves[i] for i in range(3) if i != k)
        exact += [(x << 12 | y, near[k]) for x in a for y in b]
    keys, owners, own = [], [], np.arange(len(prints))[:, None]
    for family, (equal, words) in enumerate(exact):
        key = (family << 40) | (equal[:, None] << 12) | words
        keys.append(key[words >= 0])
        owners.append(np.broadcast_to(own, words.shape)[words >= 0])
    return np.concatenate(keys), np.concatenate(owners)


def group_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one group exactly as all pairs within ``bits`` would."""
    links, left = [], prints
    while len(left):
        reached, left = left[:1], left[1:]
        root = reached[0]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= bits
            links += [(root, x) for x in left[near]]
            reached, left = np.concatenate([reached[1:], left[near]]), left[~near]
    return links


def neighbours(prints: np.ndarray, bits: int) -> np.ndarray:
    """Links (in two columns) to every value within half of ``bits``: two fingerprints share one exactly if they are within ``bits``.

    That holds for an even distance; it serves groups too large to compare.
    """
    flips = np.array([sum(1 << b for b in c) for n in range(1, bits // 2 + 1) for c in combinations(range(64), n)], "u8")
    return np.stack([np.repeat(prints, len(flips)), (prints[:, None] ^ flips).ravel()], axis=1)


def links_by_key(bits: int):
    """The step that compares fingerprints with equal keys, over partitions sorted by key."""

    def step(batches):
        held_key, held, crowded = None, np.empty(0, "u8"), False

        def close():
            return [] if crowded or len(held) < 2 else group_links(held, bits)

        for keys, prints in batches:
            keys, prints = keys.to_numpy(), prints.to_numpy().view("u8")
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
            links = []
            # The first group may continue the one held, and the last one may go on in the next batch.
            for a, b in dict.fromkeys([(starts[0], ends[0]), (starts[-1], ends[-1])]):
                if keys[a] != held_key:
                    links += close()
                    held_key, held, crowded = keys[a], np.empty(0, "u8"), False
                held = np.concatenate([held, prints[a:b]])
                if crowded or len(held) > GROUP:
                    for i in range(0, len(held), PART):
                        both = neighbours(held[i : i + PART], bits).view("i8")
                        yield {"a": both[:, 0], "b": both[:, 1]}
                    held, crowded = np.empty(0, "u8"), True
            inner = slice(1, -1)
            sizes = (ends - starts)[inner]
            pairs = starts[inner][sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= bits]
            links += zip(prints[pairs], prints[pairs + 1])
            for a, b in zip(starts[inner][sizes > 2], ends[inner][sizes > 2]):
                links += group_links(prints[a:b], bits)
            if links:
                both = np.unique(np.array(links, "u8"), axis=0).view("i8")
                yield {"a": both[:, 0], "b": both[:, 1]}
        if last := close():
            both = np.array(last, "u8").view("i8")
            yield {"a": both[:, 0], "b": both[:, 1]}

    step.whole = True
    return step


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed number) of every row's whole text."""

    def step(doc_ids, texts):
        return {"doc_id": doc_ids, "fingerprint": [fingerprint(text, words) for text in as_bytes(texts)]}

    return map_batches(docs.select("doc_id", "text"), step, "doc_id bigint, fingerprint bigint")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: documents connected by fingerprints at most ``bits`` apart.

    ``component_id`` is the smallest ``doc_id`` that can be reached.  A null
    text counts as empty; a text without words has fingerprint zero and is
    linked like any other, one with fewer words than a shingle is one shingle.
    Repeated rows stay.  ``bits`` may be 0, 2 or 4.
    """
    if bits not in (0, 2, MAX_BITS):
        raise ValueError(f"bits must be 0, 2 or {MAX_BITS}")
    prints = materialize(fingerprints(docs, words))
    # Equal fingerprints are one node, however many documents have it.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def keys(values):
        own = values.to_numpy().view("u8")
        found, owners = search_keys(own)
        return {"key": found, "fingerprint": own[owners].view("i8")}

    keyed = map_batches(nodes.select("fingerprint"), keys, "key bigint, fingerprint bigint", batch_rows=2000)
    keyed = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
    links = map_batches(keyed, links_by_key(bits), "a bigint, b bigint")
    labels = components(links.distinct())
    grouped = nodes.join(labels, nodes["fingerprint"] == labels["node"]).select("fingerprint", "component", "first_id")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = grouped.join(smallest, "component").select("fingerprint", "smallest")
    known = nodes.join(linked, "fingerprint", "left")
    known = known.select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return prints.join(known, "fingerprint").select("doc_id", text, "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id among its near duplicates."""
    return near_duplicates(documents(spark, folder))
