"""Exact removal of repeated passages by a sparse, distributed suffix array.

A byte is removed if it lies in a stretch of 200 bytes that also starts
anywhere else.  Sorting the suffixes at all bytes would multiply the corpus by
200, so suffixes are sorted at *anchors*: every window of 200 bytes has one,
chosen by its content alone (the smallest hash of 16 bytes in it), so equal
windows have equal anchors at the same place.

1. The suffixes at anchors, each standing for the windows that chose it, are
   divided into ranges by sampled splitters and sorted by their leading bytes
   and a digest of those windows' text.  Comparing neighbours tells which
   windows all occur again, and which may, because another suffix begins alike.
   Splitters fall anywhere, also among equal suffixes, so no passage makes a
   range large; what stands next to a boundary counts as open.
2. Only for open suffixes, text is fetched.  Sampled splitters divide it into
   ranges by leading bytes, and each range sorts the suffixes at every window
   by multikey quicksort: by one word after another, and only where all words
   before are equal.  Here a splitter never divides equal leading bytes.
3. Where too many open suffixes begin alike to be sorted in one place (a line
   found in very many surroundings), Spark counts the digests of their windows.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txflow.llm.text import as_bytes, documents, map_batches, stored

LENGTH = 200
#: Bytes hashed to choose an anchor; they lead its suffix.
LEAD = 16
#: Bits that hold a position; the hash has the rest.
PLACE = 30
#: Text sorted together; suffixes that begin alike may add to it.
CHUNK_BYTES = 8 << 20
#: So many open suffixes that begin alike are sorted in one place; of more, the windows are counted.
ALIKE = 20_000
SPAN = "array<struct<mark:bigint,first:int,last:int>>"


def words_at(text: bytes, kind: str = "<u8") -> np.ndarray:
    """The integer that starts at each byte."""
    size = np.dtype(kind).itemsize
    return np.ndarray((max(len(text) - size + 1, 0),), kind, buffer=text, strides=(1,))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text, and the first and last (exclusive) start of the windows that chose each."""
    windows, reach = len(text) - LENGTH + 1, LENGTH - LEAD + 1
    if windows < 1:
        return (np.empty(0, "i8"),) * 3
    words = words_at(text)
    hashes = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << PLACE) - 1)
    ranked = hashes & ~low | np.arange(len(hashes), dtype="u8")
    # Smallest value in each window: the end of one block and the start of the next.
    blocks = np.concatenate([ranked, np.full(-len(ranked) % reach, ~np.uint64(0))]).reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1 :][:windows]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
    chosen = (np.minimum(ahead, behind) & low).astype("i8")
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    return chosen[first], first, np.append(first[1:], windows)


def mark_of(text: bytes) -> int:
    """Tells apart rows with the same id but different texts."""
    return xxhash.xxh32_intdigest(text)


def anchor_suffixes(doc_ids, texts) -> dict:
    out = {name: [] for name in ("lead", "digest", "doc_id", "mark", "first", "last")}
    for doc_id, text in zip(doc_ids.to_pylist(), as_bytes(texts)):
        places, first, last = anchors(text)
        if not len(places):
            continue
        # The first four bytes keep the order of the suffixes; a hash of all leading bytes tells them apart.
        order = words_at(text, ">u4")[places].astype("u8") << np.uint64(32)
        beginnings = [xxhash.xxh32_intdigest(text[p : p + LEAD]) for p in places.tolist()]
        out["lead"].append((order | np.array(beginnings, "u8")).view("i8"))
        spans = zip(first.tolist(), last.tolist())
        out["digest"].append(np.array([xxhash.xxh3_64_intdigest(text[a : b + LENGTH - 1]) for a, b in spans], "u8").view("i8"))
        out["doc_id"] += [doc_id] * len(places)
        out["mark"].append(np.full(len(places), mark_of(text)))
        out["first"].append(first)
        out["last"].append(last)
    return {k: np.concatenate(v) if v and k != "doc_id" else v for k, v in out.items()}


def compare_neighbours(batches):
    """Of suffixes sorted by lead and digest: ``known`` if all their windows occur again, ``text`` if they must be compared.

    Rows of which neither holds are left out.  What comes before the first row
    and after the last may lie in other ranges, so both need their text.
    """
    before, held = (None, None), None
    for columns in chain(batches, [None]):
        if columns is None:
            if held is None:
                return
            now = held
        else:
            now = [np.array(c.to_pylist(), object) if i == 2 else c.to_numpy() for i, c in enumerate(columns)]
            now = now if held is None else [np.concatenate(pair) for pair in zip(held, now)]
        lead, digest = now[:2]
        alike, equal = lead[1:] == lead[:-1], (lead[1:] == lead[:-1]) & (digest[1:] == digest[:-1])
        alike_before = np.append([before[0] is None or lead[0] == before[0]], alike)
        equal_before = np.append([(lead[0], digest[0]) == before], equal)
        alike_after, equal_after = np.append(alike, [columns is None]), np.append(equal, [False])
        known = equal_before | equal_after
        # One or two of equal suffixes stand for all of them where others begin alike.
        text = alike_before & ~equal_before | alike_after & ~equal_after
        done = len(lead) - (columns is not None)  # the last row waits for what follows it
        if done:
            before = (lead[done - 1], digest[done - 1])
        held = [c[done:] for c in now]
        chosen = np.flatnonzero((known | text)[:done])
        names = ("lead", "digest", "doc_id", "mark", "first", "last")
        out = {name: c[chosen] for name, c in zip(names, now) if name != "digest"}
        yield out | {"known": known[chosen], "text": text[chosen]}


compare_neighbours.whole = True


def repeated(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes agree with another one in their first 200 bytes, by multikey quicksort."""
    words, found = words_at(text), np.zeros(len(starts), bool)
    own = np.argsort(words[starts])
    keys = words[starts[own]]
    new = np.append([True], keys[1:] != keys[:-1])  # where a group of equal beginnings starts
    for depth in range(8, LENGTH + 8, 8):
        alone = new & np.append(new[1:], [True])
        own, new = own[~alone], new[~alone]
        if depth == LENGTH or not len(own):
            break
        keys = words[starts[own] + depth]
        differs = ~new[1:] & (keys[1:] != keys[:-1])
        if differs.any():
            group = np.cumsum(new) - 1
            uneven = np.zeros(group[-1] + 1, bool)
            uneven[group[1:][differs]] = True
            rows = np.flatnonzero(uneven[group])
            order = rows[np.lexsort((keys[rows], group[rows]))]
            own[rows], keys[rows] = own[order], keys[order]
        new |= np.append([True], keys[1:] != keys[:-1])
    found[own] = True
    return found


def sort_ranges(batches):
    """Runs of repeated windows among suffixes that arrive in the order of their leading bytes."""
    rows: list[tuple] = []

    def settled(part):
        text = b"".join(row[5] for row in part)
        sizes = np.array([row[4] - row[3] for row in part])
        bases = np.cumsum([0, *(len(row[5]) for row in part)])[:-1]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = repeated(text, np.repeat(bases, sizes) + place)
        owner, place = np.repeat(np.arange(len(part)), sizes)[found], place[found]
        cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
        begin, end = np.append([0], cut), np.append(cut, [len(owner)])
        runs = [(part[owner[a]], place[a], place[b - 1] + 1) for a, b in zip(begin, end) if b > a]
        return {
            "doc_id": [row[1] for row, _, _ in runs],
            "mark": [row[2] for row, _, _ in runs],
            "first": [row[3] + a for row, a, _ in runs],
            "last": [row[3] + b for row, _, b in runs],
        }

    size = 0
    for columns in batches:
        for row in zip(*(c.to_pylist() for c in columns)):
            if size >= CHUNK_BYTES and row[0] != rows[-1][0]:
                yield settled(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[5])
    if rows:
        yield settled(rows)


sort_ranges.whole = True


def by_document(rows: DataFrame, name: str) -> DataFrame:
    spans = F.collect_list(F.struct("mark", "first", "last")).cast(SPAN)
    return rows.groupBy(F.col("doc_id").alias(f"{name}_id")).agg(spans.alias(name))


def counted_windows(crowded: DataFrame) -> DataFrame:
    """Runs of windows whose digest occurs again under the same leading bytes."""
    windows = crowded.select("lead", "doc_id", "mark", "first", F.posexplode("windows").alias("place", "digest"))
    again = windows.groupBy("lead", "digest").count().where("count > 1")
    own = ("doc_id", "mark", "first")
    run = F.col("place") - F.dense_rank().over(Window.partitionBy(*own).orderBy("place"))
    runs = windows.join(again, ["lead", "digest"], "left_semi").withColumn("run", run).groupBy(*own, "run")
    runs = runs.agg(F.min("place").alias("begin"), F.max("place").alias("end"))
    return runs.select("doc_id", "mark", (F.col("first") + F.col("begin")).alias("first"), (F.col("first") + F.col("end") + 1).alias("last"))


def repeated_spans(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """Every row with the runs of its windows that occur again, as found at first and later (``known`` and ``sorted``)."""
    whole, docs = docs, docs.select("doc_id", "text")
    schema = "lead bigint, digest bigint, doc_id bigint, mark bigint, first int, last int"
    suffixes = stored(map_batches(docs, anchor_suffixes, schema), "suffixes")
    suffixes = suffixes.repartitionByRange("lead", "digest", "doc_id", "first").sortWithinPartitions("lead", "digest")
    kinds = "lead bigint, doc_id bigint, mark bigint, first int, last int, known boolean, text boolean"
    found = stored(map_batches(suffixes, compare_neighbours, kinds), "compared")

    unsettled = found.where("text")
    crowds = unsettled.groupBy("lead").count().where(F.col("count") > alike).select("lead", F.lit(True).alias("crowded"))
    spans = F.collect_list(F.struct("lead", "mark", "first", "last", "crowded")).alias("spans")
    unsettled = unsettled.join(crowds, "lead", "left").groupBy(F.col("doc_id").alias("_id")).agg(spans)

    def cut(doc_ids, texts, spans):
        out = {name: [] for name in ("lead", "doc_id", "mark", "first", "last", "piece", "windows")}
        for doc_id, text, own in zip(doc_ids.to_pylist(), as_bytes(texts), spans.to_pylist()):
            mark = mark_of(text)
            for s in own:
                if s["mark"] != mark:
                    continue
                first, last, piece, windows = s["first"], s["last"], None, None
                if s["crowded"]:
                    digests = [xxhash.xxh3_64_intdigest(text[i : i + LENGTH]) for i in range(first, last)]
                    windows = np.array(digests, "u8").view("i8")
                else:
                    piece = text[first : last + LENGTH - 1]
                for name, value in zip(out, (s["lead"], doc_id, mark, first, last, piece, windows)):
                    out[name].append(value)
        return out

    texts = docs.join(unsettled, docs["doc_id"].eqNullSafe(unsettled["_id"])).select("doc_id", "text", "spans")
    schema = "lead bigint, doc_id bigint, mark bigint, first int, last int, piece binary, windows array<bigint>"
    pieces = stored(map_batches(texts, cut, schema), "pieces")
    ranges = pieces.where("piece is not null").drop("windows").repartitionByRange("lead").sortWithinPartitions("lead")
    settled = map_batches(ranges, sort_ranges, "doc_id bigint, mark bigint, first int, last int")
    settled = stored(settled.unionByName(counted_windows(pieces.where("windows is not null"))), "repeats")
    known, sorted_spans = by_document(found.where("known"), "known"), by_document(settled, "sorted")
    return (
        whole.join(known, whole["doc_id"].eqNullSafe(known["known_id"]), "left")
        .join(sorted_spans, whole["doc_id"].eqNullSafe(sorted_spans["sorted_id"]), "left")
        .drop("known_id", "sorted_id")
    )


def removed_runs(text: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by repeated windows."""
    mark, runs = mark_of(text) if spans else 0, []
    for first, last in sorted((s["first"], s["last"] + LENGTH - 1) for s in spans if s["mark"] == mark):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
        else:
            runs.append((first, last))
    return runs


def remove_repeats(docs: DataFrame, carried: str | None = None, alike: int = ALIKE) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row: its UTF-8 text without passages that occur again.

    All copies of a passage go, the first included.  Matches stay within a
    text, overlaps count, and texts are judged as they came.  Texts under 200
    bytes, empty and null ones keep what they have.  Repeated rows are copies
    of each other.  A column named by ``carried`` stays beside the result.  More
    than ``alike`` open suffixes that begin alike are counted instead of sorted.
    """
    extra = [carried] if carried else []

    def step(doc_ids, texts, *others):
        *beside, known, found = others
        out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
        for text, *spans in zip(as_bytes(texts), known.to_pylist(), found.to_pylist()):
            runs = removed_runs(text, [s for own in spans for s in own or ()])
            edges = [0, *(x for run in runs for x in run), len(text)]
            out["n_bytes"].append(len(text))
            out["n_removed"].append(sum(b - a for a, b in runs))
            out["n_spans"].append(len(runs))
            out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return out | {"doc_id": doc_ids} | dict(zip(extra, beside))

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    schema += "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in extra)
    return map_batches(repeated_spans(docs.select("doc_id", "text", *extra), alike), step, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is removed as repeated passages, and a digest of what stays."""
    found = remove_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
