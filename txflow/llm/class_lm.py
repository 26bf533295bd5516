"""Text scores from a Brown class-based bigram language model.

Every word has one class.  The probability of a text is the product over its
tokens of P(class | class before) * P(word | class).  Classes come from
exchange clustering: each word moves to the class that raises the mutual
information of neighbouring classes most.  The most frequent words, the core,
are exchanged in turn until they settle.  Then Spark counts for every other
word which classes stand around it, and each goes to its best class.  Unseen
words share one more class, so every token has a probability.  Both factors
are smoothed by adding one to the counts.

Word counts come from the whole training part.  The most frequent words are
sent to all tasks; all others stay in a table with their counts and classes,
which meets the texts' rare words in a join, so the vocabulary has no bound.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.text import as_bytes, documents, map_batches, stored
from txflow.session import materialize

#: The token after a text's last word; no word contains white space.
END = b"\n"
#: About so many words are sent to every task with their counts and classes; the others, and longer ones, are joined.
FREQUENT = 150_000
#: The most frequent of them, whose classes are exchanged until they settle.
CORE = 1_000
LONGEST = 60
CLASSES = 40
#: A task's word counts are passed on when it holds this many distinct words.
HELD_WORDS = 400_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a seventh of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def tokens(text: bytes) -> list[bytes]:
    """Words with ASCII letters in lower case, then the end token."""
    return [*text.lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each token occurs in the texts."""

    def step(batches):
        held: Counter = Counter()
        for (texts,) in batches:
            for text in as_bytes(texts):
                held.update(tokens(text))
            if len(held) > HELD_WORDS:
                yield {"word": list(held), "n": list(held.values())}
                held.clear()
        yield {"word": list(held), "n": list(held.values())}

    step.whole = True
    return map_batches(docs.select("text"), step, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def information(counts: np.ndarray) -> np.ndarray:
    """``n log n`` of each count, the terms that mutual information is made of."""
    return np.where(counts > 0, counts * np.log(np.maximum(counts, 1)), 0.0)


def gains(table: np.ndarray, out: np.ndarray, into: np.ndarray, twice: int = 0) -> np.ndarray:
    """By how much the mutual information of neighbouring classes grows in each class that could take a word.

    ``table`` counts neighbouring classes without the word, whose counts
    follow: ``out`` by the class after it, ``into`` by the class before it
    (both may have leading axes, for many words at once), ``twice`` next to itself.
    """
    own = np.diag(table)
    beside = np.concatenate([table, table.T])  # by class before a word, then by class after it
    counts = np.atleast_2d(np.concatenate([into, out], -1))
    word, side = np.nonzero(counts)
    n = counts[word, side]
    grown = information(beside[side] + n[:, None]) - information(beside)[side]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    gain = np.zeros(np.atleast_2d(out).shape)
    gain[word[starts]] = np.add.reduceat(grown, starts) if len(starts) else 0
    gain = gain.reshape(out.shape) - information(own + out) - information(own + into) + 2 * information(own)
    gain += information(own + out + into + twice) - information(own)
    first, second = table.sum(1) + into, table.sum(0) + out
    gain -= information(first + out.sum(-1, keepdims=True) + twice) - information(first)
    gain -= information(second + into.sum(-1, keepdims=True) + twice) - information(second)
    return gain


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 5) -> np.ndarray:
    """The class of each word from the counts of word pairs (first word by row), by exchange clustering.

    Words start in the classes in turn, by frequency; the process ends early
    when no word moves.
    """
    n = len(pairs)
    own = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), own] = 1
    after, before = pairs @ member, pairs.T @ member  # of each word: counts by the class that follows or precedes it
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for word in range(n):
            old, out, into, twice = own[word], after[word].copy(), before[word].copy(), pairs[word, word]
            out[old] -= twice
            into[old] -= twice
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= twice
            new = int(np.argmax(gains(table, out, into, twice)))
            table[new] += out
            table[:, new] += into
            table[new, new] += twice
            if new != old:
                moved += 1
                own[word] = new
                after[:, old] -= pairs[:, word]
                after[:, new] += pairs[:, word]
                before[:, old] -= pairs[word]
                before[:, new] += pairs[word]
        if not moved:
            break
    return own


@dataclass(frozen=True)
class ClassModel:
    """What a task needs: the frequent words by rank, their counts and classes, and the class statistics.

    ``rest`` is a table of all other words: ``word, n, class``.
    """

    rank: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray  # by rank, and last of unseen words
    transitions: np.ndarray  # log10 P(class | class before)
    emissions: np.ndarray  # log10 of each class's denominator for words
    total: int
    vocabulary: int
    rest: DataFrame | None


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """``(word, n)`` of the end token and all words above some count, as many as ``most`` allows, by falling count.

    The bound comes from a histogram of the counts in steps of 1/16 of a
    doubling, so no more than ``most`` words and the end token ever reach the driver.
    """
    step = F.floor(F.log2("n") * 16)
    short = counts.where(F.length("word") <= LONGEST)
    held, least = 0, None
    for row in sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row.step
    chosen = F.col("word") == F.lit(END)
    found = short.where(chosen if least is None else chosen | (step >= least)).collect()
    return sorted(((bytes(row.word), row.n) for row in found), key=lambda word: (-word[1], word[0]))


def ranked_texts(training: DataFrame, rank) -> DataFrame:
    """``ranks, rare`` of every text, stored, so that words are looked up once however often the texts are counted.

    ``ranks`` are those of its tokens, with the end token first and last.  Words
    that aren't frequent have the number after the last rank, and are in ``rare``.
    """

    def look_up(texts):
        known, ranks, rare = rank.value, [], []
        for text in as_bytes(texts):
            words = [END, *tokens(text)]
            ranks.append(np.array([known.get(word, len(known)) for word in words]))
            rare.append([words[i] for i in np.flatnonzero(ranks[-1] == len(known))])
        return {"ranks": ranks, "rare": rare}

    return stored(map_batches(training.select("text"), look_up, "ranks array<int>, rare array<binary>"), "ranks")


def neighbours(found) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of every two tokens that follow each other within a text, over an Arrow array of texts."""
    values = found.flatten().to_numpy()
    inside = np.ones(len(values), bool)
    inside[np.cumsum(found.value_lengths().to_numpy()) - 1] = False  # nothing follows a text's last token
    first = np.flatnonzero(inside)
    return values[first], values[first + 1]


def neighbouring_kinds(ranked: DataFrame, kinds: np.ndarray) -> np.ndarray:
    """How often each kind of word follows each other; ``kinds`` numbers them by rank, last those that aren't frequent."""
    size = int(kinds.max()) + 1

    def pairs(texts):
        first, second = neighbours(texts)
        seen, n = np.unique(kinds[first] * size + kinds[second], return_counts=True)
        return {"pair": seen, "n": n}

    found = map_batches(ranked.select("ranks"), pairs, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return pair_table(found, size)


def pair_table(pairs: DataFrame, size: int) -> np.ndarray:
    """Counts of ``pair, n`` rows as a square table; a pair is its first kind times ``size`` plus its second."""
    found = pairs.toPandas()  # at most the square of the number of kinds
    table = np.zeros(size * size)
    table[found["pair"].to_numpy(int)] = found["n"].to_numpy()
    return table.reshape(size, size)


def join_classes(ranked: DataFrame, words: int, core: np.ndarray, between: np.ndarray) -> DataFrame:
    """``word, class``: the best class of each of the frequent ``words`` outside the core that has a neighbour in it.

    ``core`` holds the classes of the core words and ``between`` how often
    core classes follow each other.  A word's counts by neighbouring class are
    at most two per class and task, so no word is a hot key.
    """
    classes = len(between)
    sides = 2 * classes  # classes before a word, then those after it

    def count(batches):
        table = np.zeros(words * sides, "i4")
        for (texts,) in batches:
            before, after = neighbours(texts)
            for word, neighbour, side in ((after, before, 0), (before, after, classes)):
                kept = (word >= len(core)) & (word < words) & (neighbour < len(core))
                keys, n = np.unique(word[kept].astype("i8") * sides + side + core[neighbour[kept]], return_counts=True)
                table[keys] += n.astype("i4")
        for start in range(0, len(table), 1 << 20):
            part = table[start : start + (1 << 20)]
            seen = np.flatnonzero(part)
            yield {"word": (start + seen) // sides, "side": (start + seen) % sides, "n": part[seen]}

    def choose(batches):
        table, present = np.zeros((words, sides), "i8"), np.zeros(words, bool)
        for word, side, n in batches:
            word = word.to_numpy()
            np.add.at(table, (word, side.to_numpy()), n.to_numpy())
            present[word] = True
        present = np.flatnonzero(present)
        for start in range(0, len(present), 500):
            part = present[start : start + 500]
            best = gains(between, table[part, classes:], table[part, :classes]).argmax(1)
            yield {"word": part, "class": best}

    count.whole = choose.whole = True
    counted = map_batches(ranked.select("ranks"), count, "word int, side int, n int")
    return map_batches(counted.repartition("word"), choose, "word int, class int")


def rest_classes(ranked: DataFrame, own: np.ndarray, between: np.ndarray) -> DataFrame:
    """``word, n, class, pairs, times`` of every word that isn't frequent: the best class by the frequent words around it.

    ``own`` holds the classes of the frequent words by rank, and last the number
    after the last class; ``between`` is how often classes follow each other.
    ``pairs`` are the classes before and after the word, and ``times`` how often
    it stands there.  A word is counted by pair first, so none is a hot key.
    """
    classes = len(between)
    size = classes + 1

    def surroundings(ranks, rare):
        values = ranks.flatten().to_numpy()
        at = np.flatnonzero(values == len(own) - 1)  # never a text's first or last token
        return {"word": rare.flatten().to_pylist(), "pair": own[values[at - 1]] * size + own[values[at + 1]]}

    def choose(words, n, pairs, times):
        word, pair = np.repeat(np.arange(len(words)), pairs.value_lengths().to_numpy()), pairs.flatten().to_numpy()
        weights = times.flatten().to_numpy()
        into, out = (
            np.bincount(word * size + side, weights, len(words) * size).reshape(-1, size)[:, :classes]
            for side in (pair // size, pair % size)
        )
        return {"word": words, "n": n, "class": gains(between, out, into).argmax(1), "pairs": pairs, "times": times}

    counted = map_batches(ranked, surroundings, "word binary, pair int").groupBy("word", "pair").agg(F.count("*").alias("n"))
    by_word = counted.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("pair", "n")).alias("found"))
    schema = "word binary, n bigint, class int, pairs array<int>, times array<bigint>"
    return stored(map_batches(by_word.select("word", "n", F.col("found.pair").alias("pairs"), F.col("found.n").alias("times")), choose, schema, 1 << 13), "words")


def rest_transitions(ranked: DataFrame, rest: DataFrame, frequent: int, size: int) -> np.ndarray:
    """How often classes follow each other where one word or both aren't among the ``frequent``; ``size`` counts the kinds."""

    def beside(kinds, pairs, times):
        kind, pair = np.repeat(kinds.to_numpy(), pairs.value_lengths().to_numpy()), pairs.flatten().to_numpy()
        before, after, n = pair // size, pair % size, times.flatten().to_numpy()
        first, last = before < size - 1, after < size - 1
        keys = np.concatenate([before[first] * size + kind[first], kind[last] * size + after[last]])
        table = np.bincount(keys, np.concatenate([n[first], n[last]]), size * size).astype("i8")
        return {"pair": np.flatnonzero(table), "n": table[table > 0]}

    def runs(ranks, rare):
        values, words = ranks.flatten().to_numpy(), rare.flatten().to_pylist()
        at = np.flatnonzero(values == frequent)
        first = np.flatnonzero(np.diff(at) == 1)
        return {"word": [words[i] for i in first], "next": [words[i + 1] for i in first]}

    one = map_batches(rest.select("class", "pairs", "times"), beside, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    kinds = rest.select("word", "class")
    both = map_batches(ranked, runs, "word binary, next binary").join(kinds, "word").select(
        F.col("next").alias("word"), F.col("class").alias("before")
    )
    pair = F.col("before") * size + F.col("class")
    return pair_table(one, size) + pair_table(both.join(kinds, "word").groupBy(pair.alias("pair")).agg(F.count("*").alias("n")), size)


def fit(
    training: DataFrame, counts: DataFrame, core_words: int = CORE, classes: int = CLASSES, most: int = FREQUENT
) -> ClassModel:
    """Learn classes and their statistics from the training texts, given their (stored) word counts.

    ``most`` bounds the words that tasks hold; it decides no more than which words
    are counted first.
    """
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts, most)
    rank = {word: i for i, (word, _) in enumerate(frequent)}
    number = np.array([n for _, n in frequent], "i8")
    shared = training.sparkSession.sparkContext.broadcast(rank)
    ranked = ranked_texts(training, shared)
    core_words = min(core_words, len(rank))
    classes = min(classes, max(core_words, 1))
    own = np.zeros(len(rank) + 1, int)
    own[-1] = classes
    if core_words:
        pairs = neighbouring_kinds(ranked, np.minimum(np.arange(len(rank) + 1), core_words))[:core_words, :core_words]
        core = own[:core_words] = exchange_classes(pairs, classes)
        member = np.eye(classes)[core]
        if core_words < len(rank):
            joined = join_classes(ranked, len(rank), core, member.T @ pairs @ member).toPandas()
            own[joined["word"].to_numpy(int)] = joined["class"].to_numpy(int)
    between = neighbouring_kinds(ranked, own)
    tokens_of = np.bincount(own[:-1], number, classes + 1)
    words_of = np.bincount(own[:-1], minlength=classes + 1)
    rest = None
    if vocabulary > len(rank):
        between[-1] = between[:, -1] = 0
        rest = rest_classes(ranked, own, between[:-1, :-1])
        between += rest_transitions(ranked, rest, len(rank), classes + 1)
        for row in rest.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
            tokens_of[row["class"]] += row.tokens
            words_of[row["class"]] += row.words
        rest = rest.select("word", "n", "class")
    transitions = np.log10((between + 1) / (between.sum(1, keepdims=True) + classes + 1))
    return ClassModel(rank, number, own, transitions, np.log10(tokens_of + words_of + 1), total, vocabulary, rest)


def rare_word_logs(words: DataFrame, rest: DataFrame | None, model) -> DataFrame:
    """``row, more, logs, class_logs``: what each row's words that aren't frequent add to its known tokens and its scores.

    ``words`` has ``row, word, at, before, after``: a word's place in the text and
    the classes around it, -1 for another such word and -2 for the text's end.
    """
    if rest is None:
        found = words.withColumns({"n": F.lit(None).cast("bigint"), "class": F.lit(None).cast("int")})
    else:
        found = words.join(rest, "word", "left")
    by_row = found.groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"),
        F.collect_list(F.struct("at", "before", "after", F.coalesce("class", F.lit(-1)).alias("class"))).alias("found"),
    )

    def step(rows, more, logs, *places):
        at, before, after, own = (column.flatten().to_numpy() for column in places)
        sizes = places[0].value_lengths().to_numpy()
        order = np.lexsort((at, np.repeat(np.arange(len(sizes)), sizes)))
        before, after, own = before[order], after[order], own[order] % len(model.value.emissions)  # -1: the last class
        before = np.where(before == -1, np.roll(own, 1), before)
        added = model.value.transitions[before, own] - model.value.emissions[own]
        added += np.where(after >= 0, model.value.transitions[own, after], 0.0)
        return {"row": rows, "more": more, "logs": logs, "class_logs": np.add.reduceat(added, np.cumsum(sizes) - sizes)}

    flat = by_row.select("row", "more", "logs", "found.at", "found.before", "found.after", "found.class")
    return map_batches(flat, step, "row bigint, more bigint, logs double, class_logs double")


def score_texts(docs: DataFrame, training: DataFrame, most: int = FREQUENT) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row's whole text.

    ``base_score`` is the unigram log10 probability with add-one smoothing and
    ``score`` that of the class model.  A null text counts as empty: only the
    end token.  Repeated rows each get their score.  Without training texts
    nothing is known, and the scores follow from smoothing alone.
    """
    counts = materialize(word_counts(training))
    model = fit(training, counts, most=most)
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, rest=None))

    def step(keys, doc_ids, texts):
        own = shared.value
        logs, rare = np.append(np.log10(own.counts + 1), 0.0), len(own.rank)
        found = [tokens(text) for text in as_bytes(texts)]
        sizes = np.array([len(words) for words in found])
        starts = np.cumsum(sizes) - sizes
        words = list(chain.from_iterable(found))
        ranked = np.array([own.rank.get(word, rare) for word in words])
        outside = np.flatnonzero(ranked == rare)
        classes = own.classes[ranked]
        classes[outside] = -1
        before, after = np.append([0], classes[:-1]), np.append(classes[1:], [0])
        before[starts] = own.classes[own.rank.get(END, rare)]
        after[starts + sizes - 1] = -2
        known = np.where((before >= 0) & (classes >= 0), own.transitions[before, classes], 0.0)
        known -= np.where(classes >= 0, own.emissions[classes], 0.0)
        cuts = np.searchsorted(outside, np.append(starts, [len(words)]))
        spans = list(zip(cuts, cuts[1:]))
        unknown, before, after = [words[i] for i in outside], before[outside], after[outside]
        return {
            "row": keys,
            "doc_id": doc_ids,
            "n_tokens": sizes,
            "n_known": sizes - np.diff(cuts),
            "word_logs": np.add.reduceat(logs[ranked], starts),
            "class_logs": np.add.reduceat(known, starts),
            "word": [unknown[a:b] for a, b in spans],
            "at": [outside[a:b] for a, b in spans],
            "before": [before[a:b] for a, b in spans],
            "after": [after[a:b] for a, b in spans],
        }

    schema = (
        "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, word_logs double, class_logs double, "
        "word array<binary>, at array<bigint>, before array<int>, after array<int>"
    )
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = stored(map_batches(numbered, step, schema), "scores")
    words = scored.select("row", F.inline(F.arrays_zip("word", "at", "before", "after")))
    tail = rare_word_logs(words, model.rest, shared).withColumnRenamed("class_logs", "more_class_logs")
    logs = F.col("word_logs") + F.coalesce("logs", F.lit(0.0))
    smoothing = float(np.log10(model.total + model.vocabulary + 1))
    return scored.join(tail, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * smoothing).alias("base_score"),
        (logs + F.col("class_logs") + F.coalesce("more_class_logs", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from those that are not held out."""
    docs = documents(spark, folder)
    found = score_texts(docs, docs.where(~held_out()))
    return found.withColumn("held_out", held_out())
