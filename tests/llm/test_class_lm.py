"""Word classes against mutual information computed in full, and scores against a plain sum over tokens."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from txflow.llm import class_lm

CLASSES = 3


def mutual_information(table):
    total, rows, columns = table.sum(), table.sum(1), table.sum(0)
    return sum(
        table[a, b] / total * math.log(table[a, b] * total / (rows[a] * columns[b])) for a, b in np.argwhere(table > 0)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    kinds = [[f"{name}{i}" for i in range(12)] for name in ("noun", "verb", "short")]
    weights = [1 / (i + 1) for i in range(12)]
    made = [" ".join(rng.choices(kinds[i % 3], weights)[0] for i in range(rng.randint(3, 40))) for _ in range(150)]
    return [*made, "", None, "Noun0 VERB0", "rare words " * 3]


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    return class_lm.fit(docs, class_lm.word_counts(docs), core_words=9, classes=CLASSES)


def test_each_word_joins_the_most_informative_class(texts, model):
    words, core = list(model.rank), 9
    core_class = dict(zip(words[:core], model.classes))
    pairs = Counter()
    for text in texts:
        found = [class_lm.END, *class_lm.tokens((text or "").encode())]
        pairs.update(zip(found, found[1:]))
    table = np.zeros((CLASSES, CLASSES))
    for (a, b), n in pairs.items():
        if a in core_class and b in core_class:
            table[core_class[a], core_class[b]] += n
    checked = 0
    for word in words[core:]:
        found = []
        for chosen in range(CLASSES):
            own = table.copy()
            for (a, b), n in pairs.items():
                if a == word and b in core_class:
                    own[chosen, core_class[b]] += n
                elif b == word and a in core_class:
                    own[core_class[a], chosen] += n
            found.append(mutual_information(own))
        if max(found) > min(found):
            assert found[model.classes[model.rank[word]]] == pytest.approx(max(found))
            checked += 1
    assert checked > 20


def test_scores_equal_a_sum_over_tokens(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    counts = Counter(word for text in texts for word in class_lm.tokens((text or "").encode()))
    own = class_lm.fit(docs, class_lm.word_counts(docs))
    word_class = {word: int(own.classes[i]) for word, i in own.rank.items()}
    size = int(own.classes[-1]) + 1
    follows, sizes = Counter(), Counter()
    for text in texts:
        kinds = [word_class[word] for word in (class_lm.END, *class_lm.tokens((text or "").encode()))]
        follows.update(zip(kinds, kinds[1:]))
    for word, n in counts.items():
        sizes[word_class[word]] += n + 1
    before = Counter()
    for (a, _), n in follows.items():
        before[a] += n
    for row in class_lm.score_texts(docs, docs).collect():
        found = [class_lm.END, *class_lm.tokens((texts[row.doc_id] or "").encode())]
        want = 0.0
        for a, b in zip(found, found[1:]):
            x, y = word_class[a], word_class[b]
            want += math.log10((follows[x, y] + 1) / (before[x] + size) * (counts[b] + 1) / (sizes[y] + 1))
        assert row.score == pytest.approx(want)


def test_words_that_tasks_do_not_hold_have_classes_too(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    counts = Counter(word for text in texts for word in class_lm.tokens((text or "").encode()))
    own = class_lm.fit(docs, class_lm.word_counts(docs), most=12)
    word_class = {word: int(own.classes[i]) for word, i in own.rank.items()}
    rest = {bytes(row.word): row for row in own.rest.collect()}
    assert len(own.rank) <= 13 and rest.keys() == counts.keys() - word_class.keys()
    assert all(row.n == counts[word] for word, row in rest.items())
    word_class |= {word: row["class"] for word, row in rest.items()}
    unseen = int(own.classes[-1])
    assert len({row["class"] for row in rest.values()}) > 1 and unseen not in word_class.values()
    follows, sizes, before = Counter(), Counter(), Counter()
    for text in texts:
        kinds = [word_class[word] for word in (class_lm.END, *class_lm.tokens((text or "").encode()))]
        follows.update(zip(kinds, kinds[1:]))
        before.update(kinds[:-1])
    for word, n in counts.items():
        sizes[word_class[word]] += n + 1
    asked = [*texts, "noun0 never seen", "never noun11 short11 verb11"]
    new = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    for row in class_lm.score_texts(new, docs, most=12).collect():
        found = [class_lm.END, *class_lm.tokens((asked[row.doc_id] or "").encode())]
        want = 0.0
        for a, b in zip(found, found[1:]):
            x, y = word_class.get(a, unseen), word_class.get(b, unseen)
            want += math.log10((follows[x, y] + 1) / (before[x] + unseen + 1) * (counts[b] + 1) / (sizes[y] + 1))
        assert row.score == pytest.approx(want)
        assert row.n_known == sum(word in counts for word in found[1:])
