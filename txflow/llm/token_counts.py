"""Exact token counts without building the tokens of common words.

For a BPE vocabulary with word ends it can be proved once, on the driver,
which vocabulary strings come out of their own merges as a single token.  A
pre-token found in that set counts as one; only the rest are merged.  White
space never enters a token here, so each stretch between white space counts by
itself, and a worker remembers the counts of stretches it has seen.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from txflow.llm.text import Memo, documents, map_batches, strings, tokenizer_file

#: The Unicode white space characters, as the tokenizer's pattern understands them.
SPACE = "\t-\r \x85\xa0  -     　"
STRETCH = re.compile(f"[^{SPACE}]+")


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Join neighbouring symbols, the lowest-ranked (then leftmost) pair first, until none has a rank."""
    rank, none = ranks.get, len(ranks)
    order = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
    while order and (best := min(order)) < none:
        i = order.index(best)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        del order[i]
        for k in (i - 1, i):
            if 0 <= k < len(order):
                order[k] = rank((symbols[k], symbols[k + 1]), none)
    return symbols


def symbols_of(word: str, end: str) -> list[str]:
    """A pre-token's characters, the last one marked as the end of the word."""
    return [*word[:-1], word[-1] + end]


def merge_ranks(model: dict) -> dict[tuple[str, str], int]:
    return {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}


def whole_tokens(tokenizer: bytes) -> frozenset[str]:
    """The pre-tokens that encode as exactly one token, proved by merging each vocabulary string by itself."""
    model = json.loads(tokenizer)["model"]
    ranks, end = merge_ranks(model), model["end_of_word_suffix"] or ""
    words = (token.removesuffix(end) for token in model["vocab"] if token.endswith(end))
    return frozenset(word for word in words if word and len(merge(symbols_of(word, end), ranks)) == 1)


class TokenCounter:
    """Counts tokens as the tokenizer would produce them, special strings inside texts being one token each."""

    def __init__(self, tokenizer: bytes, whole: frozenset[str]):
        content = json.loads(tokenizer)
        self.whole, self.ranks = whole, merge_ranks(content["model"])
        self.end = content["model"]["end_of_word_suffix"] or ""
        library = Tokenizer.from_str(tokenizer.decode())
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        split = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        #: The split pattern as it reads for printable ASCII, which the byte-level alphabet leaves as it is.
        self.plain = re.compile(split.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))
        self.merged = Memo(lambda word: len(merge(symbols_of(word, self.end), self.ranks)))
        self.known = Memo(self._stretch)

    def _words(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return self.plain.findall(text.lower())
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def _stretch(self, stretch: str) -> int:
        parts = self.special.split(stretch) 
        words = [word for part in parts if part for word in self._words(part)]
        return len(parts) - 1 + sum(1 if word in self.whole else self.merged[word] for word in words)

    def count(self, text: str) -> int:
        return sum(map(self.known.__getitem__, STRETCH.findall(text)))


@lru_cache(maxsize=1)
def counter(tokenizer: bytes, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(tokenizer, whole)


def count_tokens(docs: DataFrame, tokenizer: bytes, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row's whole text; a null text counts as empty.

    Rows stay as they are, repeated ones included; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, whole_tokens(tokenizer)))

    def step(doc_ids, texts):
        own = counter(*shared.value)
        counts = [own.count(text) for text in strings(texts)]
        sizes = pc.binary_length(texts.fill_null(""))
        return {"doc_id": doc_ids, "n_bytes": sizes.cast("int64"), "n_tokens": counts, "over_limit": [n > limit for n in counts]}

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return map_batches(docs.select("doc_id", "text"), step, schema)


def word_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
