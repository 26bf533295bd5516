"""SentencePiece BPE encoding and decoding by backtracking over the vocabulary.

A merge-type tokenizer gives the one sequence of tokens whose neighbours are
all *compatible*: merging the text of two neighbours afresh gives the same two
tokens.  So the encoder needs no global merge order.  An Aho-Corasick
automaton lists the tokens that match at each position; the encoder takes the
longest, steps to shorter ones where neighbours are incompatible, and marks
positions from which no continuation exists so that none is tried twice.

No piece has a word mark after another character, so every run of word marks
starts an independent stretch of text; stretches recur, and each Python worker
keeps a bounded memo of them.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from txflow.llm.text import Memo, documents, map_batches, strings, tokenizer_file

MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """Merge characters pairwise, the best-scored (then leftmost) pair first, until no pair is a token."""
    parts = list(text)
    while len(parts) > 1:
        found = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not found:
            break
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class PieceCodec:
    """Encodes and decodes text with the vocabulary of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.begin, self.end = library.bos_id(), library.eos_id()
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids if i not in special}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.surface = [b"" if i in special else library.id_to_piece(i).encode() for i in ids]
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.surface[library.unk_id()] = UNKNOWN_TEXT.encode()
        self.automaton = ahocorasick.Automaton()
        alone = {piece for piece in self.ids if merged(piece, self.scores) == [piece]}
        for piece in alone:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        #: For each token, the next shorter one that begins it (at last its first character).
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in alone), p[0]) for p in alone}
        inner = any(MARK in piece.lstrip(MARK) for piece in self.ids)
        self.stretches = re.compile("(?s).+" if inner else f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        self.compatible = Memo(lambda pair: merged(pair[0] + pair[1], self.scores) == list(pair))
        self.raw = Memo(lambda char: np.array([self.byte_ids[b] for b in char.encode()], "<u4").tobytes())
        self.raw |= {piece: np.array([i], "<u4").tobytes() for piece, i in self.ids.items()}
        self.known = Memo(lambda stretch: b"".join(map(self.raw.__getitem__, self.pieces(stretch))))

    def pieces(self, text: str) -> list[str]:
        """The tokens of ``text`` (with word marks for spaces); a character outside the vocabulary stands alone."""
        greedy = [piece for _, (_, piece) in self.automaton.iter_long(text)]
        if all(map(self.compatible.__getitem__, zip(greedy, greedy[1:]))) and "".join(greedy) == text:
            return greedy  # the longest match was right each time
        # Of the matches with the same start, longer ones come later and stay.
        longest = {last - before: piece for last, (before, piece) in self.automaton.iter(text)}
        compatible, shorter = self.compatible, self.shorter
        failed, path, at, size = bytearray(len(text) + 1), [], 0, len(text)
        piece = longest.get(0) or text[:1]
        while at < size:
            end = at + len(piece)
            if not failed[end] and (not path or compatible[path[-1], piece]):
                path.append(piece)
                at = end
                piece = longest.get(at) or text[at : at + 1]
            elif len(piece) > 1:
                piece = shorter[piece]
            else:
                failed[at] = 1
                piece = path.pop()  # its end has failed now, so a shorter one is tried there
                at -= len(piece)
        return path

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers, without begin and end; an empty text has none."""
        if not text:
            return b""
        marked = MARK + text.replace(" ", MARK)
        return b"".join(map(self.known.__getitem__, self.stretches.findall(marked)))

    def decode(self, ids: bytes) -> str:
        """The text of token ids; control tokens have none, and the mark put before a text is taken off again."""
        raw = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "each_byte").removeprefix(MARK).replace(MARK, " ")


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model; each Python worker builds it once."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes, keep_text: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids, ids_sha256, decoded_sha256`` (and ``decoded``) of every row's whole text.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end ids.
    A null text counts as empty (two ids).  Rows stay as they are, repeated
    ones included; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(doc_ids, texts):
        own = codec(shared.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (own.begin, own.end))
        ids = [begin + own.encode(text) + end for text in strings(texts)]
        decoded = [own.decode(x) for x in ids]
        return {
            "doc_id": doc_ids,
            "n_tokens": [len(x) // 4 for x in ids],
            "ids": ids,
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
            "decoded": decoded,
        }

    schema = "doc_id bigint, n_tokens bigint, ids binary, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", "text"), step, schema + ", decoded string" * keep_text)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    found = encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
