"""Byte-level BPE encoding and decoding with a merge automaton.

The merges compile into a deterministic automaton whose arcs are tokens and
which accepts exactly the correct tokenizations. It starts as one state with an
arc for every byte. Each merge (x, y) adds one gadget: the state behind the x
arcs becomes a copy that lacks its y arc, and a new arc labelled xy leads where
y led, from every state that had an x arc. The copies share all else with
their originals, so a gadget is stored as what it changes. A transition that a
text needs is looked up through the gadgets once and then kept in the table.

Each prefix of a word has one accepted path at most, so a position that led
nowhere needn't be tried again. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerline.llm import words as W

#: How the tokenizer splits text into words before it merges bytes.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts without the characters that ``re`` puts into other classes; it is faster.
COMMON_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


@cache
def uncommon_characters() -> frozenset[str]:
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ours = (r"\p{L}", r"\p{N}", r"\p{White_Space}")
    theirs = (r"[^\W\d_]", r"\d", r"\s")
    return frozenset(chain.from_iterable(set(regex.findall(x, every)) ^ set(re.findall(y, every)) for x, y in zip(ours, theirs, strict=True)))


def split_words(text: str) -> list[str]:
    return (COMMON_WORD if uncommon_characters().isdisjoint(text) else WORD).findall(text)


KEPT_WORDS = 200_000  # encoded words and table entries that a worker keeps anew before it forgets older ones
KEPT_LENGTH = 64  # characters of a word that is kept, at most, so that strings without spaces don't fill the memory


TOKEN_BYTES = 4


def packed(tokens: Iterable[int]) -> bytes:
    """Tokens as 32-bit integers, which take far less memory than a tuple."""
    return array("i", tokens).tobytes()


def unpacked(tokens: bytes) -> memoryview:
    return memoryview(tokens).cast("i")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """Encodes and decodes with the tokenizer in ``path``, a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = _byte_characters()
        vocabulary = spec["model"]["vocab"]
        self.labels = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.labels |= {i: token.encode() for token, i in self.special.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._parts: dict[int, tuple[int, int]] = {}
        self._born = dict.fromkeys(vocabulary.values(), -1)
        self._merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            x, y = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[x], vocabulary[y]), vocabulary[x + y]
            self._merges.setdefault(pair, rank)
            if token not in self._parts:
                self._parts[token], self._born[token] = pair, rank
        self._arcs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}
        # Tokens by label; None marks a beginning of labels that is no label itself.
        self._beginnings: dict[bytes, int | None] = {}
        for token in vocabulary.values():
            label = self.labels[token]
            if token in self._parts and not self._has_arc(*self._parts[token], 2 * self._born[token]):
                continue  # its own bytes merge in another way, so no text has it
            self._beginnings[label] = token
            for i in range(1, len(label)):
                self._beginnings.setdefault(label[:i], None)

    def _has_arc(self, state: int, token: int, until: int) -> bool:
        """Whether the state behind ``state`` has an arc ``token`` after the gadgets before ``until``.

        Times are twice the rank of a merge; an odd one includes the merge itself.
        """
        while True:
            removed = self._merges.get((state, token))
            if removed is not None and 2 * removed < until:
                return False
            born, arc_born = self._born[state], self._born[token]
            if born < 0 and arc_born < 0:
                return True
            if arc_born >= born:  # the arc was added beside that of its first part; of overlapping pairs the left one merges
                token, until = self._parts[token][0], 2 * arc_born + 1
            else:  # the state was copied from that of its second part
                state, until = self._parts[state][1], 2 * born

    def _encode_word(self, word: bytes) -> tuple[int, ...]:
        """Follow the longest arcs first; a position without a way on is left for good."""
        beginnings, arcs, size = self._beginnings, self._arcs, len(word)
        whole = beginnings.get(word)
        if whole is not None:
            return (whole,)
        path: list[int] = []
        ends: list[int] = [0]
        closed: set[int] = set()
        at = 0
        while at < size:
            matches = []
            end = at + 1
            while end <= size and (token := beginnings.get(word[at:end], -1)) != -1:
                if token is not None and end not in closed:
                    matches.append((token, end))
                end += 1
            while matches:
                token, end = matches.pop()
                if path:
                    key = (path[-1], token)
                    accepted = arcs.get(key)
                    if accepted is None:
                        if len(arcs) >= self.kept_words:
                            arcs.clear()
                        accepted = arcs[key] = self._has_arc(*key, 1 << 62)
                    if not accepted:
                        continue
                path.append(token)
                ends.append(end)
                at = end
                break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte")
                closed.add(at)
                path.pop()
                ends.pop()
                at = ends[-1]
        return tuple(path)

    def _encode_plain(self, text: str) -> list[bytes]:
        kept, out = self._words, []
        for word in split_words(text):
            tokens = kept.get(word)
            if tokens is None:
                tokens = self._older_words.get(word) or packed(self._encode_word(word.encode()))
                if len(word) <= KEPT_LENGTH:
                    if len(kept) >= self.kept_words:  # words that are still in use come back from the older ones
                        self._older_words, kept = kept, {}
                        self._words = kept
                    kept[word] = tokens
            out.append(tokens)
        return out

    def encode_words(self, text: str) -> list[bytes]:
        """The packed tokens of each word of ``text``, special tokens as words of their own."""
        if not self._split or not any(x in text for x in self.special):
            return self._encode_plain(text)
        parts = ((packed([self.special[x]]),) if x in self.special else self._encode_plain(x) for x in self._split.split(text))
        return list(chain.from_iterable(parts))

    def encode(self, text: str) -> list[int]:
        return unpacked(b"".join(self.encode_words(text))).tolist()

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        return sum(map(len, self.encode_words(text))) // TOKEN_BYTES

    def decode_bytes(self, tokens: Iterable[int]) -> bytes:
        """The labels of the tokens' arcs; parts of a text may end within a character."""
        return b"".join(map(self.labels.__getitem__, tokens))

    def decode(self, tokens: Iterable[int]) -> str:
        return self.decode_bytes(tokens).decode("utf-8", "replace")


_loaded: dict[str, MergeAutomaton] = {}


def automaton(path: str) -> MergeAutomaton:
    """The automaton of a tokenizer file, compiled once per process."""
    if path not in _loaded:
        _loaded[path] = MergeAutomaton(path)
    return _loaded[path]


def texts_of(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in lists of about a megabyte, each with the index of its first; a null is an empty text."""
    for part in W.slices(column):
        raw = part.data.tobytes()
        yield part.first, [raw[a:b].decode("utf-8", "replace") for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True)]


def encode_documents(docs: DataFrame, tokenizer: str, kept_words: int = KEPT_WORDS // 4) -> DataFrame:
    """``doc_id`` and ``tokens``, the token ids of the whole text, for every row.

    Null and empty texts have no tokens. Other columns are ignored. ``tokenizer``
    is a file that every executor can open. More ``kept_words`` save time and
    take memory in each Python worker; the default leaves room for the other
    steps of a pipeline.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MergeAutomaton(tokenizer, kept_words)  # goes with the task, since workers live on and later steps of a pipeline need the memory
        for batch in batches:
            for first, texts in texts_of(batch.column(1)):
                encoded = [b"".join(model.encode_words(x)) for x in texts]
                ends = pa.array([0, *accumulate(len(x) // TOKEN_BYTES for x in encoded)], pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(encoded))]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text``, decoded from ``tokens``, to what :func:`encode_documents` returns."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = pa.array([model.decode(x or []) for x in part.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "tokens", "text"])

    encoded = encoded.select("doc_id", "tokens")
    return encoded.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, tokens array<int>, text string")


def tokenizer_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded text.

    A text is encoded, decoded and digested in one pass, so its tokens never
    leave the worker. Words repeat, so what their tokens decode to is kept.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(tokenizer)
        kept: dict[bytes, tuple[str, bytes]] = {}

        def written(tokens: bytes) -> tuple[str, bytes]:
            if len(kept) >= KEPT_WORDS:
                kept.clear()
            ids = unpacked(tokens)
            out = ",".join(map(str, ids)), model.decode_bytes(ids)
            if len(ids) <= KEPT_LENGTH:
                kept[tokens] = out
            return out

        for batch in batches:
            for first, texts in texts_of(batch.column(1)):
                rows = []
                for text in texts:
                    words = model.encode_words(text)
                    parts = [kept.get(x) or written(x) for x in words]
                    ids, decoded = zip(*parts, strict=True) if parts else ((), ())
                    text = b"".join(decoded).decode("utf-8", "replace")
                    rows.append((sum(map(len, words)) // TOKEN_BYTES, sha256(",".join(ids).encode()).hexdigest(), sha256(text.encode()).hexdigest()))
                columns = [pa.array(x) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
