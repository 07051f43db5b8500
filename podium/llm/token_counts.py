"""Token counts from a byte-pair tokenizer compiled to a deterministic transducer.

The transducer reads a word character by character. Each transition carries
the change in the number of tokens that the text read so far encodes to, so a
word costs one lookup per character and no merging. Transitions are compiled
when first needed and kept for the life of the task.

Long texts are read in chunks. White space puts the transducer back in its
start state, so a chunk's effect on any incoming state is known from its first
word part, the count of its whole words and its last word part. Such maps
compose associatively, which a scan over the chunks uses.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 65_536
#: States and remembered words beyond which a task starts afresh.
MAX_STATES = 300_000
MAX_WORDS = 500_000


class _State:
    """What the coming characters can depend on: the unfinished end of the word
    and, for each place in it, the last token before it and the token count
    relative to now."""

    __slots__ = ("end", "before", "steps", "final")

    def __init__(self, end: str, before: tuple) -> None:
        self.end, self.before = end, before
        self.steps: dict[str, tuple[_State, int]] = {}
        self.final: dict[str, int] = {}


class PairTransducer:
    """Counts the tokens of single pre-tokens of a byte-pair vocabulary with word-end tokens."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        pairs = (m if isinstance(m, list) else m.split(" ") for m in merges)
        self._rank = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self._vocab, self._suffix = vocab, suffix
        self._prefixes = {t[:k] for t in vocab for k in range(len(t) + 1)}
        self._fits: dict[tuple, bool] = {}
        self._reset()

    def _reset(self) -> None:
        self._start = _State("", ((None, 0),))
        self._states = {("", self._start.before): self._start}

    def count(self, word: str) -> int:
        """Tokens of one non-empty pre-token, given in the vocabulary's byte characters."""
        if len(self._states) > MAX_STATES:
            self._reset()
        state, total = self._start, 0
        for c in word[:-1]:
            step = state.steps.get(c)
            if step is None:
                step = state.steps[c] = self._step(state, c)
            state, change = step
            total += change
        last = state.final.get(word[-1])
        if last is None:
            last = state.final[word[-1]] = self._last_token(state, word[-1] + self._suffix)[1]
        return total + last

    def _step(self, state: _State, c: str) -> tuple[_State, int]:
        token, change = self._last_token(state, c)
        end = state.end + c
        before = [*((t, n - change) for t, n in state.before), (token, 0)]
        while end not in self._prefixes:
            end, before = end[1:], before[1:]
        key = (end, tuple(before))
        if key not in self._states:
            self._states[key] = _State(*key)
        return self._states[key], change

    def _last_token(self, state: _State, symbol: str) -> tuple[str, int]:
        """The last token once ``symbol`` is read, and the count relative to the state."""
        for k, (token, count) in enumerate(state.before):
            new = state.end[k:] + symbol
            if new in self._vocab and self._follows(token, state.end[k:], symbol):
                return new, count + 1
        raise ValueError(f"the vocabulary has no token for {symbol!r}")

    def _follows(self, token: str | None, rest: str, symbol: str) -> bool:
        """Whether ``token`` and then ``rest + symbol`` encode to just these two tokens."""
        key = (token, rest, symbol)
        if key not in self._fits:
            parts = [*(token or ""), *rest, symbol]
            while len(parts) > 1:
                rank, at = min((self._rank.get(p, len(self._rank)), k) for k, p in enumerate(zip(parts, parts[1:])))
                if rank == len(self._rank):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._fits[key] = parts == [*([token] if token else []), rest + symbol]
        return self._fits[key]


class ChunkMap(NamedTuple):
    """What a chunk does to any state before it: ``head`` continues the open
    word; without white space (``closed`` false) that is all of it."""

    head: str
    closed: bool = False
    count: int = 0
    tail: str = ""


class TokenCounter:
    """Token counts of whole texts, equal to those of the tokenizers library.

    Takes tokenizer files that drop white space: NFC, lower case, a split
    pattern, then byte-pair merges with a word-end suffix. Strings of special
    tokens inside a text count as one token each.
    """

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self._transducer = PairTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pattern = regex.compile(split["pattern"]["Regex"])
        self._bytes = _byte_characters()
        self._known: dict[str, int] = {"": 0}

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null counts as empty."""
        text = text or ""
        chunks = (text[k : k + CHUNK_CHARS] for k in range(0, len(text), CHUNK_CHARS))
        whole = reduce(self.compose, map(self.chunk_map, chunks), ChunkMap(""))
        return self._word(whole.head) + whole.count + self._word(whole.tail)

    def chunk_map(self, chunk: str) -> ChunkMap:
        words = chunk.replace("\n", " ").split(" ")
        if len(words) == 1:
            return ChunkMap(chunk)
        return ChunkMap(words[0], True, sum(map(self._word, words[1:-1])), words[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read one after the other."""
        if not a.closed:
            return b._replace(head=a.head + b.head)
        if not b.closed:
            return a._replace(tail=a.tail + b.head)
        return ChunkMap(a.head, True, a.count + self._word(a.tail + b.head) + b.count, b.tail)

    def _word(self, word: str) -> int:
        n = self._known.get(word)
        if n is None:
            n = len(self._special.findall(word)) + sum(map(self._part, self._special.split(word)))
            if len(self._known) > MAX_WORDS:
                self._known = {"": 0}
            if len(word) < 100:
                self._known[word] = n
        return n

    def _part(self, part: str) -> int:
        normal = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
        return sum(
            self._transducer.count("".join([self._bytes[b] for b in w.encode()])) for w in self._pattern.findall(normal)
        )


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_bytes (UTF-8), n_tokens.

    Null texts count as empty. Ids are passed through, null or repeated ones
    too; other columns are not read. The file must be at the same path on
    every executor.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer_file)
        for f in frames:
            yield pd.DataFrame({"id": f["id"], "n_bytes": f["n_bytes"], "n_tokens": [counter.count(t) for t in f["text"]]})

    rows = docs.select(
        F.col(id_col).cast("string").alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    counted = rows.mapInPandas(count, "id string, n_bytes long, n_tokens long")
    return counted.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "n_tokens")


_counters: dict[str, TokenCounter] = {}


def _counter(tokenizer_file: str) -> TokenCounter:
    """The worker's counter for a file, compiled once for all its tasks."""
    if tokenizer_file not in _counters:
        _counters[tokenizer_file] = TokenCounter(tokenizer_file)
    return _counters[tokenizer_file]
