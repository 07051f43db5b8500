"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

The first is a byte-level tokenizer, the second a piece model with byte
fallback. Both are given a text behind one space. Coarse cuts come from the
places that the libraries report for every token, in characters and in bytes.
Where a token ends inside a character, its place follows from the last coarse
cut and the decoded bytes of the tokens since.

No token of either kind goes on over a single space between two visible
characters, so both tokenizers end a token there. A text's alignment is then
that of its words in order, and each task aligns a word only once.
"""

from __future__ import annotations

import gc
import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..operators.sizing import materialize

#: Words that a task remembers; beyond it only the latest texts' words stay.
MEMORY_WORDS = 400_000
#: Texts are aligned this many characters at a time, or one by one.
SLICE_CHARS = 2_000_000
JOINED_WORDS = 16
LEARNT_WORDS = 16_000
#: Pairs of ids that are sent to every task: those with at least this part of all links, so never more of them.
FREQUENT_PAIRS = 1_000_000

_CUT = re.compile(r"(?<=\S) (?=\S)")


class Alignment(NamedTuple):
    """Groups as text, links as ids in 64-bit numbers, and the number of tokens of the first kind."""

    groups: str
    links: bytes
    n_a: int


def _is_loose(word: str) -> bool:
    """Whether a space beside the word would stand next to other white space."""
    return not word or word[0].isspace() or word[-1].isspace()


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@contextmanager
def _no_garbage() -> Iterator[None]:
    """Millions of short-lived spans hold no cycles, so looking for any among them is lost time."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class Aligner:
    """Aligns texts and remembers the words that it has met."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self._a = Tokenizer.from_file(byte_file)
        self._a.post_processor = None  # it would trim spaces from the tokens' places
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        alphabet = byte_alphabet()
        entries = sorted(self._a.get_vocab().items(), key=lambda entry: entry[1])
        self._bytes_a = [bytes(alphabet.get(c, 63) for c in entry) for entry, _ in entries]
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._bytes_b = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
        ]
        self.size_b = len(self._bytes_b)
        self._long_a, self._long_b = (np.array([*map(len, t)]) for t in (self._bytes_a, self._bytes_b))
        # an id as it is written inside its group's list, and as the last of it
        self._written = [f"{k}{end}" for ids, ends in ((self._bytes_a, ",|"), (self._bytes_b, ",;")) for end in ends for k in range(len(ids))]
        self._long_written = np.array([*map(len, self._written)])
        self._known: dict[str, tuple[str, bytes, int] | None] = {}

    @_no_garbage()
    def align(self, texts: list[str | None]) -> list[Alignment | None]:
        """Per text its alignment; None where the tokens' bytes are not the text's, and for null and empty ones."""
        split = [t.split(" ") if t else [] for t in texts]
        current = set().union(*split)
        loose = {w for w in current if _is_loose(w)}
        if loose:  # some of these spaces stand next to other white space, where a text must stay whole
            split = [words if loose.isdisjoint(words) else _CUT.split(" ".join(words)) for words in split]
            current = set().union(*split)
        new = [*current.difference(self._known)]
        for at in range(0, len(new), LEARNT_WORDS):
            self._learn(new[at : at + LEARNT_WORDS])
        out = []
        for words in split:
            found = [*map(self._known.__getitem__, words)]
            if found and None not in found:
                groups, links, n_a = zip(*found)
                out.append(Alignment("".join(groups)[:-1], b"".join(links), sum(n_a)))
            else:
                out.append(None)
        if len(self._known) > MEMORY_WORDS:
            self._known = {w: self._known[w] for w in current} if len(current) < MEMORY_WORDS else {}
        return out

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if _is_loose(w)]
        solid = [w for w in words if not _is_loose(w)]
        words = solid + alone
        joined = [" ".join(solid[k : k + JOINED_WORDS]) for k in range(0, len(solid), JOINED_WORDS)] + alone
        whole = " " + " ".join(joined)
        text = whole.encode()
        ids_a, ends_a = self._byte_tokens(joined, whole)
        ids_b, ends_b = self._piece_tokens(joined)
        if b"".join(map(self._bytes_a.__getitem__, ids_a)) != text or b"".join(map(self._bytes_b.__getitem__, ids_b)) != text:
            half = len(words) // 2  # some word does not come back from its tokens
            if half:
                self._learn(words[:half])
                self._learn(words[half:])
            else:
                self._known[words[0]] = None
            return
        # every stretch between two ends lies in one token of each kind: that is a link
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = ends[1:] == ends[:-1]
        cuts, ends = ends[1:][twice], ends[np.append(True, ~twice)]
        linked_a, linked_b = ids_a[np.searchsorted(ends_a, ends)], ids_b[np.searchsorted(ends_b, ends)]
        links = (linked_a * self.size_b + linked_b).astype(np.int64).tobytes()

        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        group = np.concatenate([2 * group_a, 2 * group_b + 1])
        last = np.concatenate([cuts[group_a] == ends_a, cuts[group_b] == ends_b])
        first_b = np.where(np.arange(len(group)) < len(ids_a), 0, 2 * len(self._bytes_a))
        size = np.where(first_b > 0, self.size_b, len(self._bytes_a))
        order = np.argsort(group, kind="stable")
        written = (first_b + last * size + np.concatenate([ids_a, ids_b]))[order]
        groups = "".join(map(self._written.__getitem__, written.tolist()))
        place = np.concatenate([[0], np.cumsum(self._long_written[written])])

        stops = np.cumsum([1 + len(w.encode()) for w in words])
        to_link = [0, *np.searchsorted(ends, stops, "right").tolist()]
        to_token = np.searchsorted(group[order], 2 * np.searchsorted(cuts, stops) + 1, "right")
        to_text = [0, *place[to_token].tolist()]
        n_a = np.diff(np.searchsorted(ends_a, stops, "right"), prepend=0).tolist()
        for k, word in enumerate(words):
            self._known[word] = groups[to_text[k] : to_text[k + 1]], links[8 * to_link[k] : 8 * to_link[k + 1]], n_a[k]

    def _byte_tokens(self, joined: list[str], whole: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and the places in bytes where their tokens end. Parts of one character report the whole of it."""
        encoded = self._a.encode_batch([" " + j for j in joined], add_special_tokens=False)
        ids = np.array([i for e in encoded for i in e.ids], np.int64)
        spans = np.fromiter(chain.from_iterable(span for e in encoded for span in e.offsets), np.int64, 2 * len(ids))
        base = np.repeat(np.cumsum([0, *(len(j) + 1 for j in joined[:-1])]), [len(e) for e in encoded])
        start, end = spans.reshape(-1, 2).T + base
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        to_byte = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        return ids, _refine(to_byte[end], np.append(start[1:] >= end[:-1], True), self._long_a[ids])

    def _piece_tokens(self, joined: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and the places in bytes where their tokens end. Only the last byte of a character reports its span."""
        encoded = [e.pieces for e in self._b.encode(joined, return_type="proto", num_threads=1)]
        ids = np.array([p.id for pieces in encoded for p in pieces], np.int64)
        base = np.repeat(np.cumsum([1, *(len(j.encode()) + 1 for j in joined[:-1])]), [*map(len, encoded)])
        end = np.array([p.end for pieces in encoded for p in pieces], np.int64) + base
        return ids, _refine(end, np.diff(end, prepend=1) > 0, self._long_b[ids])


def _refine(coarse: np.ndarray, known: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ends of tokens: the coarse cut where it is ``known``, else so many decoded bytes after the last known one."""
    decoded = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(known, np.arange(len(known)), -1))
    return decoded + np.where(last >= 0, coarse[last] - decoded[last], 0)


_aligners: dict[tuple[str, str], Aligner] = {}


def task_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner for two files, with the words it remembers, for all its tasks."""
    key = byte_file, piece_file
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


def align_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Alignments per text, and how often every two ids are linked in the whole corpus.

    The first table has a row per row of ``docs``: ``id_col``, n_a, n_b (tokens),
    n_groups, n_links, groups, n_best and count_sum. Places where tokens of both
    kinds end cut a text into groups; ``groups`` is the SHA-256 of their ids,
    written ``a1,a2|b1;a3|b2,b3``. A link joins two tokens that share a byte.
    ``count_sum`` adds up how often each link's two ids are linked in all
    texts, and ``n_best`` counts the links whose first id is the most frequent
    partner of the second, ties included. The second table has id_a, id_b,
    n_links and is_best.

    Null and empty texts, and texts that do not come back from their tokens,
    have no tokens: counts are 0 and ``groups`` is empty. Special tokens'
    strings are ordinary text. Repeated rows and null ids each give a row of
    their own. Other columns of ``docs`` are not read. Memory grows with the
    longest text, not with the table.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    link_type = pa.struct([("pair", pa.int64()), ("times", pa.int32())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = task_aligner(byte_file, piece_file)
        for batch in batches:
            texts = batch["text"].to_pylist()
            filled = np.cumsum([len(t or "") for t in texts]) // SLICE_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(filled)) + 1):
                if not len(part):
                    continue
                found = [w or Alignment("", b"", 0) for w in aligner.align([texts[k] for k in part])]
                pairs = [np.unique(np.frombuffer(w.links, np.int64), return_counts=True) for w in found]
                n_groups = np.array([w.groups.count("|") for w in found])
                n_links, n_a = np.array([len(w.links) // 8 for w in found]), np.array([w.n_a for w in found])
                links = pa.StructArray.from_arrays(
                    [np.concatenate([p for p, _ in pairs]), np.concatenate([n for _, n in pairs]).astype(np.int32)],
                    fields=[*link_type],
                )
                yield pa.record_batch({
                    "row": batch["row"].slice(part[0], len(part)), "id": batch["id"].slice(part[0], len(part)),
                    "n_a": n_a, "n_b": n_links + n_groups - n_a, "n_groups": n_groups, "n_links": n_links,
                    "groups": [hashlib.sha256(w.groups.encode()).hexdigest() if w.groups else "" for w in found],
                    "links": pa.ListArray.from_arrays(np.cumsum([0, *(len(p) for p, _ in pairs)]).astype(np.int32), links),
                })

    columns = f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = materialize(rows.mapInArrow(align, f"{columns}, links array<struct<pair: long, times: int>>"), "aligned")

    links = aligned.select("row", F.inline("links"))
    counts = materialize(links.groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    id_b = F.col("pair") % size_b
    # a row per id of a vocabulary at most
    most = F.broadcast(counts.groupBy(id_b.alias("id_b")).agg(F.max("n").alias("most")))
    pairs = counts.withColumn("id_b", id_b).join(most, "id_b").select("pair", "id_b", "n", (F.col("n") == F.col("most")).alias("is_best"))
    pairs = materialize(pairs, "pairs")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") >= total / FREQUENT_PAIRS
    weights = pairs.select("pair", "n", "is_best")
    tried = links.join(F.broadcast(weights.where(is_frequent)), "pair", "left")
    rare = tried.where("n is null").select("row", "pair", "times").join(weights.where(~is_frequent), "pair")
    sums = tried.where("n is not null").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    texts = aligned.drop("links").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups", zero("n_best"), zero("count_sum")
    )
    return texts, pairs.select(F.expr(f"pair div {size_b}").alias("id_a"), "id_b", F.col("n").alias("n_links"), "is_best")
