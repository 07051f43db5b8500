"""Token ids of whole texts, encoded once per distinct word.

Neither a byte-level tokenizer nor one that drops white space merges across a
single space between two visible characters, so a text can be cut there and
its ids joined from those of its words. Where white space is dropped, line ends
part words as spaces do. Words recur far more often than texts do, so each task
remembers the ids of the words that it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
from tokenizers import Encoding, Tokenizer

#: Characters of remembered words; beyond it a task keeps only the latest texts' words.
MEMORY_CHARS = 10_000_000
#: New words are encoded this many at a time, joined by the spaces they stood behind.
JOINED_WORDS = 16

# Spark runs a task per core, so more threads in each would only wait for each other.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_CUT = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Encodes texts as the tokenizers library does without added special tokens."""

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.post_processor = None  # it would only trim spaces from the tokens' places
        #: Where a word's first token begins: at the space before it, or after a space that no token holds.
        self._lead = int(self._tokenizer.encode(" a", add_special_tokens=False).char_to_token(0) is None)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        #: Whether spaces and line ends only part words, however many there are, so that a text can be cut at each.
        self._only_parts = bool(self._lead) and ids("a\nb \n\n  a") == ids("a b a")
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [(t.replace("\n", " ") if self._only_parts else t).split(" ") if t else [""] for t in texts]
        current = set().union(*split)
        new = current.difference(self._known)
        loose = set() if self._only_parts else {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        if loose:  # some of these spaces stand next to other white space, where a text must stay whole
            split = [words if loose.isdisjoint(words) else _CUT.split(" ".join(words)) for words in split]
            current = set().union(*split)
            new = current.difference(self._known)
        heads = self._tokenizer.encode_batch_fast([words.pop(0) for words in split], add_special_tokens=False)
        self._learn(list(new))
        known = self._known
        out = [array("I", h.ids).tobytes() + b"".join(map(known.__getitem__, words)) for h, words in zip(heads, split)]
        for word in [w for w in loose if w in known]:
            del known[word]
        if self._chars > MEMORY_CHARS:
            self._known = {w: known[w] for w in current.difference(loose)}
            self._chars = sum(map(len, self._known))
        return out

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words as they are after a space."""
        groups = [words[k : k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        for at in range(0, len(groups), 1000):
            part = groups[at : at + 1000]
            encoded = self._tokenizer.encode_batch([" " + " ".join(g) for g in part], add_special_tokens=False)
            for group, e in zip(part, encoded):
                cuts = self._first_tokens(group, e)
                ids = array("I", e.ids).tobytes()
                self._known.update(zip(group, (ids[4 * i : 4 * j] for i, j in zip(cuts, cuts[1:]))))
        self._chars += sum(map(len, words))

    def _first_tokens(self, group: list[str], encoded: Encoding) -> list[int]:
        """The number of the first token of every joined word, and of all tokens."""
        places = accumulate((len(w) + 1 for w in group[:-1]), initial=self._lead)
        cuts = [*map(encoded.char_to_token, places)]
        if None in cuts:  # a word starts with a character that no token holds
            starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
            return np.searchsorted(starts, np.cumsum([0, *(len(w) + 1 for w in group)])).tolist()
        return [*cuts, len(encoded)]


_encoders: dict[str, WordEncoder] = {}


def task_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a file, with the words it remembers, for all its tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
