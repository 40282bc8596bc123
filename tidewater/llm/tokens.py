"""Token ids of whole texts, quickly: each distinct stretch of text is tokenised once.

Byte-pair encoders split a text at white space before they look for pairs. A stretch that
ends where a space or line break follows a non-space therefore has the same ids wherever
it stands, and a worker can keep them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection
from functools import lru_cache
from itertools import chain, repeat
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# A stretch: spaces and line breaks, then everything up to the next of them.
STRETCH = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
# Letters or digits, then a rest that starts with neither: encoders cut between the two.
WORD_AND_REST = re.compile(r"([ \n]*[^\W_]+)([^\w\s].*)", re.DOTALL)
MOST_KEPT = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file; the folder defaults to TOKENIZER_DIR.

    Jobs read it once and send its text to the workers, which need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Vocabulary:
    """A loaded tokenizer and what its definition says about cutting texts."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        normalizer = settings["normalizer"] or {}
        steps = {x["type"] for x in normalizer.get("normalizers", [normalizer] if normalizer else [])}
        self.composes, self.drops_space = "NFC" in steps, steps >= {"Replace", "Lowercase"}
        # Bytes of text that each id stands for: byte-level vocabularies have one letter a byte.
        names, suffix = settings["model"]["vocab"], settings["model"].get("end_of_word_suffix") or ""
        self.widths = np.zeros(max(names.values()) + 1, np.int64)
        self.widths[list(names.values())] = [len(name.removesuffix(suffix)) for name in names]


# A worker loads its tokenizer once, not in every task; it has a fixed size.
load_vocabulary = lru_cache(maxsize=1)(Vocabulary)


class TextEncoder:
    """Encode texts to ids; the same ids as ``Tokenizer.encode`` without special tokens.

    A task makes its own encoder, so what it remembers is freed with the task.
    """

    def __init__(self, definition: str) -> None:
        loaded = load_vocabulary(definition)
        self.tokenizer, self.widths = loaded.tokenizer, loaded.widths
        self.composes, self.drops_space = loaded.composes, loaded.drops_space
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)

    def learn(self, stretches: set[str]) -> None:
        """Tokenise new stretches; a word that is known from elsewhere is not encoded again."""
        # A capital I with a dot ends in a mark once it is small, which what follows it may join.
        halves = {s: m.groups() for s in stretches if (m := WORD_AND_REST.fullmatch(s)) and not (self.drops_space and "\u0130" in s) and not (self.composes and not is_normalized("NFC", s))}
        new = {x for pair in halves.values() for x in pair}.union(stretches - halves.keys()).difference(self.known)
        # Plain words, each one unit to the encoder, go through it in a single text.
        words = [s for s in new if s.isalpha()] if self.drops_space else [s for s in new if s[0] == " " and s[1:].isalpha()]
        whole = np.array(self.tokenizer.encode_batch_fast([(" " if self.drops_space else "").join(words)], add_special_tokens=False)[0].ids, np.int64)
        reach = np.cumsum(self.widths[whole])
        marks = np.cumsum(np.fromiter((len(word.encode()) for word in words), np.int64, len(words)))
        ends = np.searchsorted(reach, marks, side="right")
        # Every word must end where an id ends; otherwise all go through the encoder one by one.
        if words and np.array_equal(np.append(0, reach)[ends], marks) and ends[-1] == len(whole):
            self.add(words, whole, np.diff(ends, prepend=0))
            new.difference_update(words)
        rest = list(new)
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self.add(rest, np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)))
        tokens, sizes = self.gather(np.fromiter(map(self.known.__getitem__, chain.from_iterable(halves.values())), np.int64, 2 * len(halves)))
        self.add(halves, tokens, sizes.reshape(-1, 2).sum(axis=1))

    def add(self, names: Collection[str], tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids of new stretches, which lie end to end in ``tokens``."""
        first = len(self.known)
        if first + len(names) > len(self.starts):
            self.starts, self.sizes = (np.concatenate((x, np.zeros(len(x) + len(names), np.int32))) for x in (self.starts, self.sizes))
        if self.used + len(tokens) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros(len(self.flat) + len(tokens), np.uint32)))
        self.flat[self.used : self.used + len(tokens)] = tokens
        self.starts[first : first + len(names)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[first : first + len(names)] = sizes
        self.used += len(tokens)
        self.known.update(zip(names, range(first, first + len(names)), strict=True))

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known stretches, end to end, and how many each has."""
        starts, sizes = self.starts[places], self.sizes[places].astype(np.int64)
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def cut(self, text: str) -> list[str]:
        """Stretches of a text that can be tokenised apart."""
        if self.composes and not is_normalized("NFC", text):
            return [text]  # a letter may still join a mark behind it
        if self.drops_space:
            # Two capitals have lower-case forms that depend on more than themselves.
            return (text if "\u03a3" in text or "\u0130" in text else text.lower()).replace("\n", " ").split(" ")
        # Other white space can join a run across stretches.
        return [text] if OTHER_SPACE.search(text) else STRETCH.findall(text)

    def encode(self, texts: list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has. A null text counts as empty."""
        own = [self.cut(text) if text else [] for text in texts]
        counts = np.fromiter(map(len, own), np.int64, len(own))
        parts = list(chain.from_iterable(own))
        if len(self.known) > MOST_KEPT:
            self.forget()
        places = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            fresh = [parts[i] for i in unknown.tolist()]
            self.learn(set(fresh))
            places[unknown] = np.fromiter(map(self.known.__getitem__, fresh), np.int64, len(fresh))
        ids, sizes = self.gather(places)
        reach = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        lengths = np.diff(reach)
        if end_id is not None:
            ids = np.insert(ids, reach[1:], end_id)
            lengths = lengths + 1
        return ids, lengths
