"""Exact tokenizer ids for many texts, reusing the ids of repeated words.

Neither tokenizer used here lets a token reach from a visible character into
the space after it, so a text can be cut before every space that follows a
visible character and the parts encoded one by one. Most parts recur, and a
bounded memory of encoded parts replaces most calls into the tokenizer.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnflow.llm.arrays import gather, starts_of

# Every character that Unicode or Python counts as white space.
WHITE = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
CUT = re.compile(r"(?<=\S)(?= )")
# A word of Latin letters and any ASCII punctuation after it: always two separate token runs.
WORD_AND_MARKS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
MAX_BYTES = 128 << 20
ENCODED_AT_ONCE = 2 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class IdRuns:
    """Runs of ids kept back to back; run i lies at ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self) -> None:
        self.pool = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.runs = self.used = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool) + len(ids), np.uint32)])
        if self.runs + len(lengths) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(len(self.starts) + len(lengths), np.int64)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.starts[self.runs:self.runs + len(lengths) + 1] = self.used + starts_of(lengths)
        self.used += len(ids)
        self.runs += len(lengths)

    def lengths(self, runs: np.ndarray) -> np.ndarray:
        return self.starts[runs + 1] - self.starts[runs]

    def run(self, run: int) -> list[int]:
        return self.pool[self.starts[run]:self.starts[run + 1]].tolist()

    def ids(self, runs: np.ndarray) -> np.ndarray:
        """The ids of the given runs, back to back."""
        return gather(self.pool, self.starts[runs], self.lengths(runs))


class TextEncoder:
    """Encodes texts to the ids that the tokenizers library gives.

    ``max_bytes`` bounds the memory of encoded parts, as estimated from their
    lengths; a full memory is dropped and filled anew, which changes the speed and
    not the ids. Beyond it, memory only holds the parts of one call.
    """

    def __init__(self, path: str, max_bytes: int = MAX_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_bytes = max_bytes
        self.characters = byte_characters()
        self.lower = self.tokenizer.normalizer is not None
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.marks: dict[str, list[int]] = {}
        self.kept = IdRuns()
        self.held = 0

    def _word_ids(self, word: str) -> list[int]:
        """Ids of one word or one run of marks, by the tokenizer's merge rules alone."""
        if self.lower:
            word = word.lstrip(" ").lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        elif word[0] == " ":
            word = self.characters[32] + word[1:]
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _learn(self, parts: list[str]) -> None:
        """Keep the ids of unseen parts; plain Latin words skip the tokenizer's text analysis."""
        order, rest, ids, lengths = [], [], [], []
        known, marks, match, words = self.slot, self.marks, WORD_AND_MARKS.fullmatch, self._word_ids
        for part in parts:
            found = match(part)
            if not found:
                rest.append(part)
                continue
            word, tail = found.groups()
            at = known.get(word) if tail else None
            own = words(word) if at is None else self.kept.run(at)
            if tail:
                if tail not in marks:
                    marks[tail] = words(tail)
                own = own + marks[tail]
            order.append(part)
            ids.extend(own)
            lengths.append(len(own))
        for at in range(0, len(rest), 10_000):
            for coded in self.tokenizer.encode_batch(rest[at:at + 10_000], add_special_tokens=False):
                own = coded.ids
                ids.extend(own)
                lengths.append(len(own))
        first = self.kept.runs
        self.kept.add(np.array(ids, dtype=np.uint32), np.array(lengths, dtype=np.int64))
        known.update(zip(chain(order, rest), range(first, self.kept.runs)))

    def slots(self, parts: list[str]) -> np.ndarray:
        """The runs in ``kept`` that hold each part's ids, good until the next call."""
        unique = dict.fromkeys(parts)
        new = [p for p in unique if p not in self.slot]
        # A part takes some 150 bytes, and up to 12 for each character and its ids.
        size = 150 * len(new) + 12 * sum(map(len, new))
        if self.held + size > self.max_bytes and self.slot:
            self._forget()
            new = list(unique)
            size = 150 * len(new) + 12 * sum(map(len, new))
        self.held += size
        if new:
            self._learn(new)
        known = self.slot
        return np.fromiter(map(known.__getitem__, parts), dtype=np.int64, count=len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and each text's start in them (one more than texts)."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        split = pc.split_pattern(texts, " ")
        ends = split.offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        words = split.flatten().dictionary_encode()
        first = ends[:-1]
        opening = pc.list_element(split, 0).to_pylist()
        loose = np.flatnonzero(pc.match_substring_regex(texts, f"[{WHITE}] ").to_numpy(zero_copy_only=False))
        runs = [CUT.split(texts[int(i)].as_py()) for i in loose]
        inner = [" " + w for w in words.dictionary.to_pylist()]
        all_slots = self.slots(inner + opening + [p for run in runs for p in run])
        slots = all_slots[words.indices.to_numpy()]
        slots[first] = all_slots[len(inner):len(inner) + len(opening)]
        sizes = self.kept.lengths(slots)
        totals = starts_of(sizes)[ends]
        ids = self.kept.ids(slots)
        if not len(loose):
            return ids, totals
        pieces, counts, at, done = [], np.diff(totals), len(inner) + len(opening), 0
        for i, run in zip(loose, runs):
            own = self.kept.ids(all_slots[at:at + len(run)])
            at += len(run)
            pieces += [ids[totals[done]:totals[i]], own]
            counts[i], done = len(own), i + 1
        pieces.append(ids[totals[done]:])
        return np.concatenate(pieces), starts_of(counts)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder_for(path: str) -> TextEncoder:
    """One encoder per Python worker and file, so later tasks find its words known."""
    if path not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
