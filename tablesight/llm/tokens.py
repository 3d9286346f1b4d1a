"""Token ids of whole texts with a byte-level BPE vocabulary of the tokenizers library.

Byte-level BPE merges never cross a word boundary, and prose repeats its words,
so each distinct word is encoded once and texts are put together from the
words' ids. Arrow splits and numbers the words of a batch; numpy gathers ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text at which a space or line break is not simply the start of the next word.
UNUSUAL_SPACE = r"(^|[\s\x0b\x1c-\x1f\x{85}\p{Z}])[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Characters encoded together; bounds the memory of one step.
CHARS_PER_STEP = 8_000_000
# Most words remembered within a task, and how many of the most used ones a worker keeps for its next task.
WORDS_HELD = 300_000
WORDS_KEPT = 100_000


def _byte_letters() -> dict[int, str]:
    """How byte-level BPE vocabularies spell each byte: printable bytes as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts; ``path`` is a tokenizer file with a byte-level BPE model."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.known: dict[str, int] = {}
        self.resting = ""
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int64)
        self.uses = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def trim(self) -> None:
        """Forget all but the most used words, so that a worker holds little memory between tasks."""
        n = len(self.known)
        if n > WORDS_KEPT:
            often = np.zeros(n, bool)
            often[np.argpartition(-self.uses[:n], WORDS_KEPT)[:WORDS_KEPT]] = True
            sizes = np.where(often, self.sizes[:n], 0)
            self.ids = self.ids[: self.used][np.repeat(often, self.sizes[:n])]
            self.resting = " ".join(w for w, stays in zip(self.known, often.tolist()) if stays)
            self.starts, self.sizes, self.uses = (np.cumsum(sizes) - sizes)[often], self.sizes[:n][often], self.uses[:n][often]
            self.used = len(self.ids)
        else:
            self.resting = " ".join(self.known)
        # One text instead of many small objects, so that the memory between them goes back to the system.
        self.known = {}
        pa.default_memory_pool().release_unused()

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, unit: str) -> list[int]:
        """Ids of one word with the space or line break before it."""
        lead, word = ("\n", unit[1:]) if unit.startswith("\n") else (" ", unit)
        if word.isalpha():
            text = word if lead == "\n" else lead + word
            found = self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
            return ([*self._plain("\n")] if lead == "\n" else []) + [t.id for t in found]
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            k = self._code(unit[:-1])
            return [*self.ids[self.starts[k] : self.starts[k] + self.sizes[k]].tolist(), *self._code_ids(word[-1])]
        return self._plain(lead + word)

    @lru_cache(maxsize=64)
    def _code_ids(self, mark: str) -> tuple[int, ...]:
        return tuple(self._plain(mark))

    def _code(self, unit: str) -> int:
        k = self.known.get(unit)
        if k is not None:
            return k
        ids = self._word_ids(unit)
        k = len(self.known)
        if k >= len(self.starts):
            self.starts, self.sizes, self.uses = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes, self.uses))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.known[unit] = k
        self.starts[k], self.sizes[k] = self.used, len(ids)
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return k

    def _wake(self) -> None:
        if self.resting:
            self.known = {w: i for i, w in enumerate(self.resting.split(" "))}
            self.resting = ""

    def _step(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        unusual = pc.match_substring_regex(texts, UNUSUAL_SPACE).to_numpy(zero_copy_only=False)
        marked = pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), "")
        units = pc.split_pattern(pc.if_else(pa.array(unusual), "\n", marked), " ")
        numbered = units.flatten().dictionary_encode()
        if len(self.known) > WORDS_HELD:
            self.trim()
        self._wake()
        words = numbered.dictionary.to_pylist()
        codes = [self._code(w) if k is None else k for w, k in zip(words, map(self.known.get, words))]
        codes = np.array(codes, np.int64)
        codes = codes[numbered.indices.to_numpy()]
        self.uses += np.bincount(codes, minlength=len(self.uses))
        begins, sizes = self.starts[codes], self.sizes[codes]
        bounds = units.offsets.to_numpy().astype(np.int64)
        begins[bounds[:-1]] += 1  # the line break put before each text
        sizes[bounds[:-1]] -= 1
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(begins - before[:-1], sizes)]
        ends = before[bounds]
        out = np.full(len(ids) + len(texts), end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), np.diff(ends))] = ids
        rows = [out[a + i : b + i + 1] for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))]
        for i in np.flatnonzero(unusual):
            rows[i] = np.array([*self._plain(texts[i].as_py()), end_id], np.uint32)
        return rows

    def encode(self, texts: pa.Array, end_id: int):
        """Yield each text's ids followed by ``end_id``, in order; a null text counts as empty."""
        texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
        total = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + CHARS_PER_STEP)))
            yield from self._step(texts.slice(at, to - at), end_id)
            at = to


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)
