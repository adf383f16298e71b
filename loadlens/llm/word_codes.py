"""Binary codes for frequent words, and the contexts that predict each bit of a code from the words before it."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadlens.llm.words import mix

PAST = 2  # how many words back the contexts reach
SLOTS = 1 << 20
GATES = 16


class Codes:
    """A Huffman code for each of ``words``, and one for all other words together, whose number is ``len(words)``.

    ``seen`` tells how often each of these numbers occurred in each kind of text. Word 0 is the end of a text.
    """

    def __init__(self, words: pa.Array, seen: np.ndarray):
        self.words, n = words, len(seen)
        heap = [(count + 1, i) for i, count in enumerate(seen.sum(1).tolist())]
        heapq.heapify(heap)
        parent, side = [0] * (2 * n - 1), [0] * (2 * n - 1)
        for new in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left] = parent[right] = new
            side[right] = 1
            heapq.heappush(heap, (a + b, new))
        self.up = np.array(parent, np.int32) * 2 + np.array(side, np.int32)
        steps = self._climb()
        self.kinds = np.flatnonzero(seen.any(0)) if seen.any() else np.zeros(1, np.int64)
        # How often each bit was 0 and 1 in each kind of text, and two bits more as they are in all texts.
        overall, *by_kind = (sum(np.bincount(v, x[w], 2 * n - 2) for w, v in steps).reshape(-1, 2) for x in (seen.sum(1) + 1, *seen[:, self.kinds].T))
        self.by_kind = np.concatenate([(x + 2 * overall / overall.sum(1, keepdims=True)).ravel() for x in by_kind])
        common = (seen.sum(1) + 1) / (seen.sum() + n)
        self.usual = np.log((seen[:, self.kinds] + common[:, None]) / (seen[:, self.kinds].sum(0) + 1)).T.astype(np.float32)

    def _climb(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Walk from all words up to the root of the code tree, and lay out their codes.

        Row d of ``paths`` holds, for each word whose code is longer than d bits, the node that bit d belongs to and the bit: 2 * node + bit.
        """
        n = len(self.words) + 1
        steps, self.sizes = [], np.zeros(n, np.int16)
        word = at = np.arange(n)
        while len(word):
            steps.append((word, self.up[at] - 2 * n))
            self.sizes[word] += 1
            at = self.up[at] >> 1
            deeper = at < 2 * n - 2
            word, at = word[deeper], at[deeper]
        self.paths = np.zeros((len(steps), n), np.int32)
        for back, (word, value) in enumerate(steps, 1):
            self.paths[self.sizes[word] - back, word] = value
        return steps

    def __getstate__(self) -> dict:
        """What tasks need; they lay out the codes themselves, as these take more room than the tree."""
        return {"words": self.words, "up": self.up, "kinds": self.kinds, "usual": self.usual}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._climb()

    def find(self, spellings: pa.Array) -> np.ndarray:
        """The number of each word."""
        return pc.index_in(spellings, value_set=self.words).fill_null(len(self.words)).to_numpy().astype(np.int64)

    def contexts(self, numbers: np.ndarray, sizes: np.ndarray, kinds: bool = True) -> list[np.ndarray]:
        """For each word of some texts: the kind of text that the words before it suggest (if ``kinds``), and a hash of the last one and two words."""
        first = np.cumsum(sizes) - sizes
        kind = np.zeros(len(numbers), np.int64)
        if kinds and len(self.kinds) > 1:
            best = np.full(len(numbers), -np.inf)
            for k in range(len(self.kinds)):
                before = np.concatenate(([0], np.cumsum(self.usual[k].take(numbers), dtype=float)[:-1]))
                before -= np.repeat(before[first], sizes)
                kind[before > best] = k
                np.maximum(best, before, out=best)
        found, past, last = [kind], np.zeros(len(numbers), np.uint64), numbers
        for back in range(PAST):
            last = np.concatenate(([0], last[:-1]))
            last[first] = 0
            past = mix(past + last.astype(np.uint64) + np.uint64(back + 1))
            found.append((past & np.uint64(SLOTS - 1)).astype(np.int64) * 2)
        return found

    def bits(self, numbers: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple]:
        """The first bits of the words' codes, then the second ones, and so on.

        With each come its gate, the words that have such a bit, its values, and their places in the table of each context.
        """
        sizes = self.sizes[numbers]
        order = np.argsort(-sizes, kind="stable")
        left = len(numbers) - np.cumsum(np.bincount(sizes, minlength=len(self.paths)))
        numbers, (kind, *past) = numbers[order], [c[order] for c in contexts]
        kind = kind * (2 * len(self.words))
        for depth, n in enumerate([len(numbers), *left[1:].tolist()]):
            if not n:
                break
            value = self.paths[depth].take(numbers[:n]).astype(np.int64)
            yield min(depth, GATES - 1), order[:n], value & 1, [kind[:n] + value, *(p[:n] ^ value for p in past)]


def pieces(sizes: np.ndarray, most: int = 100_000) -> Iterator[tuple[slice, slice]]:
    """Cut texts of so many words into stretches of whole texts: which texts, and which words."""
    ends, first = np.concatenate(([0], np.cumsum(sizes))), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield slice(first, last), slice(int(ends[first]), int(ends[last]))
        first = last
