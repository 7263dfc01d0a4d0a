"""Token ids of whole texts by a ``tokenizers`` file, asking the library once per distinct word.

Running text repeats its words.  Each Python worker finds the words of a slice
of texts with numpy, keeps the ids of words that it has met lately (up to a
size limit), and has the library encode only new ones.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
CACHE_BYTES = 60_000_000
ENTRY_BYTES = 250
WHITE, LETTER, DIGIT, SYMBOL, OTHER, WHOLE = range(6)
LATIN_END = 0x250


class WordTokenizer:
    """A vocabulary that lower-cases text, drops white space and encodes words on their own.

    A word is a run of letters, one digit or a run of symbols.  Where that rule
    may not hold (apostrophes, combining marks, other scripts), everything up to
    the next white space goes to the library in one piece.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        spec = json.loads(self.library.to_str())
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix or {"type": "Lowercase"} not in (spec["normalizer"] or {}).get("normalizers", []):
            raise ValueError("this vocabulary does not lower-case text and mark the ends of words")
        spec["normalizer"] = None
        self.lower_case = Tokenizer.from_str(json.dumps(spec))
        self.lower_case.encode_special_tokens = True
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.library.get_vocab().items() if t.endswith(suffix)]] = True

        self.kind = np.full(0x110000, OTHER, np.uint8)
        self.value = np.random.default_rng(1).integers(1, 1 << 63, 0x110000, np.uint64)
        kinds = {r"\p{L}": LETTER, r"\p{N}": DIGIT, r"[^\s\p{L}\p{N}']": SYMBOL}
        for code in range(LATIN_END):
            char = chr(code)
            self.kind[code] = next((k for p, k in kinds.items() if regex.match(p, char)), OTHER)
            lower = char.lower()
            if len(lower) > 1:
                self.kind[code] = OTHER
            elif ord(lower) < LATIN_END:
                self.value[code] = self.value[ord(lower)]
        self.kind[[c for c in range(0x3001) if regex.match(r"\s", chr(c))]] = WHITE
        self.power = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)
        self.cache_bytes, self.held = cache_bytes, 0
        self.recent: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """The library's ids of one text."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, ID)

    def words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and kind of every word."""
        kind = self.kind[codes]
        if (kind == OTHER).any():
            piece = np.cumsum((kind != WHITE) & (np.append(WHITE, kind[:-1]) == WHITE))
            odd = np.zeros(piece[-1] + 1, bool)
            odd[piece[kind == OTHER]] = True
            kind[odd[piece] & (kind != WHITE)] = WHOLE
        new = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) + 1
        starts, ends = np.append(0, new), np.append(new, len(kind))
        kept = kind[starts] != WHITE
        return starts[kept], ends[kept], kind[starts[kept]]

    def keys(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit polynomial hash of every word, equal for upper and lower case."""
        base = 0x9E3779B97F4A7C15
        while len(self.power) <= len(codes):
            grown = len(self.power)
            step, back = pow(base, grown, 1 << 64), pow(base, -grown, 1 << 64)
            self.power = np.concatenate([self.power, self.power * np.uint64(step)])
            self.inverse = np.concatenate([self.inverse, self.inverse * np.uint64(back)])
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.value[codes] * self.power[:len(codes)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.inverse[starts]

    def encode(self, words: list[str], whole: list[bool]) -> list[bytes]:
        """Ids of new words: single words in one call, split where a word ends."""
        simple = [w for w, own in zip(words, whole) if not own]
        [found] = self.lower_case.encode_batch_fast([" ".join(simple).lower()], add_special_tokens=False)
        ids = np.array(found.ids, ID)
        data, ends = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * ID.itemsize).tolist()
        cut = iter([data[a:b] for a, b in zip([0, *ends], ends)])
        return [self.ids(w).tobytes() if own else next(cut) for w, own in zip(words, whole)]

    def packed(self, texts: list[str]) -> list[np.ndarray]:
        """The library's ids of each whole text, without special tokens."""
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts, ends, kinds = self.words(codes)
        keys, first, which = np.unique(self.keys(codes, starts, ends), return_index=True,
                                       return_inverse=True)
        if self.held > self.cache_bytes:
            self.older, self.recent, self.held = self.recent, {}, 0
        distinct = keys.tolist()
        found = [self.recent.get(k) for k in distinct]
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(distinct[i])
        new = [i for i in missing if found[i] is None]
        if new:
            at = first[new]
            words = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            for i, ids in zip(new, self.encode(words, (kinds[at] == WHOLE).tolist())):
                found[i] = ids
        self.recent.update((distinct[i], found[i]) for i in missing)
        self.held += sum(len(found[i]) + ENTRY_BYTES for i in missing)

        table = np.frombuffer(b"".join(found), ID)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize
        begin = np.cumsum(sizes) - sizes
        total = np.append(0, np.cumsum(sizes[which]))
        ids = table[np.repeat(begin[which] - total[:-1], sizes[which]) + np.arange(total[-1])]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(ids, total[np.searchsorted(starts, text_ends[:-1])])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker."""
    return WordTokenizer(path)
