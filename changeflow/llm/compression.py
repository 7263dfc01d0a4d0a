"""Rules for the quality of a text: how far it compresses, as a whole and in chunks.

Prose shrinks by a factor that depends little on the language and grows slowly
with the length.  Text that repeats itself shrinks far more, encoded or random
text far less.  A band of factors for each length tells them apart, for the whole
text and for each chunk of it, so that a repetitive part shows in a long text too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from changeflow.llm.batches import keyed_texts, text_slices

CHUNK = 2000
# From this many bytes on, bytes before and after compression have at least and at most this ratio.
BANDS = [(0, 0.0, 3.0), (250, 1.1, 3.0), (500, 1.25, 3.25), (1000, 1.4, 3.5), (2000, 1.5, 3.75),
         (4000, 1.55, 4.0), (8000, 1.6, 4.5), (32_000, 1.6, 5.0)]
BAD_SHARE = 0.25
LEAST_WORDS = 50
REPEATED_PERCENT = 50
WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURED = ("doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
            + ", ratio double, bad_share double, base_failed boolean, kept boolean")


def ratio(data: bytes, packer: zstandard.ZstdCompressor) -> float:
    return len(data) / len(packer.compress(data))


def outside_band(size: int, found: float) -> bool:
    """Whether text of this many bytes never compresses like this if it is prose."""
    _, least, most = max(b for b in BANDS if b[0] <= size)
    return not least <= found <= most


def bad_share(data: bytes, packer: zstandard.ZstdCompressor) -> float:
    """The share of a text that lies in chunks outside their band; the last chunk may be short."""
    chunks = [data[at:at + CHUNK] for at in range(0, len(data), CHUNK)]
    return sum(len(c) for c in chunks if outside_band(len(c), ratio(c, packer))) / max(len(data), 1)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    names: dict[bytes, int] = {}
    ids = np.array([names.setdefault(w, len(names)) for w in words])
    pairs = np.unique(ids[:-1] * len(ids) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(ids) + ids[2:], return_inverse=True, return_counts=True)
    again = np.concatenate([[False] * 2, times[window] > 1, [False] * 2])
    return int((again[:-2] | again[1:-1] | again[2:]).sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def measure(text: str, packer: zstandard.ZstdCompressor) -> tuple:
    """The measures of one whole text, in the order of ``MEASURED`` without the id."""
    data = text.encode()
    words = data.split()
    again = repeated_words(words)
    whole = ratio(data, packer) if data else 0.0
    share = bad_share(data, packer)
    failed = len(words) < LEAST_WORDS or 100 * again > REPEATED_PERCENT * len(words)
    kept = not failed and not outside_band(len(data), whole) and share < BAD_SHARE
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            repeated_lines(text), again, whole, share, failed, kept)


def compression_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What simple counts and compression say about every row's whole text; a null text counts as empty.

    One row per input row: ``doc_id``; ``n_words``, what stands between ASCII white
    space; ``word_chars``, their characters; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words in runs of
    three that occur again; ``ratio``, bytes before and after compression (0 if
    empty); ``bad_share``, the share of the text in chunks that compress too well
    or too badly; ``base_failed``, for fewer than 50 words or more than half of
    them repeated; ``kept``, if neither this nor compression speaks against the
    text.  Other columns are left behind.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for rows in text_slices(batches):
            found = zip(*(measure(t, packer) for t in rows["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, found)],
                                             [c.split()[0] for c in MEASURED.split(", ")])

    return keyed_texts(docs, id_col, text_col).mapInArrow(judge, MEASURED)
