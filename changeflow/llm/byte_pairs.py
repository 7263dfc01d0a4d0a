"""Byte-level BPE encoding and decoding of whole texts from a file of byte ranks.

The ranks become a SentencePiece BPE model: every byte is one character of its
own, every vocabulary entry a piece scored by its negative rank, and text is
left as it is.  SentencePiece then merges the best-ranked pair first, as byte
BPE does.  Decoding maps ids back to the bytes they stand for.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.batches import keyed_texts, lists, text_slices

# The split pattern published with the rank files; \s is Unicode white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 300_000
ENCODED = "doc_id bigint, ids array<int>, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


def as_characters(data: bytes) -> str:
    """Bytes as one character each, none of which SentencePiece treats specially."""
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


BYTE_CHARACTERS = {b: 0x100 + b for b in range(256)}


class BytePairCoder:
    """Encodes and decodes text with one vocabulary of byte ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        by_rank = sorted(ranks, key=ranks.get)
        if [ranks[b] for b in by_rank] != list(range(len(by_rank))):
            raise ValueError("ranks must run from 0 without gaps")
        model = proto.ModelProto()
        for rank, data in enumerate(by_rank):
            model.pieces.add(piece=as_characters(data), score=-rank)
        model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
        spec = model.trainer_spec
        spec.model_type, spec.vocab_size = proto.TrainerSpec.BPE, len(model.pieces)
        spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(by_rank), -1, -1, -1
        rules = model.normalizer_spec
        rules.name, rules.add_dummy_prefix = "identity", False
        rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.ranks, self.data = ranks, by_rank
        self.words = regex.compile(PATTERN)
        self.known: dict[str, list[int]] = {}

    def encode_words(self, words: list[str]) -> None:
        """Remember the ids of new words; a word that is itself an entry has that one id."""
        data = [w.encode() for w in words]
        merged = self.library.encode([as_characters(d) for d in data], num_threads=1)
        self.known.update((w, [self.ranks[d]] if d in self.ranks else ids)
                          for w, d, ids in zip(words, data, merged))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [self.words.findall(t) for t in texts]
        distinct = set(chain.from_iterable(cut))
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        self.encode_words(list(distinct.difference(self.known)))
        ids = [np.fromiter(chain.from_iterable(map(self.known.__getitem__, c)), np.int32) for c in cut]
        for long in [w for w in distinct if len(w) > 1000]:
            del self.known[long]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.data.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pair_coder(path: str) -> BytePairCoder:
    """One coder per rank file and Python worker."""
    return BytePairCoder(read_ranks(path))


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Every text's token ids, and the bytes that decoding those ids gives back.

    One row per input row, repeated ids included, with ``doc_id``, ``ids`` and
    ``decoded``; other columns are left behind.  A null or empty text has no ids
    and decodes to no bytes.  ``ranks_path`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pair_coder(ranks_path)
        for rows in text_slices(batches):
            ids = coder.encode(rows["text"].to_pylist())
            decoded = [coder.decode(i.tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], lists(ids, pa.int32()), pa.array(decoded, pa.binary())],
                ["doc_id", "ids", "decoded"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(encode, ENCODED)
