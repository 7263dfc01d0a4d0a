"""Token ids, records and sequences compared with the tokenizer libraries' own output."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import byte_pairs, packing, token_records
from changeflow.llm.tokens import word_tokenizer

PIECES = ["a", "B", "Word", "é", "é", "́", " ", "  ", "\n", "\t", "\x1c", "\x85", "　",
          "'s", "'", "'LL", "1", "²", "漢字", "Σ", "ς", "İ", "\x01", "<|endoftext|>", "👍🏽", "ß", "$", "!?", "\x00"]
odd_text = st.lists(st.sampled_from(PIECES), max_size=14).map("".join)
ROWS = [(1, "Hello, world's  end\n\n"), (2, None), (3, ""), (4, "a b " * 9000), (5, "x" * 20000),
        (5, "x"), (None, "no id"), (7, "same"), (8, "same"), (9, "漢字 é é \t")]


def library_ids(tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    library.encode_special_tokens = True
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(odd_text, min_size=1, max_size=5))
def test_word_tokenizer_equals_the_library(texts):
    tokenizer = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, ids in zip(texts, tokenizer.packed(texts)):
        assert ids.tolist() == tokenizer.ids(text).tolist()


def test_word_tokenizer_forgets_old_words(tokenizers):
    from changeflow.llm.tokens import WordTokenizer

    tokenizer = WordTokenizer(os.path.join(tokenizers, "word_bpe_49k.json"), cache_bytes=1000)
    for text in ["one two three four", "five six seven", "one five nine", "two two eight"] * 2:
        assert tokenizer.packed([text])[0].tolist() == tokenizer.ids(text).tolist()


@pytest.fixture(scope="module")
def byte_ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")


@settings(max_examples=300, deadline=None)
@given(st.lists(odd_text, min_size=1, max_size=5))
def test_byte_pairs_equal_tiktoken(texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder = byte_pairs.byte_pair_coder(path)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=coder.ranks,
                                special_tokens={})
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids.tolist()) == text.encode()


def test_encoded_documents_decode_to_their_texts(documents, byte_ranks):
    found = byte_pairs.encode_and_decode(documents(ROWS), byte_ranks).collect()
    assert sorted((r.doc_id or -1, bytes(r.decoded).decode()) for r in found) == \
        sorted((i or -1, t or "") for i, t in ROWS)
    assert byte_pairs.encode_and_decode(documents([]), byte_ranks).count() == 0


def test_ranks_with_gaps_are_refused(scratch):
    with open(f"{scratch}/gap", "wb") as out:
        out.write(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"b") + b" 2\n")
    with pytest.raises(ValueError):
        byte_pairs.byte_pair_coder(f"{scratch}/gap")


def test_records_hold_all_documents_in_order(spark, documents, tokenizers, scratch):
    path, encode = os.path.join(tokenizers, "word_bpe_49k.json"), library_ids(tokenizers)
    token_records.write_token_records(documents(ROWS), f"{scratch}/out", path, 2)
    found = sorted(token_records.read_token_records(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] or -1, r[1] or "")):
        ids = [*encode(text), 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) for r in found] == expected


def test_index_gives_each_record(spark, documents, tokenizers, scratch):
    token_records.write_token_records(documents(ROWS), f"{scratch}/out",
                                      os.path.join(tokenizers, "word_bpe_49k.json"), 2)
    seen = 0
    for row in spark.read.parquet(f"{scratch}/out/manifest").collect():
        offsets = np.fromfile(f"{scratch}/out/{row.offsets}", "<u8").tolist()
        with open(f"{scratch}/out/{row.file}", "rb") as source:
            for at in reversed(offsets):
                source.seek(at)
                token_records.unframe(source, at)
                seen += 1
    assert seen == len(ROWS)


def test_damaged_records_are_noticed():
    import io

    good = token_records.frame(7, np.arange(9, dtype="<u2"))
    for at in range(len(good)):
        with pytest.raises(ValueError):
            token_records.unframe(io.BytesIO(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:]), 0)


def test_no_records_without_documents(spark, documents, tokenizers, scratch):
    token_records.write_token_records(documents([]), f"{scratch}/none",
                                      os.path.join(tokenizers, "word_bpe_49k.json"), 2)
    assert token_records.read_token_records(spark, f"{scratch}/none").count() == 0


def test_every_token_is_packed_once(documents, tokenizers):
    rows = [r for r in ROWS if r[0] not in (None, 5)] + [(100 + i, "some words " * i) for i in range(400)]
    path, encode = os.path.join(tokenizers, "word_bpe_49k.json"), library_ids(tokenizers)
    pieces = packing.pack_documents(documents(rows), path, 2, window=512).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        own = sorted(by_document[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in own), "<u4").tolist()
        assert ids == [*encode(text), 2] and own[0].doc_tokens == len(ids)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0
    short = [own for own in by_document.values() if own[0].doc_tokens <= 512]
    assert sum(len(own) == 1 for own in short) > 0.6 * len(short)
    assert packing.pack_documents(documents([]), path, 2).count() == 0


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = rng.random((8, 15)), rng.random(8) * 10
        x = packing.least_squares(a, b)
        slope = a.T @ (a @ x - b)
        assert (x >= 0).all() and slope.min() > -1e-6 and np.abs(slope[x > 0]).max(initial=0) < 1e-6
