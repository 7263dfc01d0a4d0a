"""Compression rules and periodic runs compared with plain Python over every position."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from changeflow.llm import compression, jobs, periodic_runs


def plain_counts(text):
    """The simple counts, word by word and line by line."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = sum(line in lines[:k] for k, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again))


def test_counts_equal_a_walk_over_all_words(documents):
    rng = random.Random(3)
    texts = ["", " \n\t", "one", "a b c", "a a a a", "a b c a b c", "é b\x1cc\x85d e #5% <x>\n\n \nb\r\nb\r\n"]
    texts += ["".join(rng.choice(["ab", "c", "dé", "#", "\n", " ", "  ", "\x0b", "x y z"]) + rng.choice([" ", ""])
                      for _ in range(rng.randint(0, 90))) for _ in range(150)]
    rows = [*enumerate(texts), (900, None), (3, texts[3])]
    found = sorted((r.doc_id, *(r[c] for c in compression.COUNTS))
                   for r in compression.compression_rules(documents(rows)).collect())
    assert found == sorted((i, *plain_counts(t or "")) for i, t in rows)


@pytest.fixture()
def prose():
    """Made-up prose: common short words between rarer long ones."""
    rng = random.Random(8)
    syllables = "ba co di fe gu ha le mi no pra ste tro un vel".split()
    rare = ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(4000)]
    return lambda n: " ".join(rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else rng.choice(rare)
                              for _ in range(n))


def test_prose_stays_and_repetition_and_noise_go(documents, prose):
    rng = random.Random(9)
    noise = lambda n: " ".join("".join(chr(rng.randrange(33, 0x7FF)) for _ in range(9)) for _ in range(n))
    line = prose(12)
    good = [prose(n) for n in (60, 150, 500, 3000, 40_000)]
    bad = [f"{line}\n" * 40,  # the same line again and again
           " ".join(f"{line} number{k}x" for k in range(60)),  # with a counter
           noise(300), prose(300) + "\n" + noise(400),  # no language
           prose(1000) + " " + " ".join(f"row {k % 10} total" for k in range(900)),  # half of it a table
           prose(49), "", None]
    rows = [*enumerate(good), *enumerate(bad, 100)]
    found = {r.doc_id: r for r in compression.compression_rules(documents(rows)).collect()}
    assert [i for i, r in sorted(found.items()) if r.kept] == list(range(len(good)))
    assert [i for i, r in found.items() if r.base_failed and i >= 100] and not found[102].base_failed


def plain_runs(words, times, least):
    """For every period, the stretches in which each word equals the one a period later."""
    found = {}
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at - start + period >= max(least, times * period) and at > start:
                    found.setdefault((start, at - start + period), period)
                start = at + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeated_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 7))
        words += (part * rng.randint(1, 7))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("times, least", [(4, 6), (2, 2), (3, 1)])
def test_runs_equal_a_search_of_every_period(times, least):
    rng = random.Random(times)
    for _ in range(800):
        words = repeated_words(rng)
        found = periodic_runs.runs_of(words, times, least)
        assert sorted(found) == plain_runs(words, times, least) and found == sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_documents_and_what_is_left(documents, prose):
    rng = random.Random(6)
    texts = [" ".join(repeated_words(rng)) for _ in range(60)]
    texts += ["", "\n ", "x", "go " * 50_000, (prose(3000) + "\n") * 5, prose(20_000), " a\tb  " * 9]
    rows = [*enumerate(texts), (900, None), (3, texts[3])]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(rows)).collect()}
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = [tuple(r) for r in found[i].runs]
        if len(words) < 1000:
            assert sorted(runs) == plain_runs(words, 4, 6)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    assert [tuple(r) for r in found[63].runs] == [(0, 50_000, 1)] and found[63].collapsed == "go"
    assert [tuple(r) for r in found[64].runs] == [(0, 15_000, 3000)]
    assert periodic_runs.collapse_runs(documents([])).count() == 0


def test_the_longest_run_and_its_digests(documents):
    """Two runs of equal length: the first counts."""
    text = "a b a b a b a b . " + "c c c c c c c c"
    found = {r.doc_id: r for r in jobs.longest_runs(documents([(1, text), (2, "plain")])).collect()}
    assert found[1][1:6] == (2, 0, 8, 2, 4000) and found[2][1:6] == (0, None, None, None, None)
    import hashlib
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1][6:] == (digest("0,8,2\n9,8,1\n"), digest("a b . c"))
    assert found[2][6:] == (digest(""), digest("plain"))


def test_automaton_paths_know_where_substrings_ended_last():
    """Before each word, the colours on its path are the ends of the latest earlier occurrences."""
    rng = np.random.default_rng(5)
    words = rng.integers(0, 3, 60).tolist()
    link, longest, prefixes = periodic_runs.suffix_automaton(words)
    tree = periodic_runs.PathTree(link)
    for end, state in enumerate(prefixes):
        for low, before in tree.recolour(state, end):
            part = words[end + 1 - longest[low]:end + 1]
            ends = [k for k in range(end) if k + 1 >= len(part) and words[k + 1 - len(part):k + 1] == part]
            assert not part or before == max(ends, default=-1)
