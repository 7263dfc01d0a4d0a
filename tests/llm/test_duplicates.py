"""Duplicate detection compared with plain Python over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm import block_names, near_duplicates, vectors
from changeflow.llm.batches import Forest
from changeflow.llm.components import connected


def groups(size, links):
    forest = Forest(size)
    for a, b in links:
        forest.join(a, b)
    return [forest.root(i) for i in range(size)]


def test_components_of_chains_stars_and_loops(spark, scratch):
    links = ([(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(200, 200)]
             + [(300, 301), (301, 302), (302, 300)])
    found = connected(spark.createDataFrame(links, "a bigint, b bigint"), scratch).collect()
    expected = groups(400, links)
    by_name = defaultdict(set)
    for r in found:
        by_name[r.component].add(r.node)
    by_root = defaultdict(set)
    for node in {n for link in links for n in link}:
        by_root[expected[node]].add(node)
    assert sorted(map(sorted, by_name.values())) == sorted(map(sorted, by_root.values()))


def test_components_without_links(spark, scratch):
    assert connected(spark.createDataFrame([], "a bigint, b bigint"), scratch).count() == 0


def exact_rows():
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b"), (5, "ab"), (6, "a b"), (7, "a  b"), (7, "a  b"),
            (8, "x" * 5000), (9, "x" * 5001), (10, "x" * 2500 + " " + "x" * 2500), (None, "ab")]
    rows += [(20 + i, "the same long text " * 9 + " " * (i % 3)) for i in range(60)]
    parts = ["abcd", "efgh", "ijkl"]
    return rows + [(100 + i, " ".join(rng.choices(parts, k=rng.randint(1, 5)))) for i in range(120)]


def test_exact_duplicates_equal_a_plain_grouping(stored_documents, scratch):
    rows = exact_rows()
    found = block_names.exact_duplicates(stored_documents(rows), f"{scratch}/work", block_chars=4).collect()
    by_text = defaultdict(list)
    for doc_id, text in rows:
        by_text[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for text, group in by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, digest, min(group)[2], len(group)) for _, _, i in group]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted([(r.doc_id, r.sha256, r.keep_id, r.group_size) for r in found], key=key) == \
        sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(by_text)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_no_documents_no_duplicates(documents, scratch):
    assert block_names.exact_duplicates(documents([]), f"{scratch}/a").count() == 0
    assert near_duplicates.near_duplicates(documents([]), f"{scratch}/b").count() == 0


def near_rows():
    """Copies with a few words changed, at all distances around the threshold."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE  two"), (6, "one two three"), (7, "É x"),
            (8, "é x"), (9, "one two"), (None, "one two")]
    line = [word() for _ in range(40)]
    for start in range(12):
        base = [word() for _ in range(rng.choice([30, 120, 300]))] + line * (start % 2)
        for copy in range(18):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = word()
            rows.append((1000 + start * 100 + copy, " ".join(words)))
    return rows + rows[-3:]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(stored_documents, scratch):
    rows = near_rows()
    found = near_duplicates.near_duplicates(stored_documents(rows), f"{scratch}/work", percent=85).collect()
    sets = [shingles(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    root, lowest = groups(len(rows), links), {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[root[i]] = min(doc_id, lowest.get(root[i], doc_id))
    expected = [(i or -1, len(s), lowest[root[k]]) for k, ((i, _), s) in enumerate(zip(rows, sets))]
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in found) == sorted(expected)
    assert sum(r.kept for r in found) == len(set(root))


def test_near_duplicates_of_a_table_that_is_split_anew(stored_documents, scratch, resplit):
    """Ten pairs of similar texts, which only their own full texts can confirm."""
    rows = [(2 * topic + copy, " ".join([*(f"t{topic}w{i}" for i in range(100)), f"copy{copy}"]))
            for topic in range(10) for copy in range(2)]
    found = near_duplicates.near_duplicates(stored_documents(rows), f"{scratch}/work").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i - i % 2) for i in range(20)]


def test_clusters_larger_than_a_tile_stay_whole(stored_documents, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], f"changed{i}", *base[i + 1:]])) for i in range(90)]
    found = near_duplicates.near_duplicates(stored_documents(rows), f"{scratch}/work", percent=85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_near_copies_meet_in_a_bucket_of_unlike_texts(stored_documents, scratch, monkeypatch):
    """All texts have a passage in common and share one bucket, but only two of each topic are similar."""
    sketch_texts = near_duplicates.sketch_texts
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    monkeypatch.setattr(near_duplicates, "sketch_texts", lambda docs: sketch_texts(docs).withColumn(
        "bands", F.array(F.lit(1).cast("bigint"))))
    passage = [f"common{i}" for i in range(60)]
    rows = [(2 * topic + copy, " ".join([*passage, *(f"t{topic}w{i}" for i in range(100)), f"copy{copy}"]))
            for topic in range(30) for copy in range(2)]
    found = near_duplicates.near_duplicates(stored_documents(rows), f"{scratch}/work", percent=85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i - i % 2) for i in range(60)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    for size in (1, 3, 50, 2000):
        shared = rng.integers(0, 1 << 63, 4 * size, np.uint64)
        own = rng.integers(0, 1 << 63, (2, size), np.uint64)
        a, b = near_duplicates.sketches([np.concatenate([shared, o]) for o in own])
        assert (a != near_duplicates.EMPTY).all()
        assert abs((a == b).mean() - 4 / 6) < 0.2


def test_labels_need_not_fit_in_a_broadcast(spark, scratch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxBroadcastTableSize": "1b"}
    before = {name: spark.conf.get(name) for name in settings}
    table = spark.createDataFrame([(i, [1.0, float(i // 2)], i // 2) for i in range(20)],
                                  "vec_id bigint, embedding array<float>, label int")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = vectors.near_duplicate_vectors(table, f"{scratch}/work").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.vec_id, r.component_id) for r in found) == [(i, i - i % 2) for i in range(20)]


def test_near_vectors_equal_all_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 40))
    data = [(i, (centres[i % 9] + rng.normal(scale=0.28, size=40)).tolist(), i % 2) for i in range(180)]
    data += [(500 + i, data[3][1], 1) for i in range(30)]
    data += [(600, None, 1), (601, [0.0] * 40, 1), (602, [float("nan")] * 40, 1), (603, [None] + [1.0] * 39, 1),
             (604, data[3][1], None), (605, [], 1), (606, data[3][1][:20], 1), (607, [float("inf")] * 40, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in data],
                                  "vec_id bigint, embedding array<float>, label int, row string, links string")
    found = vectors.near_duplicate_vectors(table, f"{scratch}/work").collect()
    usable = [v is not None and len(v) == 40 and None not in v and np.isfinite(v).all() and any(v)
              and label is not None for _, v, label in data]
    full = np.array([np.float32(v).astype(float) if u else np.zeros(40) for (_, v, _), u in zip(data, usable)])
    length = np.sqrt((full ** 2).sum(1))
    cosine = full @ full.T / np.maximum(np.outer(length, length), 1e-9)
    links = [(i, j) for i in range(len(data)) for j in range(i)
             if usable[i] and usable[j] and data[i][2] == data[j][2] and cosine[i, j] >= 0.93]
    assert len(links) > 500
    count, root = np.bincount(np.ravel(links), minlength=len(data)), groups(len(data), links)
    expected = [(data[i][0], count[i], data[root[i]][0]) for i in range(len(data))]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted(expected)
    assert vectors.near_duplicate_vectors(table.limit(0), f"{scratch}/none").count() == 0


def test_texts_of_one_cluster_are_copied_once(stored_documents, scratch, monkeypatch):
    """All are similar to any representative, so each is compared with that one only, in however many tiles."""
    monkeypatch.setattr(near_duplicates, "TILE", 10)
    compared, verified = [], near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda texts, percent: (
        compared.append(texts.count()), verified(texts, percent))[1])
    base = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join([*base[:i], f"changed{i}", *base[i + 1:]])) for i in range(200)]
    found = near_duplicates.near_duplicates(stored_documents(rows), f"{scratch}/work").collect()
    assert {r.component_id for r in found} == {0}
    assert compared == [199 + 20, 0, 0]
