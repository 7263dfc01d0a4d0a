"""Web archives read back as written, and dialogues from every participant's view."""

from __future__ import annotations

import glob
import gzip

import pytest

from changeflow.llm import jobs, warc
from changeflow.llm.perspectives import rotate_perspectives

PAGES = [(1, "http://a.example/ x", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example", None),
         (4, "http://b.example", ""), (5, "http://c.example", "é" * 90_000), (5, "http://c.example", "<p>one</p>"),
         (5, "http://c.example", "<p>one</p>"), (None, "http://d.example", "no id\r\n\r\nWARC/1.1")]


@pytest.fixture()
def pages(spark, scratch):
    spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, row string") \
        .write.parquet(f"{scratch}/pages")
    return spark.read.parquet(f"{scratch}/pages")


def test_archives_hold_each_payload_once(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/out")
    records = warc.read_archives(spark, f"{scratch}/out").collect()
    assert len(records) == len(PAGES)
    full = {r.record_id: bytes(r.payload).decode() for r in records if r.record_type == "response"}
    assert sorted(full.values()) == sorted({p[2] or "" for p in PAGES})
    assert len({r.record_id for r in records}) == len(PAGES)
    for r in records:
        payload = full[r.refers_to or r.record_id]
        assert r.payload_digest == "sha1:" + warc.sha1_digest(payload.encode())
        assert r.http_headers["content-length"] == str(len(payload.encode()))
        assert r.record_type == "response" or r.record_id.split(":")[2] <= r.refers_to.split(":")[2] == "5" \
            or payload == ""


def test_revisits_find_their_payload_when_the_table_is_split_anew(spark, pages, scratch, resplit):
    warc.write_archives(pages, f"{scratch}/out")
    records = warc.read_archives(spark, f"{scratch}/out", "record_id", "record_type", "refers_to").collect()
    responses = {r.record_id for r in records if r.record_type == "response"}
    assert len(responses) == len({p[2] or "" for p in PAGES})
    assert {r.refers_to for r in records if r.record_type == "revisit"} <= responses


def test_archives_of_failed_attempts_are_not_read(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/out")
    data = open(glob.glob(f"{scratch}/out/*.warc.gz")[0], "rb").read()
    for name, size in (("whole", len(data)), ("cut", len(data) - 9)):  # made up, as failed tasks would leave them
        with open(f"{scratch}/out/{name}.warc.gz", "wb") as out:
            out.write(data[:size])
    assert warc.read_archives(spark, f"{scratch}/out").count() == len(PAGES)


def test_listed_lengths_and_digests_are_those_of_the_payloads(spark, data_root, monkeypatch):
    def write(pages, folder):  # a made-up record whose headers do not fit its payload
        files, path, _ = warc.new_file(folder, ".warc.gz")
        with files.open_output_stream(path, compression=None) as out:
            out.write(warc.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:page:7:0>",
                                   "WARC-Payload-Digest": "sha1:" + warc.sha1_digest(b"whole payload")},
                                  b"HTTP/1.1 200 OK\r\nContent-Length: 13\r\n\r\nwhole"))

    monkeypatch.setattr(warc, "write_archives", write)
    row = jobs.archive_pages(spark, f"{data_root}/odd").first()
    assert (row.page_id, row.payload_bytes, row.payload_digest) == (7, 5, warc.sha1_digest(b"whole"))


def test_small_payloads_are_always_written(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/out", min_bytes=100)
    assert warc.read_archives(spark, f"{scratch}/out", "record_type").distinct().count() == 1


def test_no_pages_no_records(spark, pages, scratch):
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_are_plain_gzip(pages, scratch):
    warc.write_archives(pages, f"{scratch}/out")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/out/*.warc.gz"))
    assert data.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)


def test_unwanted_records_are_skipped_unread(spark, scratch):
    """A payload that cannot be inflated does no harm when the filter or the columns leave it out."""
    import os

    spoilt = warc.record({"WARC-Type": "response", "WARC-Record-ID": "<a>"},
                         b"HTTP/1.1 200 OK\r\n\r\n" + os.urandom(100_000))
    good = warc.record({"WARC-Type": "revisit", "WARC-Record-ID": "<b>"}, b"HTTP/1.1 200 OK\r\n\r\n")
    with open(f"{scratch}/x.warc.gz", "wb") as out:
        out.write(spoilt[:50_000] + b"\xff" * (len(spoilt) - 50_000) + good)
    records = warc.read_archives(spark, scratch)
    assert [r.record_id for r in records.where("record_type = 'revisit'").collect()] == ["<b>"]
    assert warc.read_archives(spark, scratch, "record_id").count() == 2


def test_each_participant_is_the_assistant_once(spark):
    # Made-up turns of one conversation, one without people, and odd rows.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None),
             (1, 3, None, "?"), (2, 0, "system", "Nobody came."), (None, 0, "eve", "Lost")]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns],
                                  "conv_id bigint, turn bigint, role string, text string, place string, name string")
    found = rotate_perspectives(table).orderBy("conv_id", "perspective", "turn", "place").collect()
    views = {}
    for r in found:
        view = views.setdefault((r.conv_id, r.perspective), [])
        view.append((r.segment, None if r.train_from is None else r.segment[r.train_from:]))
    end = "<|im_end|>\n"
    system = ("<|im_start|>system\nBe kind." + end, None)
    unnamed = ("<|im_start|>user\n?" + end, None)
    assert views == {
        (1, "ann"): [system, ("<|im_start|>assistant\nHi" + end, "Hi" + end),
                     *[("<|im_start|>user name=bob\n" + end, None)] * 2, unnamed],
        (1, "bob"): [system, ("<|im_start|>user name=ann\nHi" + end, None),
                     *[("<|im_start|>assistant\n" + end, end)] * 2, unnamed],
        (None, "eve"): [("<|im_start|>assistant\nLost" + end, "Lost" + end)],
    }
    assert rotate_perspectives(table.limit(0)).count() == 0
