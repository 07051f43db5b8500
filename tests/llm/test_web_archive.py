"""Web archives: round trips, byte ranges and revisits. All pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

from podium.llm.web_archive import MEMBER, pack_record, read_archives, records_in, unpack_record, write_archives

SCHEMA = "page_id long, url string, html string, path string, length int, sha string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def pages_of(spark, texts):
    rows = [(k, f"http://made.up/{k}", t, "x", 1, "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


TEXTS = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\nWARC/1.1\r\n", "x" * 300_000, MEMBER.decode("latin-1") * 9, "<p>one</p>"]


def test_pages_come_back_whatever_the_byte_ranges(spark):
    files = write_archives(pages_of(spark, TEXTS).repartition(2))
    want = {}
    for k, text in enumerate(TEXTS):
        last = max(i for i, t in enumerate(TEXTS) if (t or "") == (text or ""))
        kind, refers = ("response", None) if last == k else ("revisit", f"urn:page:{last}")
        body = (text or "").encode() if last == k else None
        want[f"urn:page:{k}"] = (kind, f"http://made.up/{k}", refers, digest(text), len((text or "").encode()), body)
    assert files.agg({"n_records": "sum"}).first()[0] == len(TEXTS)
    for size in (1 << 26, 700, 97):
        rows = read_archives(files, split_bytes=size).collect()
        assert len(rows) == len(TEXTS)
        assert {r[0]: (*r[1:6], None if r[6] is None else bytes(r[6])) for r in rows} == want
    assert "payload" not in read_archives(files, payloads=False).columns


def test_archives_are_listed_from_a_folder_and_are_plain_gzip(spark, tmp_path):
    write_archives(pages_of(spark, ["a", "b"]).coalesce(1), folder=str(tmp_path))
    [path] = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == 2
    listed = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    assert {bytes(r.payload) for r in read_archives(listed).collect()} == {b"a", b"b"}


def test_small_payloads_are_no_revisits(spark):
    files = write_archives(pages_of(spark, ["tiny", "tiny", "quite long", "quite long"]), revisit_bytes=5)
    kinds = {r.record_id[-1]: r.record_type for r in read_archives(files).collect()}
    assert kinds == {"0": "response", "1": "response", "2": "revisit", "3": "response"}


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, None, "same"), (None, "a b\n", "same"), (4, "u", "same"), (4, "u", "same"), (2, "u", "same")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = read_archives(files).collect()
    assert sorted(r.record_type for r in found) == ["response"] * 4 + ["revisit"]
    assert {r.target_uri for r in found} == {"about:blank", "a%20b%0A", "u"}


def test_an_empty_table_gives_no_archives(spark):
    files = write_archives(pages_of(spark, []))
    assert files.count() == read_archives(files).count() == 0


def test_damage_and_false_marks_are_passed_over():
    one, two = (pack_record(f"urn:page:{k}", "u", b"body" * 50, None, "2020-01-01T00:00:00Z") for k in (1, 2))
    other = gzip.compress(b"no record")
    content = MEMBER + b"junk" + one + other + one[:40] + two + two[:-9]
    found = [unpack_record(c).record_id for c in records_in(io.BytesIO(content), 0, len(content))]
    assert found == ["urn:page:1", "urn:page:2"]
