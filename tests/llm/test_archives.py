import gzip
import hashlib
from pathlib import Path

from marketframe.llm.archives import transactions, write_archives
from marketframe.session import work_path

# Pages made up for the test: text that looks like records, all line ends, copies, short and null ones.
LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
PAGES = [(1, "http://a/", "<a>\n\r\n\r</a>"), (2, None, LONG), (3, "http://b/\r\nX: 1", LONG), (4, "http://c/", None), (5, "http://d/", ""),
         (6, "http://e/", "same"), (7, "http://f/", "same"), (9, "http://g/", "z" * 100), (8, "http://g/", "z" * 100), (10, "http://h/", "y" * 3_000_000),
         (-3, "http://i/", "\x00\x85  end\n")]


def test_archives_give_back_every_page(spark):
    path = work_path(spark, "test-archives")
    write_archives(spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string"), path, captures_per_file=2)
    rows = {r["capture_id"]: r for r in transactions(spark, path).collect()}
    assert len(rows) == len(PAGES)
    for page, url, html in PAGES:
        payload, row = (html or "").encode(), rows[page]
        assert (row["payload_bytes"], row["payload_digest"], row["intact"]) == (len(payload), hashlib.sha256(payload).hexdigest(), True)
        assert row["request"]["payload"] is not None and row["response"]["target_uri"] == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
        if row["record_type"] == "response":
            assert bytes(row["response"]["payload"]) == payload
    assert {p: r["refers_to"] for p, r in rows.items() if r["record_type"] == "revisit"} == {3: "urn:capture:2:response", 9: "urn:capture:8:response"}


def test_plain_and_packed_files_and_missing_records(spark):
    path = Path(work_path(spark, "test-archive-files").removeprefix("file:"))
    path.mkdir(parents=True)
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:%d>\r\nContent-Type: application/http\r\nContent-Length: 7\r\n\r\n"
              b"H\r\n\r\nab\r\n\r\n")
    (path / "plain.warc").write_bytes(record % 1)
    (path / "packed.warc.gz").write_bytes(gzip.compress(record % 2) + gzip.compress(record % 3))
    rows = transactions(spark, str(path)).collect()
    assert sorted((r["response"]["record_id"], bytes(r["response"]["payload"]), r["request"]) for r in rows) == [
        (f"urn:{i}", b"ab", None) for i in (1, 2, 3)]


def test_empty_table(spark):
    path = work_path(spark, "test-no-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert transactions(spark, path).collect() == []
