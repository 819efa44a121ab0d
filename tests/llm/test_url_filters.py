import pytest

from marketframe.llm.queries import page_verdicts
from marketframe.llm.url_filters import bloom_filter, judge_urls
from tests.conftest import data_root

ENTRIES = "host string, path string, verdict string"


def verdict(url, entries):
    """Host, path, rule and verdict by trying every entry."""
    _, found, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)]) if found else 0
    host, path = rest[:cut] if found else "", rest[cut:].split("?")[0].split("#")[0] if found else ""
    host = "".join(c.lower() if c < "\x7f" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in entries if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_trying_every_entry(spark):
    entries = [("b.com", "/", "block"), ("com", "/x/", "allow"), ("com", "", "block"), ("a.b.com", "/", "allow"), ("b.com", "/x/y", "allow"),
               ("org", "/", "block"), ("org", "/", "allow"), ("é.net", "/É", "block"), (None, "/", "block")]
    urls = [None, "", "b.com/", "http://", "http://B.com", "http://b.com/", "http://ab.com/x/y", "https://A.b.COM:80/x", "x://a.b.com/x/yz?://b.com/",
            "http://c.org#/", "http://.org/", "http://a.b.com//", "ftp://É.net/É", "ftp://é.net/É\n", "http://a.b.com/", "http://a.b.com/", "http://" + "a." * 20_000 + "com/x/" + "y" * 50_000]
    pages = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)], "id int, address string, host string, _p int")
    kept = [e for e in entries if e[0] and e != ("org", "/", "allow")]
    rows = judge_urls(pages.drop("_p"), spark.createDataFrame(entries, ENTRIES), "address").collect()
    assert {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == {i: verdict(u, kept) for i, u in enumerate(urls)}
    assert len(rows) == len(urls)


def test_no_entries_and_no_pages(spark):
    none, page = spark.createDataFrame([], ENTRIES), spark.createDataFrame([("http://a/b",)], "url string")
    assert [tuple(r) for r in judge_urls(page, none, default="block").collect()] == [("http://a/b", "a", "/b", None, "block")]
    assert judge_urls(page.limit(0), spark.createDataFrame([("a", "/", "block")], ENTRIES)).collect() == []


def test_filter_keeps_entries_and_drops_most_others(spark):
    entries = spark.range(4000).selectExpr("concat('h', id) host", "'/' path")
    words = bloom_filter(entries, 1001).first()["words"]
    assert len(words) == 1001 and 0.1 < sum(bin(w & (1 << 64) - 1).count("1") for w in words) / 64_064 < 0.3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pages_table(spark, scale):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    urls = spark.read.parquet(f"{data_root(scale)}/pages.parquet").select("page_id", "url").collect()
    assert sorted(map(tuple, page_verdicts(spark, data_root(scale)).collect()), key=repr) == sorted(((i, *verdict(u, rules)) for i, u in urls), key=repr)
