"""URL rules against a plain reading of them, and WARC round trips."""

import hashlib

import pytest

from tablewright.llm.url_rules import RULES, judge_urls
from tablewright.llm.warc import Stream, read_archives, write_archives

URLS = [None, "", "no scheme", "http://Example.ORG/es/x?y", "https://a.b.example.org/en/17#z", "http://example.org/en/2",
        "http://org", "http://org/", "ftp://x.com/fr/", "http://x.com/fr", "http://com/de/1", "http://notexample.org/es/",
        "http://u:p@x.com:80/fr/", "a\nb://é.com/de/?q://other.org/", "http://x.net/", "http://x.org./a", "http:///es/"]


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, tail = rest, ""
    for i, c in enumerate(rest):
        if c in "/?#":
            host, tail = rest[:i], rest[i:]
            break
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = tail.split("?")[0].split("#")[0]
    fits = [(len(rule), rule, verdict) for verdict, rule in rules
            if (host == rule[:rule.index("/")] or host.endswith("." + rule[:rule.index("/")]))
            and path.startswith(rule[rule.index("/"):])]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_fitting_rule_decides(spark):
    rows = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(rows, RULES).collect()}
    assert got == {i: plain_verdict(url, RULES) for i, url in enumerate(URLS)}


def test_no_rules_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(rows, [], "block").collect()] == [(1, "a.org", "/", None, "block")]
    assert judge_urls(rows.limit(0), RULES).count() == 0


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_archives_give_back_every_payload(spark, scratch, chunk):
    # Made-up pages, some with the byte runs that end a WARC record.
    pages = [None, "", "short", "short", "é漢🙂" * 60, "é漢🙂" * 60, "a\r\n\r\nb\r\n" * 30, "\r\n" * 100, "WARC/1.1\r\n\r\n" * 20, "x" * 99, "x" * 99]
    rows = [(i, f"http://x/{i}\r\nWARC-Type: fake" if i % 2 else None, html) for i, html in enumerate(pages)]
    path = f"{scratch}/warc"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, chunk_bytes=chunk)
    got = read_archives(spark, path).collect()
    for i, html in enumerate(pages):
        own = sorted((r for r in got if r["record_id"] == f"<urn:page:{i}>"), key=lambda r: r["chunk"])
        raw = (html or "").encode()
        first = pages.index(html) if len(raw) >= 100 else i
        assert own[-1]["complete"] and own[-1]["payload_bytes"] == len(raw)
        assert own[-1]["sha256"] == hashlib.sha256(raw).hexdigest()
        if first == i:
            assert b"".join(r["content"] for r in own) == raw and own[0]["record_type"] == "response"
            assert all(len(r["content"]) <= chunk for r in own)
        else:
            assert (own[0]["record_type"], own[0]["refers_to"]) == ("revisit", f"<urn:page:{first}>")


def test_pages_that_end_in_line_breaks_come_back_from_files_of_their_own(spark, scratch):
    ends = ["\r\n", "\r\n\r\n", "\r", "\n", "\r\n\r", "\r\n" * 5]
    for i, end in enumerate(ends):
        page = spark.createDataFrame([(i, "http://x/", "<p>" + end)], "page_id long, url string, html string").coalesce(1)
        write_archives(page, f"{scratch}/warc{i}")
        row, = read_archives(spark, f"{scratch}/warc{i}").collect()
        assert bytes(row["content"]).decode() == "<p>" + end and row["complete"]


def test_no_pages_make_an_empty_archive(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert read_archives(spark, f"{scratch}/warc").count() == 0


def test_pages_with_one_id_have_a_record_each(spark, scratch):
    rows = [(1, None, "a" * 200), (1, None, "a" * 200), (1, None, "b"), (2, None, "a" * 200)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = [(r["record_id"], r["record_type"], r["payload_bytes"]) for r in read_archives(spark, f"{scratch}/warc").collect()]
    assert sorted(got) == [("<urn:page:1>", "response", 1), ("<urn:page:1>", "response", 200),
                           ("<urn:page:1>", "response", 200), ("<urn:page:2>", "revisit", 200)]


def test_a_cut_archive_is_an_error():
    stream = Stream([b"ab", b"c"])
    with pytest.raises(ValueError):
        b"".join(stream.body(4))
    with pytest.raises(ValueError):
        Stream([b"\r\nWARC/1.1\r\nWARC-Type: resp"]).head()
