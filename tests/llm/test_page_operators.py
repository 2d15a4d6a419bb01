"""Archives, page text and token counts on small made-up rows."""

import base64
import gzip
import hashlib
import os
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import archives, tokens, webtext

PAGE = "page_id long, url string, html string, host string, path string, digest string"


def pages(spark, rows):
    """Rows of ``(page_id, url, html)`` with more columns whose names operators use too."""
    return spark.createDataFrame([(*r, "h", "p", "d") for r in rows], PAGE)


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


ROWS = [
    (5, "http://a.example/x y", "<p>same é</p>"), (3, None, "<p>same é</p>"), (9, "http://b.example/", "<p>same é</p>"),
    (4, "", None), (7, "u", ""), (1, "http://c.example/", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 50), (2, "\r\nX: y", "\x1f\x8b\x08 no archive" * 9),
]


def test_archives_round_trip(spark, scratch):
    path = os.path.join(scratch, "warc")
    archives.write_archives(pages(spark, ROWS), path)
    rows = archives.read_archives(spark, path).collect()
    assert all(r.problem is None for r in rows) and len(rows) == len(ROWS)
    text = {i: html or "" for i, _, html in ROWS}
    first = {t: min(i for i in text if text[i] == t) for t in text.values()}
    for r in rows:
        own, of = text[r.page_id], first[text[r.page_id]]
        assert (r.payload_bytes, r.payload_digest) == (len(own.encode()), sha1(own))
        assert (r.record_type, r.refers_to) == (("response", None) if of == r.page_id else ("revisit", of))
        assert bytes(r.payload) == (own.encode() if of == r.page_id else b"")
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), "rb") as f:
                gzip.decompress(f.read())
    archives.write_archives(pages(spark, ROWS).limit(0), path + "-empty")


@pytest.mark.parametrize("packed", [True, False])
def test_records_with_long_urls_are_read_back(packed):
    url = "http://a.example/" + "x" * 200_000
    records = [archives.warc_record(i, u, b"page", "2020-01-01T00:00:00Z") for i, u in enumerate(["u", url, "v"])]
    found = list(archives.salvage(b"".join(archives.gzip_member(r) if packed else r for r in records)))
    assert [(r.problem, r.headers.get("warc-target-uri")) for r in found] == [(None, "u"), (None, url), (None, "v")]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_records_around_damage(packed):
    # deliberately corrupted archives, made up for the test
    plain = [archives.warc_record(i, "u", f"page {i} ".encode() * (20 + i), "2020-01-01T00:00:00Z") for i in range(6)]
    parts = [archives.gzip_member(p) for p in plain] if packed else plain
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    whole = b"".join(parts)
    ids = lambda data: [archives._page(r.headers, "warc-record-id") for r in archives.salvage(data) if not r.problem]
    gaps = lambda data: [(r.offset, r.offset + r.length) for r in archives.salvage(data) if r.problem]
    assert ids(whole) == list(range(6)) and gaps(whole) == []
    middle = (starts[2] + starts[3]) // 2
    flipped = whole[:middle] + bytes([whole[middle] ^ 0x55]) + whole[middle + 1 :]
    assert ids(flipped) == [0, 1, 3, 4, 5] and gaps(flipped) == [(starts[2], starts[3])]
    cut = whole[: starts[4] + 30]
    assert ids(cut) == [0, 1, 2, 3] and gaps(cut) == [(starts[4], len(cut))]
    noise = whole[: starts[1]] + b"garbage" * 9 + whole[starts[1] :]
    assert ids(noise) == list(range(6)) and gaps(noise) == [(starts[1], starts[1] + 63)]
    lost = whole[: starts[1] + 10] + whole[starts[2] - 10 :]
    assert ids(lost) == [0, 2, 3, 4, 5]
    assert list(archives.salvage(b"")) == [] and gaps(b"abc") == [(0, 3)]


def test_records_packed_together_are_all_read():
    # archives with several records in one gzip member, some deliberately damaged, made up for the test
    rng = np.random.default_rng(4)
    plain = [archives.warc_record(i, "u", rng.bytes(40_000), "2020-01-01T00:00:00Z") for i in range(6)]
    member = archives.gzip_member(b"".join(plain))
    found = lambda data: [archives._page(r.headers, "warc-record-id") if not r.problem else "gap" for r in archives.salvage(data)]
    assert found(member) == list(range(6))
    assert found(member + archives.gzip_member(plain[0]) + plain[1]) == [*range(6), 0, 1]
    middle = len(member) // 2 + 5_000
    assert found(member[:middle]) == [0, 1, 2, "gap"]
    wrong = b"".join(plain[:2]) + plain[2].replace(b"sha1:", b"sha1:A") + b"".join(plain[3:])
    assert found(archives.gzip_member(wrong) + archives.gzip_member(plain[5])) == [0, 1, 3, 4, 5, "gap", 5]


def test_reading_time_follows_the_size():
    member = archives.gzip_member(archives.warc_record(1, "u", np.random.default_rng(5).bytes(20_000), "2020-01-01T00:00:00Z"))

    def seconds(n):
        data, start = member * n, time.process_time()
        assert sum(1 for _ in archives.salvage(data)) == n
        return time.process_time() - start

    seconds(100)
    assert seconds(4_000) < 8 * max(seconds(1_000), 0.05)


def page(body, side="short"):
    return (
        f"<html><head><title>T</title><style>p {{}}</style></head><body><header>Site name</header><nav><a href='/'>Home</a></nav>"
        f"<div class='sidebar'>{side}</div><div class=\"post-17 main\">{body}<form>Mail <input name='a>b'></form>"
        f"<div class='comments'><p>Nice one says a reader</p></div></div><script>var a = '<p>no</p>';</script><footer>Legal</footer></body></html>"
    )


def test_page_text_follows_the_host(spark):
    text = "<h1>Title &amp; more</h1><p>First <b>wo</b>rd,\n  then<br>second line.<p>Third &lt;end&gt;"
    want = "Title & more First word, then second line. Third <end>"
    rows = [(i, f"http://www.Host.example/{i}", page(text + f"<p>{'long text ' * i}")) for i in range(1, 7)]
    # a page whose template part outweighs its text still follows the others
    rows += [(10, "http://www.host.example/z", page("<p>tiny", "<p>" + "read this too " * 50))]
    rows += [(11, "no url", page(text)), (12, None, None), (13, "http://x.example", ""), (14, "http://x.example", "plain words < 3")]
    rows += [(15, "http://y.example", "<body><article><p>cut &amp; off <b>he"), (15, "http://y.example", "<script>never closed <p>a")]
    got = {(r.page_id, r.url): r.text for r in webtext.extract_text(pages(spark, rows)).collect() if r.page_id != 15}
    for i in range(1, 7):
        assert got[i, f"http://www.Host.example/{i}"] == (want + " " + "long text " * i).strip()
    assert got[10, "http://www.host.example/z"] == "tiny"
    assert got[11, "no url"] == want
    assert (got[12, None], got[13, "http://x.example"], got[14, "http://x.example"]) == ("", "", "plain words < 3")
    last = webtext.extract_text(pages(spark, rows)).where("page_id = 15").collect()
    assert sorted(r.text for r in last) == ["", "cut & off he"]
    assert webtext.extract_text(pages(spark, rows).limit(0)).count() == 0


LONG = "This sentence of the page has more than ten words in it. " * 9


@pytest.mark.parametrize("body", [
    f"<article><h1>Title</h1><p>Lead</p><div class='body'><p>{LONG}</p></div><p>End</p></article>",
    f"<article><p>Lead</p><blockquote>{LONG}</blockquote><p>End</p></article>",
    f"<main><section><p>Lead</p><table><tr><td>{LONG}</td></tr></table></section><p>End</p></main>",
    f"<div class='post'><h1>Title</h1><p>{LONG[:58]}</p><div><div class='body'>{LONG}</div></div><p>End</p></div>",
])
def test_text_around_a_nested_body_is_kept(spark, body):
    around = "<body><nav><a href='/'>Home</a></nav><div class='teaser'><a href='/x'>Read on</a></div>%s<p>Imprint</p></body>"
    rows = [(i, f"http://h.example/{i}", around % body) for i in range(3)]
    want = " ".join(re.sub("<[^>]*>", " ", body).split())
    assert {r.text for r in webtext.extract_text(pages(spark, rows)).collect()} == {want}


@pytest.mark.parametrize("before,after", [
    ("<main class='content has-sidebar'>", "</main>"), ("<div class='content-sidebar-wrap'><main>", "</main></div>"),
    ("<form id='page-form'><main>", "</main></form>"), ("<div class='with-nav no-banner'><div class='text'>", "</div></div>"),
])
def test_layout_classes_do_not_hide_the_text(spark, before, after):
    body = f"<header>Site</header><div class='sidebar'>Aside</div>{before}<p>{LONG}</p><div class='comments'>Nice</div>{after}<footer>Legal</footer>"
    assert [r.text for r in webtext.extract_text(pages(spark, [(1, "http://h.example", body)])).collect()] == [LONG.strip()]


def test_an_article_keeps_its_headline(spark):
    body = f"<header>Site</header><article><header class='entry-header'><h1>Title</h1></header><p>{LONG}</p><div class='share'>Share</div></article>"
    assert [r.text for r in webtext.extract_text(pages(spark, [(1, "http://h.example", body)])).collect()] == [f"Title {LONG.strip()}"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)


def test_token_counts_add_up(spark, vocabulary):
    rows = [
        (1, ["A title", "\n", "A body with some words.\n\nAnd more   "]), (1, ["again"]), (2, []), (3, None), (4, [None, "", "é" * 9, "ü"]),
        (5, ["split", "words", "apart"]), (6, ["x" + " " * 30_000, "y <|endoftext|>"]), (7, ["long " * 50_000]),
    ]
    docs = spark.createDataFrame([(i, parts, "clash") for i, parts in rows], "doc_id long, parts array<string>, part string")
    with open(vocabulary, "rb") as f:
        plain = tokens.ByteTokenizer(f.read())
    got = tokens.attribute_tokens(docs.where("doc_id > 1"), F.col("parts"), vocabulary).collect()
    for i, parts in rows[2:]:
        own = sorted((r.part, r.n_bytes, r.n_tokens) for r in got if r.doc_id == i)
        texts = [p or "" for p in parts or [""]] or [""]
        assert [b for _, b, _ in own] == [len(t.encode()) for t in texts]
        assert sum(n for *_, n in own) == len(plain.encode("".join(texts)))
    assert tokens.attribute_tokens(docs, F.col("parts"), vocabulary).where("doc_id = 1").count() == 4


def test_border_tokens_follow_the_rule():
    ends, parts = np.array([3, 7, 8]), np.array([4, 4, 8])
    assert tokens.allocate(ends, parts, "first").tolist() == [2, 0, 1]
    assert tokens.allocate(ends, parts, "middle").tolist() == [1, 0, 2]
    assert tokens.allocate(ends, parts, "last").tolist() == [1, 0, 2]
