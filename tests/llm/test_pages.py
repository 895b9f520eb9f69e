"""Page text, URL verdicts and web archives on made-up pages."""

import io
from collections import defaultdict
from hashlib import sha1
from math import comb
from types import SimpleNamespace

import pytest

from casebook.llm import html_text, url_filter, warc
from casebook.llm.storage import new_folder

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie notice">We use cookies</div>
<main><article><h1>Head &amp; shoulders</h1><p>One <b>bold</b>er word<p>Two&nbsp;<br>three<script>var x = "</p>";</script>
<div class="ad">Buy</div></article><section id="comments"><p>Nice!</p></section></main>
<aside>More</aside><form><label>Mail</label></form><footer>&copy; Site</footer><!-- end -->"""


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")


def test_article_text_only(spark):
    rows = [(1, "http://a.b/1", PAGE), (2, None, None), (3, "http://a.b/3", ""), (4, "x", "5 < 6 & <b>so</b>"),
            (5, "http://a.b/5", "<p title='a>b'>x" + " y" * 200000), (5, "http://a.b/5", "<article>z")]
    got = sorted(html_text.extract_text(pages(spark, rows)).collect(), key=lambda r: (r["page_id"], r["n_chars"]))
    assert [r["text"][:60] for r in got] == ["Head & shoulders One bolder word Two three", "", "", "5 < 6 & so", "z",
                                             ("x" + " y" * 200000)[:60]]
    assert got[-1]["n_chars"] == 400001
    assert html_text.extract_text(pages(spark, rows).limit(0)).count() == 0


def test_branches_repeated_over_a_host_are_cut(spark):
    rows = [(i, f"http://a.b/{i}", f"<div><div class='top'>Always here</div><div class='body'>Story {i}</div></div>")
            for i in range(12)]
    got = html_text.extract_text(pages(spark, rows)).collect()
    assert sorted(r["text"] for r in got) == sorted(f"Story {i}" for i in range(12))


def texts_of(spark, htmls):
    rows = [(i, f"http://a.b/{i}", html) for i, html in enumerate(htmls)]
    return [r["text"] for r in html_text.extract_text(pages(spark, rows)).orderBy("page_id").collect()]


def test_copies_and_fixed_labels_stay(spark):
    copy = "<body><div class='post'><h2>References</h2><p><b>Note:</b> the same long story</p></div></body>"
    own = [copy.replace("the same long", f"number {i} of another") for i in range(6)]
    near = [f"<body><div class='post'>A story that many pages tell again</div><div class='at'>{i}</div></body>" for i in range(9)]
    got = texts_of(spark, [copy] * 40 + own)
    assert got == ["References Note: the same long story"] * 40 + [f"References Note: number {i} of another story" for i in range(6)]
    assert texts_of(spark, near) == [f"A story that many pages tell again {i}" for i in range(9)]


def test_names_alone_do_not_cut_the_main_text(spark):
    assert texts_of(spark, [
        "<body><form id='aspnetForm'><nav>Menu</nav><div>A whole page of text</div></form></body>",
        "<body class='right-sidebar'><div>Another page of text</div><div class='right-sidebar'>More</div></body>",
        "<article><p>Life</p><section class='social-history'>How people lived</section><div class='social'>Like</div></article>",
    ]) == ["A whole page of text", "Another page of text", "Life How people lived"]


def test_numbered_classes_are_one_kind_and_add_nothing_to_a_host(spark):
    rows = [(i, "u", f"<div class='comment comment-{i}'>Mine {i}</div><div class='box box-{i}'>Always</div><p>Story number {i}</p>", "h")
            for i in range(30)]
    tree = html_text.style_tree(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert [(r["pages"], r["of_pages"]) for r in tree] == [(30, 30)]
    assert texts_of(spark, [r[2] for r in rows]) == [f"Story number {i}" for i in range(30)]


def test_repeated_parts_of_an_article_are_cut(spark):
    htmls = [f"<main><div>Story number {i} is told here</div><div>By our staff</div></main>"
             f"<aside><article>Elsewhere {i}</article></aside>" for i in range(12)]
    assert texts_of(spark, htmls) == [f"Story number {i} is told here" for i in range(12)]


def test_notices_in_plain_paragraphs_are_cut_and_shared_passages_stay(spark):
    passage = "<p>A passage that several stories quote</p>"
    htmls = [f"<body><p>We use cookies</p><div><p>Story number {i}</p>{passage if i % 2 else ''}<p>It ends with {i}</p></div>"
             f"<p>&copy; 2020 The Site</p></body>" for i in range(12)]
    quoted = " A passage that several stories quote"
    assert texts_of(spark, htmls) == [f"Story number {i}{quoted if i % 2 else ''} It ends with {i}" for i in range(12)]


def test_names_written_as_one_word(spark):
    assert texts_of(spark, [
        "<div class='masthead'>The Site</div><div class='cookiebar'>We use cookies</div><article><p>The story of a long day</p>"
        "<ol class='commentlist'><li>First!</li></ol></article>",
        "<article><div class='masthead'>How papers print their names</div><p class='address'>A street</p></article>",
    ]) == ["The story of a long day", "How papers print their names A street"]


def test_url_rules_and_reputation(spark):
    cases = [("https://Example.ORG/es/1?x", "example.org", "/es/1", "example.org/es/", "block"),
             ("https://a.example.org/en/12", "a.example.org", "/en/12", "example.org/en/1", "block"),
             ("http://x.org/", "x.org", "/", "org/", "allow"), ("http://x.org", "x.org", "", None, "allow"),
             ("http://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
             (None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"), ("a\nb://h.net?q#/", "h.net", "", None, "allow")]
    rows = [(i, url, None) for i, (url, *_) in enumerate(cases)]
    rows += [(100 + i, f"http://bad.com/de/{i}", None) for i in range(200)] + [(999, "http://bad.com/other", None)]
    rows += [(1000 + i, f"http://good.org/{i}", None) for i in range(300)]
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages(spark, rows)).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, rule, verdict)
    assert got[999]["rule"] is None and got[999]["verdict"] == "block"
    assert url_filter.judge_urls(pages(spark, rows).limit(0)).count() == 0


def test_beta_quantiles_are_exact(spark):
    """For whole parameters, the beta distribution function is a binomial tail."""
    cases = [(1, 1), (1, 40), (40, 1), (3, 5), (200, 300), (900, 20)]
    frame = spark.createDataFrame([(float(a), float(b)) for a, b in cases], "alpha double, beta double")
    for probability in (0.05, 0.5):
        for row in url_filter.with_beta_quantile(frame, "x", probability).collect():
            a, n, x = int(row["alpha"]), int(row["alpha"] + row["beta"]) - 1, row["x"]
            assert sum(comb(n, i) * x ** i * (1 - x) ** (n - i) for i in range(a, n + 1)) == pytest.approx(probability, abs=0.003)
    tiny = spark.createDataFrame([(1e-3, 5.0), (5.0, 1e-3), (1e9, 1e9)], "alpha double, beta double")
    got = [r["x"] for r in url_filter.with_beta_quantile(tiny, "x", 0.05).collect()]
    assert got[0] < 1e-6 and got[1] > 0.99 and got[2] == pytest.approx(0.5, abs=1e-4)


def test_host_reputation_is_the_plain_posterior(spark):
    counts = {"a.bad.com": (40, 42), "b.bad.com": (3, 3), "new.bad.com": (0, 0), "good.com": (1, 90), "x.one.co.uk": (5, 9),
              "two.co.uk": (0, 7), "localhost": (1, 1), "": (0, 2)}
    domain_of = {"a.bad.com": "bad.com", "b.bad.com": "bad.com", "new.bad.com": "bad.com", "x.one.co.uk": "one.co.uk"}
    suffix_of = {"bad.com": "com", "good.com": "com", "one.co.uk": "co.uk", "two.co.uk": "co.uk"}
    rows = [(host, i < blocked) for host, (blocked, seen) in counts.items() for i in range(seen)] + [("new.bad.com", None)]

    def summed(level, parent_of):
        total = defaultdict(lambda: (0, 0))
        for key, (blocked, seen) in level.items():
            above = parent_of.get(key, key)
            total[above] = (total[above][0] + blocked, total[above][1] + seen)
        return total

    def shrunk(level, parent_of, means):
        prior = {key: means[parent_of.get(key, key)] for key in level}
        known = {key: c for key, c in level.items() if c[1]}
        excess = sum((k - n * prior[key]) ** 2 / (n * prior[key] * (1 - prior[key])) - 1 for key, (k, n) in known.items())
        correlation = excess / sum(n - 1 for _, n in known.values())
        strength = min(1000.0, max(0.5, 1 / correlation - 1)) if correlation > 0 else 1000.0
        return {key: (k + strength * prior[key]) / (n + strength) for key, (k, n) in level.items()}

    domains = summed(counts, domain_of)
    suffixes = summed(domains, suffix_of)
    everything = {key: "all" for key in suffixes}
    (blocked, seen), = summed(suffixes, everything).values()
    means = shrunk(counts, domain_of, shrunk(domains, suffix_of, shrunk(suffixes, everything, {"all": (blocked + 1) / (seen + 2)})))
    got = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert {host: r["share"] for host, r in got.items()} == pytest.approx(means)
    assert all(0 <= r["bound"] < r["share"] for r in got.values())


def test_archives_return_every_page(spark):
    long = "é<p>" * 400
    rows = [(1, "http://a/%0A\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "x")]
    got = {r["page_id"]: r for r in warc.archive_round_trip(spark, pages(spark, rows)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None)}
    assert got[1]["payload_bytes"] == len(long.encode()) and got[1]["url"] == "http://a/%0A\n" and got[5]["payload_bytes"] == 0
    archives = warc.write_archives(pages(spark, rows), new_folder(spark, "test-archives"), archive_bytes=10)
    payloads = {r["page_id"]: r["payload"] for r in warc.read_archives(archives).collect()}
    assert payloads["2"] == long.encode() and payloads["1"] is None
    assert warc.archive_round_trip(spark, pages(spark, rows).limit(0)).count() == 0


def test_archive_addresses(monkeypatch, spark, tmp_path):
    for path in ("/a b/c%20d", "file:/a b/c%20d", "file:///a b/c%20d"):
        assert warc.locate(path)[1] == "/a b/c%20d"
    roots = {"s3://bucket/": "bucket", "hdfs://name:8020/": "/"}
    monkeypatch.setattr(warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=lambda uri: (uri, roots[uri]))))
    assert warc.locate("s3a://bucket/a b/c") == ("s3://bucket/", "bucket/a b/c")
    assert warc.locate("hdfs://name:8020/a/b") == ("hdfs://name:8020/", "/a/b")
    monkeypatch.undo()
    archives = warc.write_archives(pages(spark, [(1, "u", "x")]), f"{tmp_path}/with space")
    assert [r["payload"] for r in warc.read_archives(archives).collect()] == [b"x"]


def test_digests_and_very_long_pages(spark):
    texts = {1: "é" * 3_000_000, 2: "", 3: None, 4: "short\r\n\r\nHTTP/1.1 200 OK"}
    got = warc.archive_round_trip(spark, pages(spark, [(i, "u", text) for i, text in texts.items()])).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in got} == {
        i: (len((text or "").encode()), sha1((text or "").encode()).hexdigest()) for i, text in texts.items()}


def test_damaged_archives_are_refused():
    import zstandard

    frame = zstandard.ZstdCompressor().compress(warc.record_bytes("u", "1", b"abc", 3, "0" * 40, None))
    for data in (b"", frame, warc.dictionary_frame(b"") + frame[:-5], warc.dictionary_frame(b"") + frame):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_archive(io.BytesIO(data)))
