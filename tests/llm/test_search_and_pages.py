import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import functions as F

from lendscope.llm import url_rules, vector_search
from lendscope.llm.html_text import extract_text, main_text, page_texts
from lendscope.llm.licenses import TEMPLATES, NoticeFinder, find_licenses


def test_search_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(200, 6)), 1)
    vectors[50:60] = vectors[50]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()}
    whole = np.floor(256 * vectors)
    assert len(got) == 100
    for q in range(0, 200, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, int(scores[i])) for i in order]
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_reads_every_row(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (1, [3.0, 0.0]), (None, [2.0, 0.0]), (None, [4.0, 0.0]), (2, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") == 0, scale=2).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        (0, None, 16), (0, 1, 12), (0, None, 8), (0, 2, 2), (0, 1, -4)]


def test_rules_match_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RANGE_ROWS", 5)
    urls = [None, "", "no scheme", "http://", "http://ORG/", "https://a.b.example.org/es/1?x=/en/", "x://org",
            "http://example.org/en/12#a", "http://notexample.org/es/", "ftp://com/fr/://org/", "http://x.com/de/",
            "http://example.org?/es/", "http://Été.org/É"] * 3
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_rules.judge_urls(table, url_rules.RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits)[1:] if fits else (None, "allow")
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *want), url
    assert url_rules.judge_urls(table.limit(0), url_rules.RULES).count() == 0


def test_main_text(spark):
    body = "<h1>Title &amp; more</h1><p>First <b>bold</b> part.<br>Second\n part.</p><p>Ok.</p>"
    want = "Title & more First bold part. Second part. Ok."
    around = ('<html><head><title>No</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav>'
              '<div class="cookie-notice">We use cookies<div>really</div></div>@@<div id="comments"><p>A long '
              'reader comment that says a lot about nothing.</p></div><footer>&copy; x</footer>')
    assert main_text(around.replace("@@", f"<article>{body}</article>")) == want
    assert main_text(around.replace("@@", f"<article>{body}<aside>ad</aside><script>x<p>y</script></article>")) == want
    assert main_text(around.replace("@@", f"<div>{body.replace('part', 'part ' * 20)}</div>")).endswith("Ok.")
    assert [main_text(x) for x in (None, "", "<p></p>", "<nav>x")] == [""] * 4
    pages = spark.createDataFrame([(1, "u", None), (1, "u", "<main>a<p>b</main>")], "page_id int, url string, html string")
    assert [(r.text, r.n_chars) for r in extract_text(pages).collect()] == [("", 0), ("a b", 3)]


def test_story_beside_a_marked_teaser():
    story = [f"Paragraph {i} of the story tells at some length what happened on the river." for i in range(9)]
    blocks = "".join(f"<p>{x}</p>" for x in story)
    teaser = '<article><h2><a href="/x">Another story</a></h2><p>Read it soon.</p></article>'
    for page in (f"<div>{blocks}</div>{teaser}", f"{teaser}<div>{blocks}</div>"):
        assert main_text(f"<body><nav>Menu</nav>{page}</body>") == " ".join(story)
    poem = "".join(f"<p>Line {i}</p>" for i in range(40))
    assert main_text(f"<article>{poem}</article><div>{story[0]} {story[1]}</div>").endswith("Line 39")


def test_wrappers_of_the_article_are_kept():
    story = "".join(f"<p>Paragraph {i} of the story tells at some length what happened.</p>" for i in range(5))
    want = " ".join(f"Paragraph {i} of the story tells at some length what happened." for i in range(5))
    article, plain = f"<article>{story}</article>", f"<div>{story}</div>"
    menu, foot = '<div class="site-menu">Home</div>', '<div id="page-footer"><p>All rights reserved by us.</p></div>'
    for wrapper in ('<div class="page has-sidebar">', '<div class="content no-ads">', '<form id="aspnetForm" action="/">',
                    '<section class="widget">'):
        end = f"</{wrapper[1:].split()[0]}>"
        for text in (article, plain):
            assert main_text(f"<body>{menu}{wrapper}{menu}{text}{foot}{end}</body>") == want, (wrapper, text)
    thread = '<div id="comments">' + "<article><p>I think that this comment is longer than the story.</p></article>" * 20 + "</div>"
    for text in (article, plain):
        assert main_text(f"<body>{menu}{text}{thread}</body>") == want
    assert main_text(f"<form>{'<input>' * 3}<p>Your name</p></form>{article}") == want


class _ArticleText(HTMLParser):
    """Text of the article element by a tag parser: the plain way on pages that have one."""

    def __init__(self):
        super().__init__()
        self.inside, self.parts = 0, []

    def handle_starttag(self, tag, attrs):
        self.inside += tag == "article"
        self.parts.append("" if tag == "b" else " ")

    def handle_endtag(self, tag):
        self.inside -= tag == "article"
        self.parts.append("" if tag == "b" else " ")

    def handle_data(self, data):
        self.parts.append(data if self.inside else "")


def test_report_of_all_pages(spark, sf01):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    got = page_texts(spark, sf01).collect()
    assert len(got) == len(pages)
    for row in got:
        parser = _ArticleText()
        parser.feed(pages[row.page_id].html or "")
        want = " ".join("".join(parser.parts).split())
        assert (row.url, row.text, row.n_chars) == (pages[row.page_id].url, want, len(want))


def test_licence_notices(spark):
    texts = [None, "", "A line.\n" + TEMPLATES["MIT/3"].replace(" ", "\n ", 9) + " The end.",
             "Intro. Licensed under the Apache License, version 2.0!", "The license of the bridge was under review."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in find_licenses(docs).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["Apache-2.0"], 4: []}


def test_versions_and_variants_of_licences():
    finder = NoticeFinder(TEMPLATES, 0.8)
    free = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
            "published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
            "version.")
    commons = "This work is licensed under {} Creative Commons {} License. To view a copy of this license, visit us."
    bsd = TEMPLATES["BSD-2-Clause"].partition("[")[0] + "distribution.\n"
    names = "Neither the name of Example nor the names of its contributors may be used to endorse or promote products " \
            "derived from this software without specific prior written permission.\n"
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    for text, want in {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License (GPL), version 3.0.": "GPL-3.0",
        "This work is licensed under the GNU General Public License.": "GPL",
        free.format("General Public License", 2): "GPL-2.0", free.format("General Public License", 3): "GPL-3.0",
        free.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        free.format("Affero General Public License", 3): "AGPL-3.0",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1", "Distributed under GPLv3": "GPL-3.0",
        TEMPLATES["Apache-2.0"]: "Apache-2.0", "Available under the Apache 2.0 licence": "Apache-2.0",
        "Licensed under the Mozilla Public License, v. 2.0": "MPL-2.0",
        TEMPLATES["MPL-2.0"]: "MPL-2.0", "Licensed under the 3-Clause BSD License": "BSD-3-Clause",
        bsd + end: "BSD-2-Clause", bsd + "* " + names + end: "BSD-3-Clause", bsd + "3. " + names + end: "BSD-3-Clause",
        commons.format("a", "Attribution 4.0 International"): "CC-BY-4.0",
        commons.format("the", "Attribution-ShareAlike 4.0 International"): "CC-BY-SA-4.0",
        commons.format("a", "Attribution-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
        commons.format("a", "Attribution-NonCommercial-NoDerivs 3.0 Unported"): "CC-BY-NC-ND-3.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-SA.": "CC-BY-SA",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    }.items():
        assert [n[0] for n in finder.find("Some words.\n" + text + "\nMore words.")] == [want], text
