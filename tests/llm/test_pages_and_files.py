"""Main text of pages and licences of files, on small inputs made up here."""

from __future__ import annotations

import pytest

from wardbook.llm import licences, wrappers

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
<nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>{body}
<aside>Other</aside><form>Name</form><section id="comments"><p>First!</p></section>
<script>var a = "<p>no</p>";</script><footer>&copy;</footer></body></html>"""


def test_articles(spark):
    rows = [(1, "http://a.org/1", PAGE.format(
                body="<article><h1>One &amp; two</h1><p>x  <b>y</b>\n z<p>last<br>line</article>")),
            (2, "http://a.org/2", PAGE.format(body="<article><p>only</p></article>")),
            (3, None, None), (4, "not an address", "")]
    for i in range(4):  # a host without article elements: text that never varies is not the article
        rows.append((10 + i, "http://b.org/x", f"<body><div>Menu</div><p>story {i}</p></body>"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.main_texts(table).collect()}
    assert got[1] == "One & two\nx y z\nlast line"
    assert got[2] == "only" and got[3] == got[4] == "" and got[12] == "story 2"
    assert wrappers.main_texts(table.where("page_id < 0")).count() == 0


def test_text_at_a_place_of_one_page(spark):
    start = "The same words open every story of this paper, " * 3
    bodies = ["<blockquote>said once</blockquote>", "<h2>Only here</h2>",
              "<table><tr><td>7 beds</td></tr></table>", ""]
    rows = [(i, "http://c.org/x", f"<body><div>Menu</div><p>{start}{i}</p>{body}</body>")
            for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.main_texts(table).collect()}
    assert got == {0: f"{start}0\nsaid once", 1: f"{start}1\nOnly here", 2: f"{start}2\n7 beds",
                   3: f"{start}3"}


def test_pages_with_and_without_article_element(spark):
    rows = [(i, url, f"<body><article><p>story {i}</p><p>Share this story</p></article></body>")
            for i, url in enumerate(["http://d.org/x"] * 3 + [None])]
    rows += [(4, "http://d.org/y", "<body><div>Opening hours</div></body>"),
             (5, None, "<body><p>no address, no article</p></body>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.main_texts(table).collect()}
    # Nothing marks the last line as no part of the article, so it stays on all pages.
    assert got == {i: f"story {i}\nShare this story" for i in range(4)} | {
        4: "Opening hours", 5: "no address, no article"}


@pytest.mark.parametrize("pages", [1, 4, 9])
def test_whole_articles_however_many_pages(spark, pages):
    html = ("<body><nav>menu</nav><article><h2>Background</h2><p>story {0}</p>"
            "<p>See this <a class='main' href='x'>now</a></p><aside>more</aside>"
            "<p>Read the <a class=related href=y>report {0}</a> please {0}</p></article></body>")
    rows = [(i, f"http://a.b/{i}", html.format(i)) for i in range(pages)]
    got = wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        i: f"Background\nstory {i}\nSee this now\nRead the report {i} please {i}" for i in range(pages)}


def test_deeply_nested_pages(spark):
    inner = "<div>" * 5000 + "<p>deep text</p><nav>menu</nav>" + "</div>" * 5000
    rows = [(1, "http://a.b/1", f"<article>{inner}</article>"), (2, "http://c.d/1", inner)]
    got = wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in got.collect()] == ["deep text"] * 2


def test_wrapper_expression():
    one = wrappers.page_wrapper("<div><h1>a</h1><p>x</p><p>y</p></div>")
    other = wrappers.page_wrapper("<div><h1>a</h1><table><tr><td>t</td></tr></table><p>z</p></div>")
    assert wrappers.expression(wrappers.align(one, other)) == (
        "<div><h1>a</h1>(<table><tr><td>t</td></tr></table>)?(<p>#TEXT</p>)+</div>")


def test_licences(spark):
    rows = [("r/LICENSE", "Released under the MIT License."), ("r/a/b.txt", "text"),
            ("r/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
            ("r/c/d/e.txt", "no notice"), ("top.txt", "plain"), (None, "x"), ("r/n.txt", None),
            ("r/c/own.txt", "line\nLicensed under the Apache License, Version 2.0.\nmore"),
            ("r/c/talk.txt", "The driver lost his license after a long night in town.")]
    table = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in licences.file_licences(table).collect()}
    assert got == {
        "r/LICENSE": ("MIT", "file"), "r/a/b.txt": ("MIT", "inherited"),
        "r/c/COPYING": ("GPL-3.0", "file"), "r/c/d/e.txt": ("GPL-3.0", "inherited"),
        "top.txt": (None, None), "r/n.txt": ("MIT", "inherited"),
        "r/c/own.txt": ("Apache-2.0", "header"), "r/c/talk.txt": ("GPL-3.0", "inherited")}
    assert licences.file_licences(table.where("path = 'x'")).count() == 0


def test_full_licence_texts(spark):
    texts = licences.full_texts()
    rows = [(f"{name}/LICENSE", f"Copyright 2020 The Authors\n\n{text}") for name, text in texts]
    rows += [(f"{name}/src/a.txt", "no notice") for name, _ in texts]
    table = spark.createDataFrame(rows, "path string, text string")
    got = {r.path: r.licence for r in licences.file_licences(table).collect()}
    assert got == {path: path.split("/")[0] for path, _ in rows}


def test_words_weigh_by_the_files_that_have_them(spark):
    table = spark.createDataFrame([("the licence",), ("the the",), (None,)], "text string")
    assert licences.files_with(table, {"the", "licence", "mit"}) == ({"the": 2, "licence": 1}, 3)


def test_notices_over_several_lines(spark):
    mpl = """// a.js - sorts things
// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.
import x"""
    gpl = """/* Copyright 2020 The Authors
 * This program is free software; you can redistribute it
 * and/or modify it under the terms of the GNU General Public
 * License as published by the Free Software Foundation; either
 * version 2 of the License, or (at your option) any later version. */"""
    mit = "".join(f"# {line}\n" for line in dict(licences.full_texts())["MIT"].splitlines())
    rows = [("a.js", mpl, "MPL-2.0"), ("b.c", gpl, "GPL-2.0"), ("c.py", f"{mit}import os", "MIT"),
            ("d.py", "# SPDX-License-Identifier: MIT\nimport os", "MIT"),
            ("e.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
            ("f.rs", "// SPDX-License-Identifier: ISC OR Apache-2.0", "ISC OR Apache-2.0"),
            ("g.py", "# Released under the\n# MIT License.\nimport os", "MIT"),
            ("h.txt", "They lost the license\nunder the seat of the car.", None)]
    table = spark.createDataFrame([row[:2] for row in rows], "path string, text string")
    got = {r.path: r.licence for r in licences.file_licences(table).collect()}
    assert got == {path: licence for path, _, licence in rows}
