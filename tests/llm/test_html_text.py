"""Rendering of web pages: layout, visibility, broken markup and odd rows."""

from __future__ import annotations

import html
import os
import re
import time

import pytest

from triplake.llm.common import read_table
from triplake.llm.html_text import Renderer, extract_text, page_texts

# Made-up pages.
PAGES = {
    "blocks": ("<h1>Title</h1><p>One <b>two</b>\n three<p>Four<br>five<div>six</div>seven", "Title\n\nOne two three\n\nFour\nfive\n\nsix\nseven"),
    "hidden": ("<head><title>t</title><style>p{}</style></head><body><script>var a='</p>';</script>a<p hidden>b</p>"
               "<div style='display: none'>c</div><span style='visibility:hidden'>d</span><!-- e -->f", "af"),
    "lists": ("<ul><li>a<li>b<ol start=3><li>c</li><li>d<br>e</ol><li>f</ul>", "- a\n- b\n  3. c\n  4. d\n     e\n- f"),
    "table": ("<table><tr><th>Name<th>No<tr><td>Al<td>1<td>x<tr><td>Barbara</td><td>20</td></table>z",
              "Name     No\nAl       1   x\nBarbara  20\n\nz"),
    "pre": ("<pre>a  b\n  c</pre>d &amp; &lt;e&gt; &eacute;", "a  b\n  c\n\nd & <e> é"),
    "nested table": ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
    "open head": ("<html><head><title>T</title><p>Hello", "Hello"),
    "text after open head": ("<head><meta charset=utf-8> <style>p{}</style>Hello <b>you</b>", "Hello you"),
    "form in row": ("<table><tr><td>a</td><form><td>b</td></form><td>c</td></tr></table>", "a  b  c"),
    "text beside cells": ("<table><tr><td>a</td><div>b</div></tr></table>", "a  b"),
    "shown": ("<p>a<span aria-hidden=true>b</span> <textarea>c</textarea> <math><mi>x</mi></math> "
              "<select><option>d<option>e</select> f</p>", "ab c x\nd\ne\nf"),
    "stray": ("</p></div>a<td>b</td></table>c", "a\nb\nc"),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    page, want = PAGES[name]
    assert Renderer().render(page) == want


def test_deep_nesting_and_long_pages():
    assert Renderer().render("<div>" * 20000 + "x") == "x"
    assert Renderer().render("<p>word" * 50000).count("word") == 50000


def test_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.html for r in read_table(spark, folder, "pages").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:  # every word between tags of the article is there, scripts and styles are not
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)
        plain = html.unescape(re.sub(r"<[^>]*>", " ", article[1]))
        assert set(plain.split()) <= set(r.text.split())
        assert "track(" not in r.text and "margin:0" not in r.text


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "a", "t"), (3, "a", "t"), (None, "b", "t")],
                               "page_id long, html string, text string")
    assert sorted(((r.page_id or 0), r.text) for r in extract_text(df).collect() if r.page_id != 1) == [
        (0, "b"), (2, ""), (3, "a"), (3, "a")]
    assert extract_text(df).where("page_id = 1").first().text is None
    assert extract_text(df.limit(0)).count() == 0


def test_long_pages_take_time_in_proportion():
    # Broken markup made up for the test.
    for page in ("<b>x" * 100_000 + "</i>" * 100_000, "<div><b>" * 50_000 + "y", "<p>" + "a </span>" * 100_000,
                 "<table>" + "<tr><td>1</i>" * 30_000):
        began = time.monotonic()
        assert Renderer().render(page)
        assert time.monotonic() - began < 10
