"""Page text of forms, spanning cells and pages that are built to grow.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from roadpulse.llm.page_text import page_text, visible_text


def test_fields_show_their_values():
    assert page_text("<form>Name<input value=Ann><input type=submit value=Send></form>") == "Name Ann Send"
    assert page_text("<input placeholder='Your city'><input type=checkbox value=on><input type=hidden value=x><input type=PASSWORD value=y>") == "Your city"
    assert page_text("<button>Go</button><input type=image alt=Find value=z>") == "Go Find"


def test_cells_below_a_spanning_cell_keep_their_columns():
    assert page_text("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    assert page_text("<table><tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e</table>") == "a  b  c\nd     e"
    assert page_text("<table><thead><tr><th rowspan=0>a<th>b<tbody><tr><td>c<td>d</table>") == "a  b\nc  d"


def test_cells_of_several_lines():
    assert page_text("<table><tr><td>a<br>b<td>c<tr><td><td>d<br>e</table>") == "a  c\nb\n   d\n   e"


WORDS = "word " * 4000
GROWING = {
    "one long cell": "<table><tr><td>" + WORDS + "<td>x" + "<tr><td>a<td>b" * 4000 + "</table>",
    "wide rows": "<table><tr>" + "<td>abcdefgh" * 3000 + "<tr><td colspan=1000>a<td>b" * 3000 + "</table>",
    "tall cell": "<table><tr>" + "<td>a" * 5000 + "<td>" + "b<br>" * 5000 + "</table>",
    "nested lists": "<ul><li>a" * 5000,
    "nested tables": "<table><tr><td>a<td>b" * 3000,
    "lost end tags": "<div>" * 20000 + "a</b>" * 20000,
    "spanning rows": "<table><tr>" + "<td rowspan=60000 colspan=1000>a" * 50 + "<tr><td>b" * 5000,
}


@pytest.mark.parametrize("name", GROWING)
def test_text_grows_with_the_page_only(name):
    page = GROWING[name]
    started = time.process_time()
    text = page_text(page)
    assert time.process_time() - started < 5
    assert len(text) < 40 * len(page)
    for letter in "ab":
        shown = page.replace("<table>", "").replace("</table>", "")
        assert text.count(letter) >= sum(part.split(">", 1)[-1].count(letter) for part in shown.split("<"))


def test_column_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (4, "\x00<>&amp;<")], "id long, html string")
    assert sorted((r.id, r.t) for r in pages.select("id", visible_text("html").alias("t")).collect())[:4] == [(1, ""), (2, ""), (3, "a"), (3, "a")]
    assert pages.limit(0).select(visible_text("html")).count() == 0
