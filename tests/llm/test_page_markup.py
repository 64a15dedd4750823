"""Pages whose markup hides or wraps the article. All pages are made up for these tests."""

from __future__ import annotations

import pytest

from spendlake.llm import html_text

LONG = " ".join(["the house of a friend is by the river"] * 5)


@pytest.mark.parametrize("before", [
    "<svg-icon name=x></svg-icon>", "<video-player src=x>", '<svg viewBox="0 > 1" />', "<math/>",
    "<video src=x>", "<svg><p>", "<svg><svg>a</svg>b</svg>", "<iframe src=x />", "<TITLE>b</TITLE>"])
def test_unseen_elements_end_where_they_should(before):
    assert html_text.main_text(f"<article>{before}<p>{LONG}</p></article><svg>c</svg>") == LONG


def test_many_unclosed_elements_take_linear_time():
    assert html_text.main_text("<svg><video>" * 100_000 + f"<p>{LONG}") == LONG


@pytest.mark.parametrize("page", [
    f"<div class='layout has-sidebar'><article><p>{LONG}</article><div class=sidebar><p>{LONG}</div></div>",
    f"<form id=page><div><p>{LONG}</div><div class=comments><p>{LONG} {LONG}</div></form>",
    f"<div id=search-page><p>{LONG}</div><div class=legal><p>All rights are ours</div>",
    f"<main class=legal><p>{LONG}</main><div class=related><article><p>{LONG}</article></div>",
    f"<div class=post><p>{LONG}</div><div class=comments><article><p>{LONG} {LONG}</article></div>",
    f"<article><p>{LONG}</article><form><p>{LONG} {LONG}</form>",
])
def test_names_and_forms_do_not_hide_the_article(page):
    assert html_text.main_text(page) == LONG


MENU = "<ul><li><a href=a>Home</a><li><a href=b>News of the day</a></ul>"
CHINESE = "这座城市的老图书馆在去年冬天重新开放，读者们可以在明亮的大厅里阅读，也可以把书借回家去看。" * 2
THAI = "ห้องสมุดเก่าของเมืองเปิดให้บริการอีกครั้งในฤดูหนาวที่ผ่านมา ผู้อ่านสามารถนั่งอ่านหนังสือในห้องโถงที่สว่างไสว"


@pytest.mark.parametrize("text", [
    CHINESE, THAI, "Старая городская библиотека снова открыта, и читатели могут брать книги домой.", "Привет"])
def test_other_scripts_keep_their_text(text):
    page = f"<body><div>{MENU}</div><div><p>{text}</p></div><footer><p>{text}</footer>"
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("attributes", ["class='post hidden wide'", "data-title='The hidden valley'",
                                        "data-x='class=sidebar'"])
def test_values_of_attributes_hide_nothing(attributes):
    assert html_text.main_text(f"<div {attributes}><p>{LONG}</div><div hidden><p>{LONG}</div>"
                               f"<div style='color:red; display : none'>{LONG}</div>") == LONG


@pytest.mark.parametrize("linked", ["<ul><li><a href=x>See the rules</a></ul>", f"<p><a href=x>{LONG}</a></p>"])
def test_linked_blocks_between_text_stay(linked):
    text = html_text.main_text(f"<article><p>{LONG}</p>{linked}<p>{LONG}</p>{MENU}</article>")
    assert text.split("\n")[0] == text.split("\n")[2] == LONG and len(text.split("\n")) == 3


def test_names_are_split_at_capitals():
    assert html_text.main_text(f"<p>{LONG}</p><div class='cookieBanner'><p>{LONG}</div>") == LONG


def test_open_quotes_leave_no_markup():
    assert html_text.main_text(f"<p>{LONG}</p><p>See <a href=\"x>the rest of it</a> of the text") == (
        f"{LONG}\nSee the rest of it of the text")


def test_empty_table_and_odd_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (None, f"<p>{LONG}")], "page_id bigint, html string")
    got = pages.select("page_id", html_text.extract(pages["html"]).alias("text"))
    assert sorted(r.text for r in got.collect()) == ["", "", LONG]
    assert got.filter("false").count() == 0
