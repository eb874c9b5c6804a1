"""Main text of made-up pages with layouts and mistakes that are common on the web."""

from __future__ import annotations

import time

import pytest

from rareclass.llm import pages

FIRST, SECOND = ("This is the %s part of a made-up article, which is long enough to count. " * 3 % ((name,) * 3)
                 for name in ("first", "second"))
TEXT = f"{FIRST.strip()}\n{SECOND.strip()}"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"


@pytest.mark.parametrize("page", [
    f'<div class="with-sidebar"><div class="sidebar"><p>Links and more</p></div>{BODY}</div>',
    f'<div class="has-comments">{BODY}<div class="comments"><p>Nice!</p></div></div>',
    f'<div class="page sidebar">{BODY}</div><footer>Imprint</footer>',
    f'<form action="/page"><input name="state">{BODY}</form>',
    f"<main><article><p>{FIRST}</p></article><article><p>{SECOND}</p></article></main>",
    f"<div><article><p>{FIRST}</p></article><aside>Links</aside><article><p>{SECOND}</p></article></div>",
    f"<![foo[x]]>{BODY}", f"<!DOCTYPE html [x]>{BODY}<!-- never closed <p>hidden</p>", f'{BODY}<div class="never closed',
    f"<!-->{BODY}<!-- a > b --!>", f"<?xml x>{BODY}</", f"<title>a <!-- b</title>{BODY}"])
def test_whole_articles_are_found(page):
    assert pages.main_text(page) == TEXT
    assert pages.main_text(f"<html><head><title>t</title></head><body>{page}") == TEXT


def test_many_comments_do_not_outweigh_an_article():
    comments = "".join(f'<li class="comment"><p>{SECOND}</p></li>' for _ in range(30))
    assert pages.main_text(f'<div><p>{FIRST}</p></div><ol class="comments">{comments}</ol>') == FIRST.strip()


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<p><table><td>", "<ul><li>"])
def test_deep_nesting_takes_linear_time(tag):
    def seconds(depth: int) -> float:
        start = time.process_time()
        assert pages.main_text(tag * depth + "text") == "text"
        return time.process_time() - start

    seconds(1000)
    assert seconds(16000) < 16 * max(seconds(2000), 0.05)
