"""Main texts: held-out pages, odd markup, and choices against all possible ones. The pages are made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import product

import pytest
from boxrate.llm import main_text, page_layouts


@pytest.fixture(scope="module")
def model(spark):
    return main_text.trained_model(spark, page_layouts.labelled_pages(300, 1), 1)


def _texts(spark, model, pages: list[str | None]) -> list[str]:
    frame = spark.createDataFrame([(i, None, page, "x") for i, page in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = sorted(main_text.main_texts(frame, model).collect(), key=lambda r: r["page_id"])
    assert [r["page_id"] for r in rows] == list(range(len(pages))) and all(r["n_chars"] == len(r["text"]) for r in rows)
    return [r["text"] for r in rows]


def test_held_out_pages(spark, model):
    pages = page_layouts.labelled_pages(400, 2)
    marked = ["\n\n".join(n.text for n in main_text.nodes_of(page) if n.text and n.marked) for page in pages]
    # The marks are labels, not features: pages without them give the same texts.
    found = _texts(spark, model, [page.replace(" data-main", "") for page in pages])
    assert sum(a == b for a, b in zip(found, marked)) >= 0.95 * len(pages)


def test_whole_articles_of_the_page_table(spark, model, sf_small):
    pages = spark.read.parquet(os.path.join(sf_small, "pages.parquet"))
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    for row in main_text.main_texts(pages, model).collect():
        article = html[row["page_id"]].partition("<article>")[2].partition("</article>")[0]
        assert row["text"] == "\n\n".join(n.text for n in main_text.nodes_of(article) if n.text)


def test_one_page_by_hand(spark, model):
    page = """<body><nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav>
      <div class="post-content"><h1>A  title</h1><p>Salt &amp; pepper,<br>caf&eacute; &lt;b&gt; <b>bold</b>er
      <p>Second&nbsp;paragraph of the story with some more words in it.<div class="ad">Buy now</div><p>End.</p></div>
      <div class="comments"><p>Nice article, thank you for it.</p></div><script>var p = "<p>no</p>";</script><footer>&copy; us</footer>"""
    empty = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>More</a></li></ul></nav><footer>legal notes</footer>"
    text = "A title\n\nSalt & pepper, café <b> bolder\n\nSecond paragraph of the story with some more words in it.\n\nEnd."
    assert _texts(spark, model, [page, None, "", "<!-- <p>text -->", empty, page]) == [text, "", "", "", "", text]


def test_deep_and_long_pages(spark, model):
    deep = "<div>" * 20_000 + "<p>x</p>" + "</i></div>" * 20_000
    long = "<article><p>" + "many words " * 200_000 + "</p></article>"
    assert len(_texts(spark, model, [deep, long])[1]) == len("many words " * 200_000) - 1


def test_choice_is_the_likeliest_consistent_one():
    made = random.Random(3)
    for _ in range(300):
        parents = [-1] + [made.randrange(i) for i in range(1, made.randint(2, 8))]
        is_text = [i not in parents and made.random() < 0.8 for i in range(len(parents))]
        yes, no = ([-made.random() * 3 for _ in parents] for _ in "ab")

        def consistent(chosen: tuple[bool, ...]) -> bool:
            return all(not c or ((p < 0 or chosen[p]) and (is_text[i] or any(chosen[k] for k, q in enumerate(parents) if q == i))) for i, (c, p) in enumerate(zip(chosen, parents)))

        best = max(filter(consistent, product([False, True], repeat=len(parents))), key=lambda chosen: sum(y if c else n for c, y, n in zip(chosen, yes, no)))
        assert tuple(main_text.consistent_choice(parents, yes, no, is_text)) == best
