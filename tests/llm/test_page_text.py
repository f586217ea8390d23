"""Blocks of awkward markup, the LSTM's gradients, and accuracy on made-up pages kept from training."""

from __future__ import annotations

import numpy as np

from nestrec.llm import page_layouts, page_text
from nestrec.llm.page_blocks import blocks


def test_blocks_of_awkward_markup():
    page = ("<!DOCTYPE html><p>a<b>b</b>&amp;amp;\n c<br>d<p>e<script>'<p>no</p>'</script><ul><li>f<li>g</ul></div>h<!-- <p>no -->"
            "<a title='>' href=x>i</a><style>no")
    assert [b[0] for b in blocks(page)] == ["ab&amp; c d", "e", "f", "g", "hi"]
    assert blocks(None) == blocks("") == blocks("<p> &nbsp; </p>") == []
    assert blocks("<" * 50000 + "p" + "<a '" * 20000)


def test_text_after_self_closed_icons_is_kept():
    page = "<p>a<svg class='x>y' />b</p><svg/><p>c<svg width=1><path d=''/><text>no</text></svg>d</p><svg viewBox=\"0 0\"/><p>e"
    assert [b[0] for b in blocks(page)] == ["ab", "cd", "e"]


def test_markup_that_looks_like_other_markup():
    page = ("<title>no</title><p>a<svg-icon></svg-icon>b</p><title-card>c</title-card><p data-x=it's>d</p><p title='>'>e</p>"
            "<p data-y = \">\" hidden>it's f</p><p x='open>g</p><p>h</p><di")
    assert [b[0] for b in blocks(page)] == ["ab", "c", "d", "e", "it's f", "g", "h"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    z = rng.normal(size=(2, 5, 4 * page_text.HIDDEN)).astype(np.float32)
    recurrent = rng.normal(0, 0.3, (page_text.HIDDEN, 4 * page_text.HIDDEN)).astype(np.float32)
    weigh = rng.normal(size=(2, 5, page_text.HIDDEN)).astype(np.float32)
    steps = []
    page_text._run(z, recurrent, steps)
    d_z, d_recurrent = page_text._run_back(weigh, recurrent, steps)
    for array, gradient, at in ((z, d_z, (1, 2, 7)), (z, d_z, (0, 0, 60)), (recurrent, d_recurrent, (3, 20)), (recurrent, d_recurrent, (9, 50))):
        results = []
        for move in (0.01, -0.01):
            moved = array.copy()
            moved[at] += move
            out = page_text._run(moved, recurrent) if array is z else page_text._run(z, moved)
            results.append(float((out * weigh).sum(dtype=np.float64)))
        assert abs((results[0] - results[1]) / 0.02 - gradient[at]) < 0.01


def test_pages_without_telling_names():
    """The two articles are made up."""
    first = ["Bridge over the river reopens", "The old bridge was closed for two years while workers replaced its wooden beams.",
             "People on both banks welcomed the news, and the first buses crossed it this morning."]
    second = ["How to keep bees in a small garden", "Bees need water, shelter from the wind and flowers from early spring on.",
              "Start with one hive and visit it once a week, always at the same time of day.", "A quiet corner is best."]
    links = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "Contact"))
    pages = [f"<body><div><ul>{links}</ul></div><div><h1>{first[0]}</h1><p>{first[1]}</p><p>{first[2]}</p></div><div>© 2024 All rights reserved</div></body>",
             f'<body><div class="x1"><a href="/">Home</a> <a href="/a">About</a></div><div class="x2"><h1>{second[0]}</h1>'
             + "".join(f"<div>{x}</div>" for x in second[1:]) + '</div><div class="x3"><a href="/p">Privacy policy</a></div></body>']
    assert page_text.main_texts(pages, page_text.trained()) == ["\n".join(first), "\n".join(second)]


def test_held_out_pages(spark):
    made_up = page_layouts.pages(300, seed=12345)
    rows = [(i, page, "old") for i, (page, _) in enumerate(made_up)] + [(900, None, "old"), (901, "", "old"), (902, "<p> </p>", "old")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = page_text.extract(table)
    assert sorted(out.columns) == ["page_id", "text"]
    texts = {r.page_id: r.text for r in out.collect()}
    assert [texts[i] for i in (900, 901, 902)] == ["", "", ""]
    right = total = 0
    for i, (page, main) in enumerate(made_up):
        kept = set(texts[i].split("\n"))
        for text, _, _ in blocks(page):
            right += (text in kept) == (text in main)
            total += 1
    assert right / total > 0.98
    assert page_text.extract(table.limit(0)).count() == 0
