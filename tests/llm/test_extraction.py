"""Main text is found on pages that the model has not seen."""

import random

from reelcart.llm import extraction
from reelcart.llm.labelled_pages import labelled_page
from reelcart.llm.tables import read_texts
from site_pages import PAGES

# A page made up for the test.
PAGE = """<html><body><div id=hd class=site-header><a href=/>Home</a></div><div class="cookie-notice">We use cookies.</div>
<div class="post-body"><h1>The  title</h1><p>First <b>para</b>graph &amp; more.</p><div class="advert">Buy this now.</div><p>Second
paragraph.</p><script>var x = "</p>";</script><!-- <p>hidden</p> --></div><aside><p>Another story that is long enough to look real.</p></aside>
<section id=comments><div class=comment><p>I really liked this article, it was great.</p></div></section><footer>&copy; Site</footer>"""


def test_unseen_pages():
    model, draw = extraction.train_main_text(), random.Random(77)
    right = total = 0
    for _ in range(200):
        page = extraction.label_blocks(labelled_page(draw))
        labels = model.decode([found for found, _ in page])
        right += sum(a == b for a, (_, b) in zip(labels, page))
        total += len(page)
    assert right / total > 0.98


def test_layouts_and_languages_without_known_names():
    model = extraction.train_main_text()
    wrong, total = [], 0
    for name, pieces in PAGES.items():
        page = extraction.label_blocks(pieces)
        labels = model.decode([found for found, _ in page])
        wrong += [(name, i) for i, (label, (_, main)) in enumerate(zip(labels, page)) if label != main]
        total += len(page)
    assert len(wrong) <= 0.05 * total, wrong


def test_page():
    assert extraction.train_main_text().main_text(PAGE) == "The title First paragraph & more. Second paragraph."


def test_decoding_finds_the_best_labels():
    model, draw = extraction.MainTextModel([]), random.Random(3)
    model.weights = {str(i): draw.uniform(-2, 2) for i in range(9)}
    model.steps = [[draw.uniform(-2, 2) for _ in "ab"] for _ in "ab"]
    for n in range(1, 8):
        blocks = [(str(draw.randrange(9)),) for _ in range(n)]
        value = lambda labels: sum(model.score(b) for b, y in zip(blocks, labels) if y) + sum(
            model.steps[y][z] for y, z in zip(labels, labels[1:]))
        every = [[i >> k & 1 for k in range(n)] for i in range(1 << n)]
        assert value(model.decode(blocks)) == max(map(value, every))


def test_tables_and_odd_rows(spark, tables):
    assert extraction.main_text_job(spark, tables).count() == read_texts(spark, tables, "pages").count()
    pages = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "plain text"), (5, "u", "<p>" * 3000 + "x"), (6, "u", PAGE)]
    rows = spark.createDataFrame([(*p, "z") for p in pages], "page_id int, url string, html string, text string")
    found = {r.page_id: r for r in extraction.extract_main_text(rows, extraction.train_main_text()).collect()}
    assert len(found) == 6 and found[1].text == found[2].text == "" and found[6].n_chars == len(found[6].text) > 0
    assert extraction.extract_main_text(rows.limit(0), extraction.train_main_text()).count() == 0
