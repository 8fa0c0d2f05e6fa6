"""All pages in this file, including the malformed ones, are synthetic test data."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyroute.llm.boosting import fit_boosted_trees
from tallyroute.llm.documents import read_table
from tallyroute.llm.dom import Nodes
from tallyroute.llm.html_extraction import (
    SamplingConfig,
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import LONG_TEXT, make_df

COLUMNS = "page_id long, url string, html string"
TITLE = "River ferry returns after ten years"
PARAGRAPHS = [
    "The ferry between the two old harbours ran again on Monday, ten years after the last boat was sold. "
    "Hundreds of people queued from dawn, and many of them had brought their bicycles along for the crossing.",
    "It was on time.",
    "The council pays for the service until next autumn, and will then decide whether enough people use it. "
    "Tickets cost the same as those of the bus, which takes three times as long over the bridge.",
    "A second boat is being repaired in the yard upstream, and should be ready before the summer holidays begin.",
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{name}</a>'
        for name in ("Home", "Local news", "Sport", "Contact")
    )
    + "</ul>"
)
ASIDE = "We are a small paper that has covered the valley and its villages since our first issue."
READER_COMMENT = "I took it this morning and it was lovely, although the coffee on board could be a good deal better."
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div",
    "<li>",
    "<td/>",
    "</a>",
    "<![",
    "<!--",
    "<svg>",
    "&#",
    "<?",
    *"<>x ]",
]
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Valley Post</a></h1><nav>{LINKS}</nav></header>
        <main><article><header><h1>{TITLE}</h1>
        </header>{BODY}<footer>Filed under travel</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{READER_COMMENT}
        </article></section></main><aside><p>{ASIDE}</aside><footer><p>&copy; Valley Post</footer>""",
    "named": f"""<div id=cookieBar>This site uses cookies to count its readers.</div><div class="page has-sidebar">
        <div class=topMenu>{LINKS}</div><div class=post><h1>{TITLE}</h1><div class=entry-content>{BODY}
        <div class=ad-slot>{ASIDE}</div></div></div><div class=sidebar><p>{ASIDE}</p></div></div>""",
    "nameless": f"""<div class=a1>{LINKS}</div><div class=b2><div class=c3><h1>{TITLE}</h1>{BODY}</div>
        <div class=d4><h3>About</h3><p>{ASIDE}</p>{LINKS}</div></div>
        <div class=e5>{f"<div class=f6><span>Kim</span><p>{READER_COMMENT}</p></div>" * 3}</div>
        <div>Valley Post, all rights reserved.</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h2>{TITLE}</h2>{"<br><br>".join(PARAGRAPHS)}
        <tr><td>&copy; Valley Post</table>""",
    "long_thread": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{BODY}<div class=comments>
        {f"<div class=comment><p>{READER_COMMENT} {READER_COMMENT}</p></div>" * 30}
        <form><p>Leave a reply<textarea>Hi</textarea></form></div></article>""",
    "wrapped_in_form": f"<form><div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div><div>{LINKS}</div></form>",
    "bare": f"<title>Valley Post</title><h1>{TITLE}</h1>{BODY}<script>let a = '<p>no</p>'</script><p hidden>{ASIDE}",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_extractor(read_table(spark, sample, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model) == [
        " ".join([TITLE, *PARAGRAPHS])
    ]


def test_extracts_articles_from_held_out_pages(spark, data_root, model):
    data_dir = str(data_root / "sf0.1")
    articles = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, page in fetch_sql_rows(data_dir, "SELECT page_id, html FROM pages")
        for article in re.findall("(?s)<article>.*</article>", page)
    }
    rows = extract_main_text(read_table(spark, data_dir, "pages"), model).collect()
    assert len(rows) == len(articles)
    assert sum(row.text == articles[row.page_id] for row in rows) >= 0.995 * len(rows)


def test_handles_edge_case_pages(spark, model):
    expected = {
        None: "",
        "": "",
        "<nav><a>Home</a></nav>": "",
        f"<article><h1>Fish &amp; chips</h1><p>un<b>bro</b>ken&nbsp;\n &#x1F600;<br>line{BODY}<p class='cut": " ".join(
            ["Fish & chips unbroken 😀 line", *PARAGRAPHS]
        ),
        f"<article><p>{LONG_TEXT}</article>": LONG_TEXT,
        "<div>" * 3000 + f"<article>{BODY}</span></article>": " ".join(PARAGRAPHS),
    }
    rows = extract_main_text(
        make_df(spark, [(None, None, page) for page in expected] * 2, COLUMNS), model
    ).collect()
    assert Counter(map(tuple, rows)) == Counter(
        [(None, None, text) for text in expected.values()] * 2
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(model, fragments):
    assert len(predict_main_texts(["".join(fragments)], model)) == 1


def test_empty_input_returns_no_rows(spark):
    pages = make_df(spark, [], COLUMNS)
    assert (
        extract_main_text(
            pages, fit_extractor(pages, SamplingConfig(layouts=16))
        ).collect()
        == []
    )


def test_decode_finds_optimal_consistent_labelling():
    nodes = Nodes.of(["<div><p>a</p><div>b<p>c</p></div></div><p>d"])
    labellings = np.array(list(product((False, True), repeat=len(nodes.texts))))
    consistent = labellings[(labellings <= labellings[:, nodes.parents]).all(axis=1)]
    for margins in np.random.default_rng(0).normal(size=(50, len(nodes.texts))):
        assert (
            decode(nodes, margins) == consistent[(consistent @ margins).argmax()]
        ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.25) ^ (features[:, 1] > 0.75)
    margins = fit_boosted_trees(features[:5000], labels[:5000], trees=40).margins(
        features[5000:]
    )
    assert ((margins > 0) == labels[5000:]).mean() > 0.97
