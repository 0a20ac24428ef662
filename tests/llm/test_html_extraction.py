"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import math
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsync.llm import html_extraction
from dealsync.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
)
from tests.llm.support import make_docs_df, make_text
from tests.support import assert_same_rows

BLOCKS = [
    "The title",
    make_text(60, 1),
    "Short.",
    make_text(90, 2),
    make_text(40, 3),
    "The end.",
]
ARTICLE = "\n\n".join(BLOCKS)
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6)) + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader {i}</b><p>{make_text(120, -i)}</p></div>" for i in range(4)
)

LEAD, BODY, END = (
    "".join(f"<p>{block}</p>" for block in part)
    for part in (BLOCKS[1:3], BLOCKS[3:4], BLOCKS[4:])
)
ADVERT = "<div><div><img><span><b>Half price</b></span> on all boots, <i>today only</i></div></div>"
CONSENT_BANNER = "<div><span>Tell us what we may store on your device</span> <a href=/>Pick</a><img></div>"
NEWSLETTER_PROMO = "<p>Our weekly letter has the best stories</p>"

FRAGMENTS = """<p> </p> <div> </div> </a> <li> <td> <tr> <br> <h1> <nav> <article> </article>
    <svg> </svg> <form> <script> <!-- <![ < & &#x text. text."""

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>
        <script>var p = "</p><p>no";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{LINKS}</nav><!-- <p>no</p> -->
        <article>{TITLE}<div class="ad-slot">{make_text(30, 4)}</div>{PARAGRAPHS}
        <form><label>Mail</label><button>Send</button></form></article>
        <aside>{make_text(300, 5)}</aside><section id="comments">{COMMENTS}</section>
        <footer>{make_text(20, 6)}</footer></body></html>""",
    "named boxes": f"""<div class="cookieNotice">{make_text(40, 7)}</div>
        <div id="top-menu">{LINKS}</div>
        <div class="layout with-sidebar"><div class="post">{TITLE}{PARAGRAPHS}</div>
        <div class="sidebar">{make_text(50, 5)}</div></div><div class="footer">Legal</div>""",
    "nameless boxes": f"""<div><div><span>Welcome</span> <b>back</b></div><div>{LINKS}</div></div>
        <div>{TITLE}{PARAGRAPHS}</div><div>{LINKS}</div><div><i>All</i> <i>rights</i> kept</div>""",
    "nameless boxes in a wrapper": f"""<div><div>Welcome back{LINKS}</div>
        <div>{TITLE}{PARAGRAPHS}</div><div>{LINKS}<p>Buy now</p></div></div><div>Legal</div>""",
    "table": f"""<table><tr><td>{LINKS}<td>{TITLE}{PARAGRAPHS}<td>{LINKS}
        <tr><td><a href="/">Home</a> | <a href="/a">About</a> | Legal</table>""",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{TITLE}{PARAGRAPHS}</div></form>",
    "title apart": f"<div>{LINKS}</div>{TITLE}<div>{PARAGRAPHS}</div><div>{LINKS}</div>",
    "header of its own": f"<article><header>{TITLE}<a>Share</a></header>{PARAGRAPHS}</article>",
    "a box per block": f"""<div>{LINKS}</div><div>{"".join(f"<div>{b}</div>" for b in BLOCKS)}</div>
        <div>{LINKS}</div>""",
    "sections": f"""<div>{LINKS}</div><div>{TITLE}<section><p>{BLOCKS[1]}<p>{BLOCKS[2]}</section>
        <section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section><section><p>{BLOCKS[5]}</section></div>""",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br>'.join(BLOCKS)}</div>",
    "teasers": f"""<div>{TITLE}{PARAGRAPHS}</div><div>{LINKS}</div>
        <div><article><p>{make_text(35, 8)}<p>{make_text(15, 9)}</article></div>""",
    "lead and parts": f"""<div>{LINKS}</div><div><a name="top">{TITLE}<p>{BLOCKS[1]}<p>{BLOCKS[2]}
        <div class="a"><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div><div><a href="/">Buy now</a></div>
        <p>{BLOCKS[5]}</div>""",
    "blog": f"""<main><div class="post has-comments"><div class="post-header">{TITLE}</div>
        <div>{PARAGRAPHS}</div></div><div><h3>4 Comments</h3>{COMMENTS}</div></main>""",
    "parts of three classes": f"""<div>{LINKS}</div>{TITLE}<div class="intro">{LEAD}</div>
        <div class="body">{BODY}</div><div class="end">{END}</div>""",
    "a section named like a frame": f"""<article>{TITLE}{LEAD}{BODY}
        <section id="social-impact">{END}</section><div id="social-links">Follow</div></article>""",
    "lead in the header": f"<article><header>{TITLE}{LEAD}</header>{BODY}{END}</article>",
    "untitled in a form": f"<form><div>{LINKS}</div><div><h2>The title</h2>{PARAGRAPHS}</form>",
    "untitled in a widget": f"""<header><h1>Site</h1></header>
        <div class="widget"><h3>The title</h3><div>{PARAGRAPHS}</div></div>
        <div class="widget">{make_text(30, 4)}</div>""",
    "title in the first part": f"""<div class="part">{TITLE}{LEAD}{BODY}</div>
        <div class="part">{END}</div>""",
    "nameless remarks": f"""<div>{TITLE}{PARAGRAPHS}</div><div><p>{make_text(40, 5)}</p></div>
        <div><p>A site of Example Ltd, since 2001</p></div>""",
    "nameless remarks, untitled": f"""<div><h2>The title</h2>{PARAGRAPHS}</div>
        <div><p>Great post, thank you!</p></div><div><p>A site of Example Ltd</p></div>""",
    "nameless clutter": f"<main>{CONSENT_BANNER}{TITLE}{LEAD}{ADVERT}{BODY}{END}{CONSENT_BANNER}</main>",
    "nameless notices": f"""<main><div>This site uses cookies.</div>{TITLE}{PARAGRAPHS}
        <div><p>© 2026 Example Ltd</p></div></main>""",
    "a line amid links": f"{TITLE}<div>{PARAGRAPHS}</div><div>{LINKS}{NEWSLETTER_PROMO}{LINKS}</div>",
    "bare": TITLE + PARAGRAPHS.replace("</p>", "").replace("<p>", "<p><b>"),
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_article_without_boilerplate(build):
    assert extract_article_text(PAGES[build]) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp;\n\t b&nbsp;&#x1F3E0;<br>c<i>d</i> &lt;p&gt;</p>",
            "a &amp; b 🏠 cd <p>",
        ),
        (
            "<article><p>See <a href=x>this</a>.<p><a href=y>A source",
            "See this.\n\nA source",
        ),
        (
            "<p>One<span hidden>x</span><span style='display: none'>y</span> two",
            "One two",
        ),
        ("<p>One <span class='ad'>Buy!</span>two", "One two"),
        ("<![if x]><![nonsense]><p>Kept &#" + "9" * 5000 + ";", "Kept \ufffd"),
        ("Just text <", "Just text <"),
        ("Q&A", "Q&A"),
        (f"<nav>{LINKS}</nav><footer>Legal</footer>", ""),
        (LINKS, ""),
    ],
)
def test_markup_edge_cases(html, text):
    assert extract_article_text(html) == text


@pytest.mark.parametrize("markup", ["<a ", "<!--", "</", "<?"])
def test_drops_unterminated_markup(markup):
    assert extract_article_text("<p>Kept" + markup * 100_000) == "Kept"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS.split(), "<p hidden>", "<a href>", "<i class>", " "]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert (
        all(block and block == " ".join(block.split()) for block in text.split("\n\n"))
        or not text
    )


def test_preserves_links_and_tables_within_article():
    table = "<table><tbody>" + "<tr><td>1<td>2" * 9 + "</table>"
    html = f"<div>{TITLE}<div>{LEAD}{table}{BODY}</div><div>{END}<p><a href=/>Source</a></div>"
    assert extract_article_text(html).split("\n\n") == [
        *BLOCKS[:3],
        *"12" * 9,
        *BLOCKS[3:],
        "Source",
    ]


def test_preserves_highlighted_code_and_link_adjacent_to_text():
    code = f"<div><pre>{'<span>x</span> ' * 9}</pre></div>"
    html = f"{TITLE}<section>{LEAD}{code}{BODY}</section><section>{END}<a href=/>Source</a>"
    assert extract_article_text(html).split("\n\n") == [
        *BLOCKS[:3],
        " ".join("x" * 9),
        *BLOCKS[3:],
        "Source",
    ]


def test_threshold_separates_clusters():
    assert cluster_threshold(np.array([5.0, 0.5, 1.0, 4.0, 6.0])) == 2.5
    assert cluster_threshold(np.array([5.0, 5.5, 6.0])) == 2.75


@pytest.mark.parametrize(
    ("step", "nothing", "builds"),
    [
        (
            "gaussian_smoothing",
            lambda values, _: values,
            ["a box per block", "a line amid links"],
        ),
        (
            "cluster_threshold",
            lambda _: 0.0,
            ["nameless clutter", "nameless remarks, untitled"],
        ),
    ],
)
def test_disabling_smoothing_or_threshold_breaks_extraction(
    monkeypatch, step, nothing, builds
):
    monkeypatch.setattr(html_extraction, step, nothing)
    assert ARTICLE not in [extract_article_text(PAGES[layout]) for layout in builds]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 0, 3, 20, 90, 700]), min_size=1, max_size=14))
def test_unlabelled_div_selection_matches_reference(sizes):
    """Each size is a div's character count, or 0 for a link. The title gets its own div too."""
    ratios = [math.log1p(1 / 2), *map(math.log1p, sizes)]
    smoothed = []
    for i in range(len(ratios)):
        window = range(max(i - 3, 0), min(i + 4, len(ratios)))
        weights = [math.exp(-((j - i) ** 2) / 2) for j in window]
        smoothed.append(fmean([ratios[j] for j in window], weights))
    centroids = (
        fmean(value for value in smoothed if value >= cutoff) for cutoff in smoothed
    )
    centroid = min(
        centroids,
        key=lambda c: sum(min(value, abs(value - c)) ** 2 for value in smoothed),
    )
    text_indices = [0, *(i for i, size in enumerate(sizes, 1) if size)]
    content_indices = [
        i for i in text_indices if smoothed[i] >= centroid / 2 or ratios[i] >= centroid
    ]

    texts = ["T", *(chr(ord("a") + i) * size for i, size in enumerate(sizes))]
    divs = (
        f"<div>{text or '<a href=/>link</a>'}</div>"
        for text in ["<h1>T</h1>", *texts[1:]]
    )
    expected = [
        texts[i]
        for i in text_indices
        if content_indices[0] <= i <= content_indices[-1] or not i
    ]
    assert extract_article_text("".join(divs)).split("\n\n") == expected


def test_edge_case_rows(spark):
    large_html = "<div>" * 5_000 + PARAGRAPHS * 2_000
    rows = [
        (1, None),
        (2, ""),
        (None, PAGES["semantic"]),
        (None, PAGES["semantic"]),
        (3, large_html),
    ]
    pages_df = make_docs_df(
        spark, [(*row, "old") for row in rows], "page_id long, html string, text string"
    )
    expected = [
        (1, ""),
        (2, ""),
        *[(None, ARTICLE)] * 2,
        (3, "\n\n".join(BLOCKS[1:] * 2_000)),
    ]
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
