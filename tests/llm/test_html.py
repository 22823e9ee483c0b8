"""Tests for HTML block parsing, CRF inference and main text extraction on unseen pages."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from strongroom.llm.corpus import read_table
from strongroom.llm.html.blocks import read_page
from strongroom.llm.html.crf import ChainModel, forward_backward
from strongroom.llm.html.extraction import (
    extract_main_text,
    fit_extractor,
    extract_page_text,
)
from strongroom.llm.html.features import block_features
from strongroom.llm.html.layouts import labelled_layout
from tests.llm.samples import EDGE_CASE_TEXTS, pages, prose, read_sample_rows
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    sample_dir,
)

A, B, C, NOISE = (f"{prose(30, seed)}." for seed in range(4))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/us">About</a></ul>'

# Synthetic pages whose main content is the title followed by the texts A, B and C.
UNSEEN_PAGES = [
    f"""<header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article><header><h1>Title</h1>
    </header><p>{A}<aside><p>{NOISE}</p></aside><p>{B}</p><div class="ad-banner">{NOISE}</div>
    <blockquote>{C}</blockquote><section id="comments"><h2>3 comments</h2>
    <article><p>{NOISE} {NOISE}
    </p></article></section></article></main><footer><p>{NOISE}</p></footer>""",
    f"""<body class="has-sidebar"><div id="cookieNotice"><p>{NOISE}</p><button>OK</button></div>
    <div class="topnav">{MENU}</div><div id="wrap"><div class="post"><h2>Title</h2>
    <div class="entry">
    <p>{A}</p><ul><li>{B}<li>{C}</ul></div></div><div class="sidebar"><h3>About</h3><p>{NOISE}</p>
    </div><div class="comment"><p>{NOISE}</p></div>
    <form><p>Leave a reply</p><input></form></div>""",
    f"""<div class="x1">{MENU}</div><div class="x2"><h1>Title</h1><div>{A}</div><div>{B}</div>
    <div>{C}</div></div><div class="x3">{MENU}</div><div class="x4">&copy; 2024 Somebody</div>""",
    f"<table><tr><td>{MENU}<td><h1>Title</h1><p>{A}<p>{B}<p>{C}<tr><td>{MENU} &copy; Us</table>",
    f"<h1>Title</h1><p>{A}</p><p hidden>{NOISE}</p><p>{B}</p><p>{C}</p>",
]

STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
TEASER = f'<article><h3><a href="/next">Next story</a></h3><p>{NOISE}</p></article>'
# Synthetic pages with the same article in malformed or misleading markup.
EDGE_CASE_PAGES = {
    "inline adverts": f"""<article><h1>Title</h1><p>{A}</p><span class="ad"><span>Ad</span>{NOISE}
        </span><p><span class="comment">{B}</span></p><ins class="adsbygoogle">{NOISE}</ins>
        <p>{C}""",
    "custom elements": f"""<site-header>{NOISE}</site-header><cookie-banner>{NOISE}</cookie-banner>
        <main>{STORY}<comment-list><p>{NOISE}</p></comment-list></main>""",
    "hidden inline": f"""<article><h1>Title</h1><p>{A}<a hidden href="/">{NOISE}</a></p>
        <p><img hidden>{B}<em style="display:none">{NOISE}</p><p>{C}</p></article>""",
    "hidden until loaded": f'<html hidden><body style="display:none"><article>{STORY}</article>',
    "media fallback": f"<article>{STORY}<video><source src=a>{NOISE}</video></article>",
    "glued names": f"""<div id="maincontent">{STORY}<div class="commentlist"><p>{NOISE}</p></div>
        <div class="adbox"><p>{NOISE}</p></div><div class="sitefooter"><p>{NOISE}</p></div>
        </div>""",
    "topic classes": f"""<article class="post tag-social category-legal has-comments">{STORY}
        </article><div id="comments">{f"<p>{NOISE}" * 9}</div>""",
    "teasers": f"<main><article>{STORY}</article><div>{TEASER * 2}</div></main>",
    "open select": f"<form><select><option>a<option>b</form><article>{STORY}</article>",
    "open svg": f'<div class="logo"><svg><path d="x"></div><article>{STORY}</article>',
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(read_table(spark, sample_dir("sf0.001"), "pages"))


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p> a\n<b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt; <p>d<br>e</p>f &amp",
            ["a bc &A<p>", "d e", "f &"],
        ),
        (
            '<title>t</title><p>a<script>"</p>"</script><!-- <p>x --><style>p{}</style>b',
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p><svg><title>x</svg><svg/>e",
            [*"abcde"],
        ),
        (f"<![odd]>a<p>&#{'9' * 5000};<p>b<a href='cut", ["a", "�", "b"]),
        (
            '<p>a<span style="display:none"><span>x</span>y</span>b<br> <br>c<p hidden>z',
            ["ab", "c"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "unseen", "unclosed", "broken", "hidden", "deep"],
)
def test_read_page_returns_visible_text_blocks(page, texts):
    assert [block.text for block in read_page(page).blocks] == texts


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(1, 8)] * 5:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        paths = list(product((0, 1), repeat=length))
        potentials = np.exp(
            [
                scores @ path + sum(map(transitions.item, pairwise(path)))
                for path in paths
            ]
        )
        weights = {str(n): score for n, score in enumerate(scores.tolist())}
        chain_model = ChainModel(weights, transitions.tolist())
        assert (
            tuple(chain_model.viterbi([[str(n)] for n in range(length)]))
            == paths[potentials.argmax()]
        )

        marginals, expected_counts = forward_backward(
            np.tile(scores, 2), transitions, np.array([length, length])
        )
        zero_to_one_counts = [list(pairwise(path)).count((0, 1)) for path in paths]
        assert marginals[length:] == pytest.approx(
            potentials @ np.array(paths) / potentials.sum()
        )
        assert expected_counts[0, 1] == pytest.approx(
            2 * potentials @ zero_to_one_counts / potentials.sum()
        )


def test_labels_do_not_leak_into_features():
    page = labelled_layout(1)
    unlabelled_page = re.sub(r' data-block-label="\w+"', "", page)
    assert block_features(read_page(page)) == block_features(read_page(unlabelled_page))


def test_block_accuracy_on_held_out_layouts(model):
    is_correct = []
    for seed in range(10**6, 10**6 + 300):
        page = read_page(labelled_layout(seed))
        predictions = model.viterbi(block_features(page))
        is_correct += [
            label == (block.element.label == "main")
            for block, label in zip(page.blocks, predictions)
        ]
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize(
    "page", UNSEEN_PAGES, ids="elements classes divs table plain".split()
)
def test_extracts_article_from_unseen_layouts(model, page):
    assert extract_page_text(page, model).split("\n") == ["Title", A, B, C]


@pytest.mark.parametrize("name", EDGE_CASE_PAGES)
def test_extracts_article_from_edge_case_markup(model, name):
    assert extract_page_text(EDGE_CASE_PAGES[name], model).split("\n") == [
        "Title",
        A,
        B,
        C,
    ]


def test_extracts_exact_articles_from_held_out_sample_pages(spark, model):
    def build_expected_row(row):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        return row["page_id"], row["url"], "\n".join(filter(None, lines))

    result_df = extract_main_text(
        read_table(spark, sample_dir("sf0.1"), "pages"), model
    )
    assert_rows_equal(
        result_df, map(build_expected_row, read_sample_rows("sf0.1", "pages"))
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_training_and_extraction_handle_edge_case_pages(spark):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        (None, "u", A, A),
        *[(4, "u", f"<article>{EDGE_CASE_TEXTS[-1]}", EDGE_CASE_TEXTS[-1])] * 2,
        (5, "u", "<article>" + f"<p>{A}" * 5000, "\n".join([A] * 5000)),
    ]
    pages_df = pages(spark, (case[:3] for case in cases))
    result_df = extract_main_text(pages_df, fit_extractor(pages_df))
    assert_rows_equal(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_training_on_manual_labels_only_redefines_main_text(spark):
    page = f'<article><p>{A}</p></article><footer data-block-label="main">{B}</footer>'
    footer_model = fit_extractor(
        pages(spark, [(n, "u", page) for n in range(5)]), layouts=0
    )
    assert (
        extract_page_text(
            f"<article><p>{B}</p></article><footer>{C}</footer>", footer_model
        )
        == C
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = pages(spark, [])
    assert (
        collect_sorted_rows(
            extract_main_text(empty_df, fit_extractor(empty_df, layouts=20))
        )
        == []
    )
