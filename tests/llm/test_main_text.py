"""Test article extraction: the parser on fixed cases, the network against a reference LSTM, the model on unseen pages.

All pages, comments and adverts are synthetic, and some are deliberately malformed.
"""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_words, table
from zonesift.llm import main_text, page_examples
from zonesift.llm.main_text import STATE_SIZE, Labeller
from zonesift.llm.page_blocks import page_blocks
from zonesift.llm.page_examples import (
    generate_synthetic_page,
    labels_from_markup,
    build_labelled_examples,
    strip_semantic_markup,
)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("", []),
        ("plain &amp; simple &lt;p&gt; &#233;&nbsp;&copy", ["plain & simple <p> é ©"]),
        ("<p> a\n\t<b>b</b>c<br>d <p><p>e</div>f", ["a bc d", "e", "f"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p>a<span hidden>b<span>c</span>d</span>e<div style="display: none"><p>f</div>g',
            ["ae", "g"],
        ),
        ("<p>a <button>Go</button>b<svg><text>c</text></svg> d", ["a b d"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<![if old]><p>1 < 2<![odd]> 3<a href='cut", ["1 < 2 3"]),
        (
            "<p>a &# b &#x; c<p>d &#" + "9" * 5000 + "; e",
            ["a &# b &#x; c", "d \ufffd e"],
        ),
    ],
    ids=range(9),
)
def test_parses_page_into_text_blocks(page, texts):
    assert page_blocks(page).texts == texts


def test_dom_path_deduplicates_tags_and_class_tokens():
    marks = page_blocks(
        '<div id="topNav"><div class="nav-bar"><p>a</div>b</div><p>c'
    ).marks
    assert marks == [
        (".bar", 0, 1),
        (".nav", 0, 2),
        (".top", 0, 2),
        ("<div", 0, 2),
        ("<p", 0, 1),
        ("<p", 2, 3),
    ] + [
        ("=div", 1, 2),
        ("=p", 0, 1),
        ("=p", 2, 3),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-=\"' a1\x00",
                "<p",
                "</p>",
                "<li>",
                "<svg>",
                "<script>",
                " hidden",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    blocks = page_blocks("".join(fragments))
    assert all(text and text == " ".join(text.split()) for text in blocks.texts)
    assert len(blocks.shapes) == len(blocks.texts)


def test_derives_labels_from_semantic_markup():
    page = "<main><p>a<article><header><h1>b</h1></header><p>c<aside>d</aside></article></main>"
    comment = '<div id="comments"><article>e</article></div>'
    assert labels_from_markup(page_blocks(page + comment)) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert labels_from_markup(page_blocks(f"<p>a<main>b{comment}</main>")) == [
        False,
        True,
        False,
    ]
    assert labels_from_markup(page_blocks(strip_semantic_markup(page))) == []


@pytest.fixture(scope="module")
def random_network() -> tuple[Labeller, main_text._Batch, np.ndarray]:
    pages, labels = zip(
        *[
            generate_synthetic_page(1),
            ("", []),
            generate_synthetic_page(2),
            ("one block", [True]),
        ]
    )
    parsed = list(map(page_blocks, pages))
    rng = np.random.default_rng(0)
    model = Labeller.untrained(np.unique(main_text._hash_mark_names(parsed[0])), rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape) for name, values in model.weights.items()
    }
    return (
        Labeller(model.names, weights),
        main_text._Batch.of(parsed, model.names),
        np.concatenate(labels),
    )


def test_forward_pass_matches_per_page_reference_lstm(random_network):
    (model, batch, _), expected = random_network, []
    actual = model.forward(batch)
    weights = model.weights

    def run_lstm(blocks: np.ndarray, direction: int) -> list[np.ndarray]:
        cell = np.zeros(STATE_SIZE)
        hidden_states = [np.zeros(STATE_SIZE)]
        for block in blocks:
            gates = (
                block @ weights["input"][direction]
                + hidden_states[-1] @ weights["recurrent"][direction]
            )
            *gate_logits, candidate = np.split(
                gates + weights["gate_bias"][direction, 0], 4
            )
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-np.array(gate_logits))
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden_states.append(output_gate * np.tanh(cell))
        return hidden_states[1:]

    for page in np.split(actual.inputs, batch.bounds[1:-1]):
        for features in zip(run_lstm(page, 0), run_lstm(page[::-1], 1)[::-1], page):
            expected.append(
                1
                / (
                    1
                    + np.exp(
                        -np.concatenate(features) @ weights["output"]
                        - weights["bias"][0]
                    )
                )
            )
    assert actual.scores == pytest.approx(expected)


def test_gradients_match_finite_differences(random_network):
    model, batch, labels = random_network
    rng = np.random.default_rng(1)
    for name, gradient in model.gradients(batch, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        perturbed = (
            Labeller(
                model.names, model.weights | {name: model.weights[name] + sign * delta}
            )
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(np.abs(1 - labels - net.forward(batch).scores)).sum()
            for net in perturbed
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


@pytest.fixture(scope="module")
def extract(spark):
    """Return a text extractor trained only on synthetic pages, as happens when the corpus is empty."""
    model = main_text.train_labeller(
        build_labelled_examples(spark.createDataFrame([], "html string"))
    )

    def extract(pages: list[str | None]) -> list[str]:
        extracted = table(spark, list(enumerate(pages))).select(
            main_text.extract_main_text(model, col("text"))
        )
        return [text for text, in extracted.collect()]

    return extract


PARAGRAPHS = [
    "The harbour council voted on Monday to rebuild the northern pier, which the storms of last winter left unsafe.",
    "Work is to begin in spring and take two years, during which the ferries will leave from the old fish market.",
    "Not everyone is pleased. Several traders fear that the crowds will stay away for good once they are used to it.",
]
NEWS_PAGE = """<!DOCTYPE html><html><head><title>Pier | The Gazette</title></head><body class="has-sidebar">
<div class="cookie-banner"><p>We use cookies to improve your experience.</p><button>Accept</button></div>
<header><h1>The Gazette</h1><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav></header>
<div class="layout"><main><article><h1>Pier to be rebuilt</h1><p>{0}</p>{advert}<p>{1}</p><h2>Doubts</h2><p>{2}</p>
</article><section id="comments"><h3>2 comments</h3>
<div class="comment"><b>reader1</b><p>{2}</p></div><div class="comment"><b>reader2</b><p>About time.</p></div>
</section></main><aside><h3>Most read</h3><ul><li><a href="/a">Bus fares rise again</a></li></ul></aside></div>
<form><label>Subscribe to our newsletter</label><input></form><footer><p>&copy; The Gazette</p></footer></body></html>
"""
ARTICLE = "\n\n".join(["Pier to be rebuilt", *PARAGRAPHS[:2], "Doubts", PARAGRAPHS[2]])


def test_identical_paragraph_is_kept_in_article_and_dropped_in_comments(extract):
    with_advert = NEWS_PAGE.format(
        *PARAGRAPHS,
        advert='<div class="inlineAd"><p>Boats at half price today.</p></div>',
    )
    without_semantic_markup = strip_semantic_markup(
        NEWS_PAGE.format(*PARAGRAPHS, advert="")
    )
    assert extract([with_advert, without_semantic_markup]) == [ARTICLE] * 2


def test_accuracy_on_held_out_layouts(extract):
    pages = [
        generate_synthetic_page(page_examples.NUM_SYNTHETIC_PAGES + i)
        for i in range(400)
    ]
    expected = [
        "\n\n".join(
            text for text, label in zip(page_blocks(page).texts, labels) if label
        )
        for page, labels in pages
    ]
    assert (
        np.mean(
            [a == b for a, b in zip(extract([page for page, _ in pages]), expected)]
        )
        > 0.9
    )


def test_handles_edge_case_pages(extract):
    paragraphs = [
        " ".join(generate_words(seed, 1 + seed % 40)) + "." for seed in range(20_000)
    ]
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    nested_page = "<div>" * 20_000 + f"<article><p>{PARAGRAPHS[0]}"
    pages = [
        None,
        "",
        " \n",
        "<script>1</script>",
        "<nav><a href=/>Home</a></nav>",
        PARAGRAPHS[0],
        nested_page,
    ]
    assert (
        extract([*pages, long_page, long_page])
        == [""] * 5 + [PARAGRAPHS[0]] * 2 + ["\n\n".join(paragraphs)] * 2
    )
    assert extract([]) == []


def test_extracted_text_matches_article_element_for_sample_pages(
    spark, samples, tmp_path
):
    def get_article_text(page: str | None) -> str:
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    rows = [
        tuple(row.values())
        for row in parquet.read_table(samples / "sf0.1/pages.parquet").to_pylist()
    ]
    rows += [rows[0], (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns = dict.fromkeys(("text", "n_chars", "draw", "labels"), lit(0))
    pages.withColumns(conflicting_columns).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, url, text, len(text))
        for page_id, url, page in rows
        for text in [get_article_text(page)]
    ]
    actual = main_text.extracted_articles(spark, str(tmp_path)).collect()
    assert len(rows) > 10 * page_examples.SAMPLE_PAGES
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_training_rejects_label_count_mismatch(spark):
    with pytest.raises(PythonException, match="one label per block"):
        main_text.train_labeller(
            spark.createDataFrame(
                [("<p>a<p>b", [True])], "html string, labels array<boolean>"
            )
        )
