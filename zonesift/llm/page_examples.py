"""Generate labelled training pages for the block classifier without manual annotation.

Many pages identify their article with semantic markup, from which labels can be derived. A copy of each such page with
that markup stripped teaches the model to recognise articles without it. Since a corpus may use only a few templates,
synthetic pages cover other common layouts: sidebars, notices, inline adverts and comment threads.
"""

import operator
import random
import re
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from zonesift.llm.page_blocks import Blocks, page_blocks

# Maximum number of pages sampled from the corpus, and maximum size of each in bytes.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES = 200, 1 << 18
NUM_SYNTHETIC_PAGES = 1600

# Boilerplate type -> (HTML tags, class name keywords, typical text).
BOILERPLATE = {
    "header": (
        "header",
        "header masthead banner topbar branding",
        "Home About Contact Skip to content Sign in",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toc",
        "Menu Next Previous Page",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail complementary related recommended",
        "Related posts Read more",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert dialog popup modal",
        "We use cookies Accept privacy",
    ),
    "advert": (
        "",
        "ad ads advert advertisement sponsor sponsored promo",
        "Advertisement Sponsored Buy now Offer",
    ),
    "form": (
        "form search",
        "form search login signup subscribe newsletter",
        "Subscribe to our newsletter Your email",
    ),
    "sharing": (
        "",
        "share sharing social tags",
        "Share this article Follow us Print Tags",
    ),
    "comments": (
        "",
        "comment comments reply replies respond discussion",
        "Comments Leave a Reply said: days ago",
    ),
    "footer": (
        "footer",
        "footer foot contentinfo copyright legal colophon",
        "© All rights reserved. Terms Imprint",
    ),
}
# Tags that identify a page's article, most specific first.
ARTICLE_TAG_PREFIXES = ("<article", "<main")

_EXAMPLE_SCHEMA = pa.schema({"html": pa.string(), "labels": pa.list_(pa.bool_())})
_SEMANTIC_TAGS = " ".join(
    ["article main", *(tags for tags, _, _ in BOILERPLATE.values())]
).split()
# Unicode private-use character that marks article blocks during page generation.
_ARTICLE_SENTINEL = "\ue000"


def build_labelled_examples(
    pages: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    num_synthetic: int = NUM_SYNTHETIC_PAGES,
) -> DataFrame:
    """Return ``(html, labels)``, one label per block, for a sample of ``pages`` plus ``num_synthetic`` synthetic pages.

    Sampling by content hash deduplicates pages and is independent of row order. Pages that are null, oversized or
    have no article markup are skipped.
    """
    spark = pages.sparkSession
    html = col("html").cast("string")
    has_article_tag = reduce(operator.or_, map(html.contains, ARTICLE_TAG_PREFIXES))
    eligible_df = pages.where(
        (octet_length(html) <= SAMPLE_PAGE_BYTES) & has_article_tag
    )
    hashed_df = eligible_df.select(html.alias("html"), xxhash64(html).alias("draw"))
    sample_keys_df = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    sample_df = (
        hashed_df.join(broadcast(sample_keys_df), "draw")
        .groupBy("draw")
        .agg(make_valid_utf8(F.min("html")).alias("html"))
    )
    with_seeds_df = sample_df.unionByName(
        spark.range(num_synthetic).toDF("draw"), allowMissingColumns=True
    )
    return with_seeds_df.mapInArrow(
        _generate_examples, "html string, labels array<boolean>"
    )


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for seed, html in zip(batch["draw"].to_pylist(), batch["html"].to_pylist()):
            if html is None:
                html, labels = generate_synthetic_page(seed)
                examples.append({"html": html, "labels": labels})
            elif any(labels := labels_from_markup(blocks := page_blocks(html))):
                variants = (
                    candidate
                    for candidate in (html, strip_semantic_markup(html))
                    if page_blocks(candidate).texts == blocks.texts
                )
                examples += (
                    {"html": variant, "labels": labels} for variant in variants
                )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)


def labels_from_markup(blocks: Blocks) -> list[bool]:
    """Return whether each block is inside the article and outside boilerplate. The article's header counts as content."""

    def build_mask(names: set[str]) -> np.ndarray:
        mask = np.zeros(len(blocks.texts), bool)
        for name, start, end in blocks.marks:
            mask[start:end] |= name in names
        return mask

    specs = [spec for kind, spec in BOILERPLATE.items() if kind != "header"]
    tags = {f"<{tag}" for spec in specs for tag in spec[0].split()}
    is_boilerplate = build_mask(
        tags | {f".{keyword}" for spec in specs for keyword in spec[1].split()}
    )
    return next(
        filter(
            any,
            (
                (build_mask({prefix}) & ~is_boilerplate).tolist()
                for prefix in ARTICLE_TAG_PREFIXES
            ),
        ),
        [],
    )


def strip_semantic_markup(html: str) -> str:
    """Replace semantic tags with ``div`` and remove ``class``, ``id``, ``role`` and ``itemprop`` attributes."""
    stripped_html = re.sub(
        r"""(?i)\s(?:class|id|role|itemprop)=(?:"[^"]*"|'[^']*')""", "", html
    )
    return re.sub(
        rf"(?i)<(/?)(?:{'|'.join(_SEMANTIC_TAGS)})(?=[\s>])", r"<\1div", stripped_html
    )


def generate_synthetic_page(seed: int) -> tuple[str, list[bool]]:
    """Return the HTML of a page with random text and layout, and labels marking its article blocks."""
    html = _PageGenerator(seed).page()
    return html.replace(_ARTICLE_SENTINEL, ""), [
        _ARTICLE_SENTINEL in text for text in page_blocks(html).texts
    ]


class _PageGenerator(random.Random):
    """Generates one random page. As on real sites, all, most or none of its sections use semantic markup."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self._naming = self.choice([1, 1, 0.7, 0, 0])
        self._vocabulary = [
            "".join(self.choices(string.ascii_lowercase, k=2 + i % 8))
            for i in range(64)
        ]

    def page(self) -> str:
        article = self._article() if self.random() < 0.95 else ""
        if self.random() < 0.06:
            return article
        before_main = self._some(
            ["notice", "header", "menu", "advert", "form", "sidebar"], 0.5
        )
        after_article = self._some(
            ["sharing", "advert", "sidebar", "form"], 0.2
        ) + self._some(["comments"], 0.5)
        after_main = self._some(
            ["comments", "sidebar", "advert", "form", "menu", "footer", "notice"], 0.4
        )
        main_content = self._some(["menu", "advert"], 0.15) + article + after_article
        if self.random() < 0.5:
            main_content = self._named("main", "main content primary", main_content)
        body = before_main + main_content + after_main
        # Some sites put a boilerplate class name on the whole page, or wrap it in a form.
        return (
            self._named("form", "sidebar nav header", body)
            if article and self.random() < 0.08
            else self._box(body)
        )

    def _article(self) -> str:
        headline = f"<h1>{_ARTICLE_SENTINEL}{self._words(1, 12)}</h1>"
        parts = [
            self.choice(
                [headline] * 4
                + [f"<header>{headline}</header>", headline.replace("h1>", "h2>"), ""]
            )
        ]
        tag = self.choice(["p"] * 7 + ["div"])
        for section_index in range(self.choice([1, 1, 1, 2, 3, 6])):
            level = self.randint(2, 4)
            section = (
                f"<h{level}>{_ARTICLE_SENTINEL}{self._words(1, 8)}</h{level}>"
                if section_index
                else ""
            )
            for _ in range(self.choice([1, 1, 2, 3, 5, 12])):
                section += f"<{tag}>{_ARTICLE_SENTINEL}{self._prose()}</{tag}>"
                if self.random() < 0.15:
                    section += self._insert()
                section += self._some(
                    ["advert", "sidebar", "form", "notice", "menu"], 0.02, named=True
                )
            parts.append(
                self.choice(["{}"] * 5 + ["<section>{}</section>"]).format(section)
            )
        if self.random() < 0.3:
            parts[1:] = [self._named("", "body text content", "".join(parts[1:]))]
        article = "".join(parts) + self._some(
            ["sharing", "footer", "comments"], 0.12, named=True
        )
        return (
            article
            if self.random() < 0.1
            else self._named("article", "article post entry story content", article)
        )

    def _insert(self) -> str:
        """Generate a list, blockquote, code block, figure or table to embed in the article."""
        outer_tag, inner_tag = self.choice(
            [
                ("ul", "li"),
                ("ol", "li"),
                ("dl", "dd"),
                ("blockquote", "p"),
                ("figure", "figcaption"),
                ("table", "td"),
            ]
            + [("span", "blockquote"), ("span", "pre"), ("table", "th"), ("dl", "dt")]
        )
        num_items = self.randint(1, 5)
        row_prefix = "<tr>" * (outer_tag == "table")
        items = (
            f"{row_prefix}<{inner_tag}>{_ARTICLE_SENTINEL}{self._words(1, self.choice([3, 25]))}</{inner_tag}>"
            for _ in range(num_items)
        )
        return f"<{outer_tag}>{''.join(items)}</{outer_tag}>"

    def _some(self, kinds: list[str], probability: float, named: bool = False) -> str:
        return "".join(
            self._furniture(kind, named)
            for kind in kinds
            if self.random() < probability
        )

    def _furniture(self, kind: str, named: bool) -> str:
        tags, class_names, sample_text = BOILERPLATE[kind]
        phrase = (
            " ".join(self.choices(sample_text.split(), k=3))
            if self.random() < 0.5
            else self._words(1, 6)
        )
        level = self.randint(1 if kind == "header" else 2, 4)
        title = self.choice(["", "", f"<h{level}>{phrase}</h{level}>"])
        if kind == "comments":
            semantic_templates = (
                ["<article>{}</article>", '<div class="comment">{}</div>', "{}"]
                if self._naming
                else []
            )
            template = self.choice(
                ["<div>{}</div>", "<div>{}</div>", "<li>{}</li>", *semantic_templates]
            )
            author_template = self.choice(
                ["", "<div>{}</div>", "<b>{}</b>", "<p><a href=u>{}</a></p>"]
            )
            comments = (
                f"{author_template.format(self._words(1, 3))}<p>{self._prose()}</p>"
                for _ in range(self.randint(1, 6))
            )
            named |= template == "{}"
            content = "".join(map(template.format, comments))
        elif self.random() < (0.85 if kind == "menu" else 0.35):
            outer_tag, template = self.choice(
                [
                    ("ul", "<li>{}"),
                    ("ol", "<li>{}"),
                    ("span", "{} | "),
                    ("div", "<p>{}"),
                ]
            )
            links = (
                template.format(f"<a href=u>{self._words(1, 4)}</a>")
                for _ in range(self.randint(1, 8))
            )
            content = f"<{outer_tag}>{''.join(links)}</{outer_tag}>"
        else:
            template = self.choice(["{} ", "<p>{}</p>"])
            lines = [
                f"{phrase} {self._words(0, 12)}.",
                *(self._prose() for _ in range(self.choice([0, 0, 0, 1, 3]))),
            ]
            content = "".join(map(template.format, lines))
        return self._named(tags, class_names, self._box(title + content), named)

    def _named(
        self, tags: str, class_names: str, content: str, force_semantic: bool = False
    ) -> str:
        """Wrap ``content`` in a semantic tag, an element with a descriptive class name, or a generic container."""
        if not force_semantic and self.random() >= self._naming:
            templates = ["<div>{}</div>"] * 4 + [
                "<section>{}</section>",
                "<table><tr><td>{}</td></tr></table>",
            ]
            return self.choice(templates).format(content)
        if tags and self.random() < 0.5:
            return "<{0}>{1}</{0}>".format(self.choice(tags.split()), content)
        tag = self.choice(
            ["div", "div", "div", "section", "div" if "<" in content else "p"]
        )
        class_prefix = self.choice(
            ["", "", "", "", "site-", "main-", "post-", "article-", "content-"]
        )
        return f'<{tag} class="{class_prefix}{self.choice(class_names.split())}">{content}</{tag}>'

    def _box(self, content: str) -> str:
        class_name = self.choice(
            [
                "",
                "container",
                "wrapper",
                "inner",
                "row",
                "page",
                "content",
                "body",
                "text",
            ]
        )
        return (
            f'<div class="{class_name}">{content}</div>'
            if self.random() < 0.25
            else content
        )

    def _prose(self) -> str:
        link = f" <a href=u>{self._words(1, 4)}</a>" * (self.random() < 0.15)
        return (
            self._words(1, self.choice([4, 30, 80, 150]))
            + link
            + self.choice([".", ".", ".", ".", "?", ":", ""])
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(self._vocabulary, k=self.randint(min_words, max_words))
        )
