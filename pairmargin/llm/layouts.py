"""Generate labelled training pages for the content model when a crawl has no manual labels.

Crawled pages that mark up their article are labelled automatically. Since they may all come from a
few templates, synthetic pages are also generated from randomized variants of common page layouts.
Their text is filler because the model uses structure, not language. Add manually labelled pages
for any site on which the model performs poorly.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, pmod, regexp_replace, xxhash64

from pairmargin.frames import create_local_df
from pairmargin.llm.batches import text_udf
from pairmargin.llm.columns import text_or_empty
from pairmargin.llm.dom import ARTICLE, ROLE_KEYWORDS, extract_article_blocks, parse

# Semantic HTML tags and typical boilerplate text, for the roles that have them.
_TAG_BY_ROLE = {
    "footer": "footer",
    "form": "form",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}
_BOILERPLATE_BY_ROLE = {
    "advert": "Sponsored",
    "footer": "© All rights reserved.",
    "form": "Subscribe",
    "notice": "We use cookies.",
}


def auto_label_pages(
    pages: DataFrame, n_pages: int = 100, html: str = "html"
) -> DataFrame:
    """Sample about ``n_pages`` pages and return ``html`` and main ``text`` for those with article markup.

    Each page is returned twice: unchanged, and with its semantic tags and attributes stripped, so
    that the model learns to find the article in pages without them.
    """

    def extract_articles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                "\n".join(extract_article_blocks(parse(page)))
                for page in batch.to_pylist()
            ]
        )

    is_sampled = pmod(xxhash64(html), lit(pages.count() + 1)) < n_pages
    sample_df = (
        pages.where(is_sampled).select(text_or_empty(html).alias("html")).distinct()
    )
    tag_pattern = f"(?i)(</?)(article|main|{'|'.join(_TAG_BY_ROLE.values())})(?=[\\s>])"
    attribute_pattern = r"""(?i)\s(class|id|itemprop|role)=("[^"<]*"|'[^'<]*'|[\w-]+)"""
    stripped_html = regexp_replace(
        regexp_replace("html", tag_pattern, "$1div"), attribute_pattern, ""
    )
    return (
        sample_df.withColumn("text", text_udf(extract_articles, "string")("html"))
        .where("text != ''")
        .select(explode(array("html", stripped_html)).alias("html"), "text")
    )


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` synthetic pages, each with its ``html`` and main ``text``."""
    pages = (
        _SyntheticPage(random.Random(f"{seed} {page_index}")).compose()
        for page_index in range(n_pages)
    )
    return create_local_df(spark, pages, "html string, text string")


class _SyntheticPage:
    """Builder for a random page whose sections use semantic tags, descriptive class names or neither."""

    def __init__(self, rng: random.Random):
        self._rng, self._blocks = rng, []
        self._style = rng.choices(["tags", "names", "bare"], [4, 3, 2])[0]
        self._marks_article = self._style != "bare"
        self._box = rng.choice(
            ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</table>"]
        )

    def compose(self) -> dict[str, str]:
        article = self._article()
        # Some pages use semantic markup only for the article.
        self._style = "bare" if self._chance(0.25) else self._style
        main_column = self._some("menu", "advert") + article
        main_column += self._some("extras", "advert", "comments", "comments", "form")
        if self._marks_article and self._chance(0.4):
            main_column = f"<main>{main_column}</main>"
        columns = self._rng.sample(
            [self._wrapped(main_column), self._some("sidebar", "sidebar")], 2
        )
        body = self._some("notice", "header", "menu", chance=0.6) + self._wrapped(
            "".join(columns)
        )
        body += self._some("form", "footer", "footer", "notice", chance=0.4)
        body = body.replace("</table><table>", "")
        return {
            "html": f"<body>{self._wrapped(body)}</body>",
            "text": "\n".join(self._blocks),
        }

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _words(self, max_words: int) -> str:
        """Generate up to ``max_words`` filler words, sometimes very few, unique to this block."""
        count = self._rng.randint(
            1, max_words if self._chance(0.8) else min(max_words, 4)
        )
        return " ".join(
            ["".join(self._rng.choices(string.ascii_lowercase, k=5))] * count
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(f"<div>{inner_html}</div>")
            if self._chance(0.3)
            else inner_html
        )

    def _marked(self, role: str, inner_html: str) -> str:
        tag = (
            _TAG_BY_ROLE | {ARTICLE: self._rng.choice(["article", "article", "main"])}
        ).get(role)
        if self._style == "bare":
            return self._box.format(inner_html)
        if self._style == "tags" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._rng.choice(["div", "div", "section"])
        return f'<{tag} class="{self._rng.choice(ROLE_KEYWORDS[role].split())}">{inner_html}</{tag}>'

    def _some(self, *roles: str, chance: float = 0.3) -> str:
        return "".join(self._furniture(role) for role in roles if self._chance(chance))

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(max_words)}</a>" for _ in range(self._rng.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _furniture(self, role: str) -> str:
        if role == "menu" or (role in ("extras", "sidebar") and self._chance(0.6)):
            heading = f"<h3>{self._words(3)}</h3>" * self._chance(0.4)
            return self._marked(role, heading + self._links(2 if role == "menu" else 8))
        if role == "header":
            tag = self._rng.choice(["h1", "a", "p"])
            site_name = f"<{tag}>{self._words(4)}</{tag}>"
            return self._marked(
                role, site_name + self._some("menu", "form", chance=0.5)
            )
        if role == "comments":
            template = self._rng.choice(
                ["<p>{1}</p>", "<div><b>{}</b><p>{}</div>", "<li>{1}</li>"]
            )
            if self._style == "tags" and self._chance(0.3):
                template = "<article><h4>{}</h4><p>{}</p></article>"
            max_words = 400 if self._marks_article else 30
            comment_indices = range(self._rng.randint(1, 6))
            inner_html = "".join(
                template.format(self._words(2), self._words(max_words))
                for _ in comment_indices
            )
            return self._marked(
                role, f"<h2>{self._words(2)}</h2>" * self._chance(0.5) + inner_html
            )
        text = f"{_BOILERPLATE_BY_ROLE.get(role, '') * self._chance(0.5)} {self._words(40)}"
        template = self._rng.choice(["{}", "<p>{}</p>", "<p>{} <a>more</a></p>"])
        return self._marked(
            role, template.format(text) + self._links(2) * self._chance(0.2)
        )

    def _content(self, tag: str, max_words: int) -> str:
        text = self._words(max_words)
        if self._chance(0.05):
            text += " " + self._rng.choice(list(_BOILERPLATE_BY_ROLE.values()))
        link_text = self._words(4) if self._chance(0.15) else ""
        self._blocks.append(f"{text} {link_text}".strip())
        inner_html = f"{text} <a>{link_text}</a>"
        return f"{inner_html}<br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"

    def _passage(self, tag: str, max_words: int) -> str:
        kind_weights = {"paragraph": 24, "list": 2, "table": 1, "other": 4, "inset": 3}
        (kind,) = self._rng.choices(list(kind_weights), kind_weights.values())
        if kind == "list":
            item_indices = range(self._rng.randint(1, 5))
            tag = self._rng.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self._content('li', 25) for _ in item_indices)}</{tag}>"
        if kind == "table":
            rows = (
                self._content(cell_tag, 4) + self._content(cell_tag, 9)
                for cell_tag in ("th", "td", "td")
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        if kind == "other":
            tag = self._rng.choice(
                ["h2", "h2", "h3", "h4", "blockquote", "pre", "figcaption"]
            )
            return self._content(tag, 8 if tag.startswith("h") else 40)
        if kind == "inset" and self._style != "bare":
            role = self._rng.choice(["advert", "extras", "form", "notice", "sidebar"])
            return self._furniture(role)
        return self._content(tag, max_words)

    def _article(self) -> str:
        heading_tags = ["h1"] * 6 + ["h2"]
        title = (
            self._content(self._rng.choice(heading_tags), 12)
            if self._chance(0.9)
            else ""
        )
        if self._style == "tags" and self._chance(0.2):
            title = f"<header>{title}{self._some('extras')}</header>"
        tag = self._rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        is_short = self._style != "bare" and self._chance(0.25)
        sections = []
        for _ in range(1 if is_short else self._rng.choice([1, 1, 2, 3])):
            passage_indices = range(
                self._rng.randint(1, 2) if is_short else self._rng.randint(2, 7)
            )
            sections.append(
                "".join(
                    self._passage(tag, 10 if is_short else 120) for _ in passage_indices
                )
            )
        template = self._rng.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        body = "".join(map(template.format, sections))
        if self._style != "bare":
            body += self._some("extras", "menu", "footer", "comments", chance=0.12)
        if not title.startswith("<header") and self._chance(0.15):
            return title + self._marked(ARTICLE, body)
        return self._marked(ARTICLE, title + body)
