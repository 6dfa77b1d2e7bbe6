from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairmargin.errors import InputError
from pairmargin.llm.dom import parse
from pairmargin.llm.layouts import generate_synthetic_pages, auto_label_pages
from pairmargin.llm.main_text import Forest, fit_content_model
from tests.llm.samples import generate_text, table

PAGES_SCHEMA = "html string, text string"

# Synthetic page layouts, written independently of the model's training layouts.
LAYOUTS = [
    "<header><h1>Site</h1><p>{short}</header><nav>{links}</nav><div class='cookie-bar'>{short}"
    "<button>OK</button></div><main><article>{title}{body}</article><section id=comments><h2>3"
    " comments</h2><article class=comment><div class=content><p>{long}</div></article></section>"
    "</main><aside><p>{long}</aside><form><label>Mail<input></label></form>"
    "<footer>{short}</footer>",
    "<div id=top>{links}</div><div class='wrap has-sidebar'><div class=post>{title}<div class="
    "entry-content>{body}<div class=adSlot>{short}</div></div><div class=share-bar>{links}</div>"
    "<ol class=comment-list><li><p>{long}<li><p>{short}</ol></div>"
    "<div id=sidebar>{long}</div></div>",
    "<form id=page><div role=navigation>{links}</div><div role=main>{title}{body}<aside>{short}"
    "</aside><p hidden>{short}</p></div><div role=contentinfo><p>{long}</div></form>",
    "<table><tr><td>{links}<td>{title}{body}<tr><td>&copy; {short}</table>",
    "<div class=c1>{links}</div><div class=c2><div class=c3>{title}{body}</div><div class=c4>"
    "<h3>More</h3>{links}</div></div><div class=c5>&copy; {short}</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_synthetic_pages(spark))


def extract_text_blocks(html):
    return [node.text for node in parse(html) if node.text]


def test_marginals_match_brute_force_enumeration():
    feature_ids, rng = {}, np.random.default_rng(0)
    page = parse("<div><p>a<p>b<br>c</div>d")
    forest = Forest(
        [page], lambda feature: feature_ids.setdefault(feature, len(feature_ids))
    )
    weights = rng.normal(0, 0.4, len(feature_ids))
    edge_weights = rng.normal(size=(2, 2, 2))
    labellings = np.array(list(product((0, 1), repeat=len(page))))
    edge_scores = edge_weights[
        forest.is_text, labellings[:, forest.parent], labellings
    ][:, 1:]
    potentials = np.exp(
        labellings @ weights[forest.features].sum(axis=1) + edge_scores.sum(axis=1)
    )
    node_marginals, _ = forest.marginals(weights, edge_weights)
    assert node_marginals[:, 1] == pytest.approx(
        potentials @ labellings / potentials.sum()
    )


def test_extracts_articles_of_any_length_from_unseen_layouts(spark, model):
    boilerplate = {
        "short": generate_text("s", 9),
        "long": generate_text("l", 400),
        "links": "<a>one</a> <a>two</a>",
    }
    pages = []
    for layout, lengths in product(LAYOUTS, [(40,), (70, 1, 30, 2), (90, 3) * 400]):
        blocks = [generate_text(n, length) for n, length in enumerate(lengths)] + [
            "All rights reserved."
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks)
        html = layout.format(title="<h1>The title</h1>", body=body, **boilerplate)
        pages.append((html, "\n".join(["The title", *blocks])))
    for text, extracted in (
        table(spark, pages, PAGES_SCHEMA)
        .select("text", model.main_text("html"))
        .collect()
    ):
        assert extracted == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=main><header><h1>Site</h1></header><article>{story}</article></div>",
        "<aside><article><h1>Teaser</h1><p>{other}</article></aside><article>{story}</article>",
        "<div class='layout sidebar-right'><article>{story}</article><aside>{other}</aside></div>",
        "<article>{story}</article><div><h3>Comments</h3><div><p>{other}</div></div>",
        "<nav><a>unclosed menu</a><article>{story}</article><footer>{other}",
    ],
)
def test_extracts_article_despite_misleading_markup(model, layout):
    blocks = ["Title", generate_text("story", 60), "The end."]
    article = "<h1>{}</h1><p>{}<p>{}".format(*blocks)
    (scored_blocks,) = model.score_blocks(
        [layout.format(story=article, other=generate_text("other", 200))]
    )
    assert [text for text, probability in scored_blocks if probability >= 0.5] == blocks


def test_auto_labels_pages_with_single_article_element(spark):
    semantic_html = (
        '<nav>menu</nav><article><p>story<div class="ad">buy</div></article>'
    )
    ineligible = [None, "<p>unmarked", "<article>a</article><article>b</article>"]
    labelled_df = auto_label_pages(
        table(
            spark, [(html, "") for html in (semantic_html, *ineligible)], PAGES_SCHEMA
        )
    )
    generic_html = "<div>menu</div><div><p>story<div>buy</div></div>"
    assert sorted(labelled_df.collect()) == [
        (generic_html, "story"),
        (semantic_html, "story"),
    ]


def test_model_learns_main_content_from_labels(spark):
    pages = [
        (
            f"<p>{generate_text(n, 30)}<aside>{generate_text(-n, 5)}</aside>",
            generate_text(-n, 5),
        )
        for n in range(1, 9)
    ]
    inverted_model = fit_content_model(
        table(spark, [*pages, (None, "x"), ("<p>x", None)], PAGES_SCHEMA)
    )
    (_, paragraph_score), (_, aside_score) = inverted_model.score_blocks([pages[0][0]])[
        0
    ]
    assert paragraph_score < 0.1 and aside_score > 0.9
    with pytest.raises(InputError):
        fit_content_model(table(spark, [], PAGES_SCHEMA))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->x",
            ["x"],
        ),
        (
            "<p><b>one\n two<br><p>th<i>re</i>e &amp;amp; &#233;&nbsp;",
            ["one two", "three &amp; é"],
        ),
        (
            "</div></p>a<ul><li>b<li>c</ul>d<div style='display: none'><p>e</div>",
            list("abcd"),
        ),
        ("<p>a <button><div>b</div></button>c &#" + "9" * 5000 + ";", ["a c \ufffd"]),
    ],
)
def test_html_parsing_matches_browser_behavior(html, blocks):
    assert extract_text_blocks(html) == blocks


FRAGMENTS = "< > </ <![ <!-- & <p> </p> <li> <td> <tr> <a> </a> <h1> <main> <svg> <br> x".split()


@settings(deadline=None)
@given(
    fragments=st.lists(
        st.sampled_from([*FRAGMENTS, "<b class=ad>", "</b>", "<p hidden>"])
    )
)
def test_malformed_html_yields_valid_probabilities(model, fragments):
    (blocks,) = model.score_blocks(["".join(fragments)])
    assert all(0 <= probability <= 1 + 1e-9 for _, probability in blocks)


def test_handles_null_empty_duplicate_and_deeply_nested_pages(spark, model):
    article = generate_text("deep", 80)
    pages = [(None, ""), ("", ""), ("<nav><a>home</a></nav>", "")] * 2
    pages.append(("<div>" * 5000 + f"<article><p>{article}", article))
    rows = (
        table(spark, pages, PAGES_SCHEMA)
        .select("text", model.main_text("html"))
        .collect()
    )
    assert len(rows) == len(pages) and all(
        text == extracted for text, extracted in rows
    )
    assert (
        table(spark, [], PAGES_SCHEMA).select(model.main_text("html")).collect() == []
    )
