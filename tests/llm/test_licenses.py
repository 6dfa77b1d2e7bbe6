import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pairmargin.llm import licenses
from pairmargin.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pairmargin.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.samples import generate_text, table

FILES_SCHEMA = "doc_id long, repository string, path string, text string"


def make_source_with_header(notice: str) -> str:
    """Return a synthetic source file with the notice in a line-wrapped header comment."""
    lines = [
        "Copyright (c) 2020 Ada Example. All rights reserved.",
        "",
        *textwrap.wrap(notice),
    ]
    return "".join(f" * {line}\n" for line in lines) + "\n" + generate_text("code", 300)


def test_detects_every_template_in_wrapped_header(spark):
    notices = [
        (name, text) for name, variants in TEMPLATES.items() for text in variants
    ]
    notices += [(name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES]
    files = [
        (n, name, "a.c", make_source_with_header(text))
        for n, (name, text) in enumerate(notices)
    ]
    rows = scan_licenses(table(spark, files, FILES_SCHEMA)).collect()
    assert len(rows) == len(files)
    assert [row for row in rows if row.license != row.repository] == []


def test_file_uses_own_notice_or_inherits_nearest_license_file(spark):
    trailing_notice = generate_text("long", 200_000) + "\nLicensed under CC BY-NC 4.0."
    cases = [
        ("r", "LICENSE", TEMPLATES["MIT"][-1], "MIT", "LICENSE"),
        ("r", "a.py", "the right way to get a driving license", "MIT", "LICENSE"),
        ("r", "src/license.py", None, "MIT", "LICENSE"),
        (
            "r",
            "lib/COPYING.txt",
            TEMPLATES["GPL-2.0"][-1],
            "GPL-2.0",
            "lib/COPYING.txt",
        ),
        ("r", "/lib//x/./y/b.py", "", "GPL-2.0", "lib/COPYING.txt"),
        ("r", "library/c.py", "", "MIT", "LICENSE"),
        ("r", "lib/d.md", trailing_notice, "CC-BY-NC-4.0", "lib/d.md"),
        ("r", "lib/e.md", "All rights reserved.", ALL_RIGHTS_RESERVED, "lib/e.md"),
        ("r", "lib/odd/LICENSE", None, UNRECOGNIZED, "lib/odd/LICENSE"),
        ("r", "lib/odd/f.py", "", UNRECOGNIZED, "lib/odd/LICENSE"),
        ("r", None, "no path", None, None),
        ("other", "a.py", "", None, None),
        (None, "LICENSE.md", TEMPLATES["ISC"][0], "ISC", "LICENSE.md"),
        (None, "g.py", "", "ISC", "LICENSE.md"),
    ] * 2
    files = table(spark, [(None, *case[:3]) for case in cases], FILES_SCHEMA)
    result = scan_licenses(files.withColumns({"license": lit(0), "match": lit(0)}))
    assert_same_rows(
        result.select("repository", "path", "license", "declared_in").collect(),
        [(*case[:2], *case[3:]) for case in cases],
    )


def test_cosine_matches_dense_tfidf_and_ties_resolve_to_last_name(spark):
    notice = "licensed to all, all free of charge"
    texts = ["Licensed, licensed to all free by Ada"] * 2 + ["free to go", "of", None]
    templates = [
        notice,
        notice,
        "SPDX-License-Identifier: A",
        "SPDX-License-Identifier: B",
    ]
    bags = [
        Counter(re.findall(r"\w+", (text or "").lower())) for text in texts + templates
    ]

    def compute_tfidf(bag):
        vocabulary = {term for template in bags[len(texts) :] for term in template}
        idf = {
            t: 1 + math.log(len(bags) / sum(t in other for other in bags))
            for t in vocabulary
        }
        return {term: (1 + math.log(n)) * idf.get(term, 1) for term, n in bag.items()}

    file_vector = compute_tfidf(bags[0])
    template_vector = compute_tfidf(bags[len(texts)])
    dot_product = sum(
        weight * template_vector.get(term, 0) for term, weight in file_vector.items()
    )
    files = table(spark, [(0, "r", "f", text) for text in texts], FILES_SCHEMA)
    rows = scan_licenses(files, {"A": [notice], "B": [notice]}, 0.5).dropna().collect()
    cosine = (
        dot_product
        / math.hypot(*file_vector.values())
        / math.hypot(*template_vector.values())
    )
    assert [(row.license, row.cosine) for row in rows] == [
        ("B", pytest.approx(cosine))
    ] * 2


def detect_licenses_in_mit_repo(spark, texts, templates=TEMPLATES):
    """Return each text's license in a synthetic repo with filler files and a root MIT LICENSE."""
    files = [(n, "r", f"{n}.md", text) for n, text in enumerate(texts)]
    files += [(None, "r", f"prose{n}.md", generate_text(n, 20)) for n in range(200)]
    files += [(None, "r", "LICENSE", TEMPLATES["MIT"][-1])]
    result = scan_licenses(table(spark, files, FILES_SCHEMA), templates).where(
        "doc_id IS NOT NULL"
    )
    return [row.license for row in sorted(result.collect())]


def test_detects_notices_without_keywords_and_across_paragraphs(spark):
    # A fictional license in which no single clause is enough to match.
    clauses = [
        "Share it gladly.",
        "Keep our banner.",
        "Expect zero support.",
        "Buy us tea.",
    ]
    cases = {
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0",
        "Photo by Ada, CC BY-NC 4.0": "CC-BY-NC-4.0",
        " ".join(clauses): "Teaware",
        "\n\n".join([*clauses, generate_text("body", 300) + " tea banner"]): "Teaware",
        re.sub(r"(?<=[.:]) ", "\n\n", TEMPLATES["BSD-3-Clause"][0]): "BSD-3-Clause",
    }
    templates = TEMPLATES | {"Teaware": [" ".join(clauses)]}
    assert detect_licenses_in_mit_repo(spark, cases, templates) == list(cases.values())


def test_rare_terms_lower_similarity_except_in_copyright_attributions(spark):
    # The sentences and copyright holders are fictional.
    unrelated_text = (
        "The treaty reserved all fishing rights for the coastal tribes along the river."
    )
    cases = {
        unrelated_text: "MIT",
        f"Copyright 2020 Ada\n{unrelated_text}": "MIT",
        "All grazing rights were reserved by upland farmers.": "MIT",
        "Copyright (c) 2019 Zorblatt Quux Holdings. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Wibble Wobble Press © 2018. All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    assert detect_licenses_in_mit_repo(spark, cases) == list(cases.values())


def test_non_template_terms_are_weighted_by_idf(spark):
    files = table(
        spark,
        [(0, "r", "f", text) for text in ("grant tea", "tea", "tea", "")],
        FILES_SCHEMA,
    )
    grant_idf = 1 + math.log(6 / 2)
    tea_idf = 1 + math.log(6 / 3)
    rows = scan_licenses(files, {"A": ["grant"]}).dropna().collect()
    assert [row.cosine for row in rows] == [
        pytest.approx(grant_idf / math.hypot(grant_idf, tea_idf))
    ]


@pytest.mark.parametrize("min_cosine", [0.3, 0.7, 0.95])
def test_key_term_prefilter_does_not_change_results(spark, monkeypatch, min_cosine):
    # Build synthetic notices from the templates by randomly dropping words and adding line breaks.
    rng = random.Random(0)
    separators = [" "] * 18 + ["\n", "\n\n"]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in template.split()
            if rng.random() < keep_prob
        )
        for variants in TEMPLATES.values()
        for template in variants
        for keep_prob in (0.1, 0.3, 0.5, 0.7, 0.9, 1)
    ]
    files = table(
        spark, [(n, "r", "f", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    rows = scan_licenses(files, min_cosine=min_cosine).collect()
    all_terms = sorted(set(re.findall(r"[a-z0-9]+", " ".join(texts).lower())))
    monkeypatch.setattr(licenses, "_key_terms", lambda *_: all_terms)
    assert_same_rows(rows, scan_licenses(files, min_cosine=min_cosine).collect())
    assert any(row.license for row in rows)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).collect() == []
