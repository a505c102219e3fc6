import random
import re
from collections import namedtuple

import pytest

from squallmark.llm import queries
from squallmark.llm.license_templates import standard_templates
from squallmark.llm.licenses import scan_licenses
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

Match = namedtuple("Match", "name template places shared dice")


def word_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return list(zip(words, words[1:]))


def bigrams(text):
    return set(word_bigrams(text))


def reference_best_matches(doc_bigrams, name, template_text, min_dice):
    """Score each sliding window against a template and yield the best among overlapping matches."""
    template = bigrams(template_text)
    length = min(len(word_bigrams(template_text)), len(doc_bigrams))
    matches = []
    for start in range(
        0 if template.isdisjoint(doc_bigrams) else len(doc_bigrams) - length + 1
    ):
        window = set(doc_bigrams[start : start + length])
        if (
            dice := 2 * len(window & template) / (len(window) + len(template))
        ) >= min_dice:
            matches.append(
                Match(
                    name,
                    template,
                    set(range(start, start + length)),
                    window & template,
                    dice,
                )
            )
    for match in matches:
        overlapping = [other for other in matches if other.places & match.places]
        if max(overlapping, key=lambda other: other.dice) is match:
            yield match


def is_competing_match(other, match):
    overlap_ratio = len(match.shared & other.template) / len(match.shared)
    return (
        other.name != match.name
        and other.places & match.places
        and len(other.shared) * other.dice >= len(match.shared) * match.dice
        and (overlap_ratio == 1 or overlap_ratio > 0.5 and other.dice >= match.dice)
    )


def reference_scan(rows, templates, min_dice):
    """Compare every passage and window with every template, without size-based pruning."""
    template_bigrams = [
        (name, bigrams(text)) for name, text in templates if bigrams(text)
    ]
    for doc_id, text in rows:
        splits = [
            re.split(pattern, text or "")
            for pattern in (r"\n\W*?\n", r"\n", r"\n|[.!?] ")
        ]
        best_scores = {}
        for passage in map(bigrams, {text or ""}.union(*splits)):
            scores = [
                (2 * len(passage & template) / (len(passage) + len(template)), name)
                for name, template in template_bigrams
            ]
            dice, name = max(scores)
            if dice >= min_dice and {
                other for score, other in scores if score == dice
            } == {name}:
                best_scores[name] = max(dice, best_scores.get(name, 0))
        doc_bigrams = word_bigrams(text or "")
        matches = [
            match
            for template in templates
            for match in reference_best_matches(doc_bigrams, *template, min_dice)
        ]
        for match in matches:
            if not any(is_competing_match(other, match) for other in matches):
                best_scores[match.name] = max(
                    match.dice, best_scores.get(match.name, 0)
                )
        ranked = sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))
        yield doc_id, [name for name, _ in ranked], [dice for _, dice in ranked]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(4)
    templates = [
        (f"L{size}", random_text(size, size)) for size in (1, 2, 3, 5, 9, 17, 33, 70)
    ]
    rows = [*EDGE_CASE_ROWS]
    for doc_id in range(300):
        words = rng.choice(templates)[1].split()
        prefix = " ".join(words[: rng.randint(1, len(words) * 2)])
        suffix = random_text(1000 + doc_id, rng.randint(0, len(words) * 2))
        rows.append((doc_id, rng.choice([" ", " ", "\n", ". "]).join([prefix, suffix])))
    result = scan_licenses(
        with_clashing_columns(documents(spark, rows)), templates, min_dice
    )
    expected = sort_rows(reference_scan(rows, templates, min_dice))
    assert (
        collect_tuples(result, "doc_id", "matches.license", "matches.dice") == expected
    )


def test_distinguishes_standard_licenses(spark):
    full_texts = dict(reversed(standard_templates()))
    commented = "\n".join(
        f"# {line.strip()}" for line in full_texts["Apache-2.0"].splitlines()
    )
    # The copyright holders and the text around the notices are synthetic.
    cases = {
        f"Copyright (c) 2020 Jo Example\n\n{full_texts['MIT']}": ["MIT"],
        f"{commented}\n\n{random_text(1, 20_000)}": ["Apache-2.0"],
        full_texts["BSD-2-Clause"].upper(): ["BSD-2-Clause"],
        full_texts["BSD-3-Clause"]: ["BSD-3-Clause"],
        full_texts["LGPL-2.1"]: ["LGPL-2.1"],
        "Hi.\nThis work is licenced under the GNU General Public Licence, version 3.": [
            "GPL-3.0"
        ],
        "By Jo. All rights reserved. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "This work is licensed under the": [],
        "The driving licence was released under the counter.": [],
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    assert collect_tuples(result, "doc_id", "license", "matches.license") == [
        (doc_id, names[0] if names else None, names)
        for doc_id, names in enumerate(cases.values())
    ]


def test_detects_multi_paragraph_license_in_long_text(spark):
    full_texts = dict(reversed(standard_templates()))
    spaced_texts = {
        name: re.sub(r"\n\s*(?=\d\. )", "\n\n", text)
        for name, text in full_texts.items()
    }
    bsd2 = spaced_texts["BSD-2-Clause"]
    bsd3 = spaced_texts["BSD-3-Clause"]
    # The copyright holder and the text around the licenses are synthetic.
    cases = {text: [name] for name, text in spaced_texts.items()} | {
        bsd3.replace("the copyright holder nor", "Jo Example and Sons Ltd nor"): [
            "BSD-3-Clause"
        ],
        f"All rights reserved.\n\n{bsd2}": [
            "BSD-2-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{bsd2}\n\n{bsd3}": ["BSD-2-Clause", "BSD-3-Clause"],
    }
    rows = [
        (n, f"{random_text(1, 400)}\n\n{text}\n\n{random_text(2, 400)}")
        for n, text in enumerate(cases)
    ]
    result = scan_licenses(documents(spark, rows))
    assert collect_tuples(result, "doc_id", "matches.license") == sort_rows(
        enumerate(cases.values())
    )


def test_detects_and_extracts_mid_sentence_notice(spark):
    # The copyright holders and sentences are synthetic.
    cases = {
        "This software is released under the MIT License.": [
            ("MIT", "released under the MIT License")
        ],
        "This project is licensed under the MIT License - see the LICENSE file for details": [
            ("MIT", "licensed under the MIT License")
        ],
        "Copyright 2020 İzmİr Example, all rights reserved": [
            ("LicenseRef-All-Rights-Reserved", "all rights reserved")
        ],
        "Text is licenced under CC BY-NC 4.0 and code released\nunder the ISC License too": [
            ("CC-BY-NC-4.0", "licenced under CC BY-NC 4.0"),
            ("ISC", "released\nunder the ISC License"),
        ],
        "We hear that this project is licensed under the terms of the Example License now": [],
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    assert collect_tuples(result, "doc_id", "matches") == [
        (
            doc_id,
            [
                {"license": name, "dice": 1.0, "passage": passage}
                for name, passage in matches
            ],
        )
        for doc_id, matches in enumerate(cases.values())
    ]


def test_empty_corpus_or_template_list_has_no_matches(spark):
    assert collect_tuples(scan_licenses(documents(spark, []))) == []
    assert collect_tuples(scan_licenses(documents(spark, [(1, "a b")]), [])) == [
        (1, None, None, [])
    ]


def test_query_matches_reference_without_python_udfs(spark, sample_folder, sample_rows):
    result = queries.license_scan(spark, sample_folder)
    expected = sort_rows(reference_scan(sample_rows, standard_templates(), 0.8))
    assert (
        collect_tuples(result, "doc_id", "matches.license", "matches.dice") == expected
    )
    assert any(names for _, names, _ in expected)
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop|Cartesian", get_physical_plan(result)
    )
