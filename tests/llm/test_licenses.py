"""Test license scanning against brute-force Dice coefficients and on hand-written files."""

import random
import re

import pytest

from proteotally.llm import queries
from proteotally.llm.license_templates import (
    APACHE_HEADER,
    BSD,
    FULL_TEXTS,
    GNU_HEADER,
    MIT,
    BSD_NO_ENDORSEMENT_CLAUSE,
    TEMPLATES,
)
from proteotally.llm.licenses import UNKNOWN_VARIANT, scan_licenses
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_words,
    read_table_as_dict,
    table,
)
from tests.support import rows


def test_pruning_does_not_drop_matching_templates(spark):
    rng = random.Random(9)
    templates = {
        f"L{size:03}": generate_words(rng, size)
        for size in (2, 3, 5, 6, 9, 14, 20, 45, 120)
    }
    texts = []
    for words in list(templates.values()) * 25:
        sampled_words = [word for word in words if rng.random() > 0.05]
        texts.append(
            sampled_words + generate_words(rng, rng.randrange(len(words) // 2 + 2))
        )

    def find_best_match(words: list[str]) -> tuple:
        bigrams = set(zip(words, words[1:]))
        template_bigrams = {
            name: set(zip(tokens, tokens[1:])) for name, tokens in templates.items()
        }
        scores = {
            name: 2 * len(bigrams & other) / (len(bigrams) + len(other))
            for name, other in template_bigrams.items()
        }
        name = max(scores, key=scores.get)
        return (name, round(scores[name], 9)) if scores[name] >= 0.8 else (None, None)

    expected = [(doc_id, *find_best_match(words)) for doc_id, words in enumerate(texts)]
    documents_df = table(spark, DOCUMENTS_SCHEMA, enumerate(map(" ".join, texts)))
    result_df = scan_licenses(
        documents_df, [(name, " ".join(tokens)) for name, tokens in templates.items()]
    )
    assert {None, 0.8, 1.0} <= {row[2] for row in expected}
    assert rows(result_df, "doc_id", "license", "dice") == expected


def test_handles_license_files_headers_notices_and_edge_cases(spark):
    filler = " ".join(generate_words(random.Random(10), 100_000))
    header = GNU_HEADER.format(name="GNU General Public License", version=2).replace(
        "\n", "\n# "
    )
    cases = [
        (f"Copyright (c) 2020 A. Person\n\n{MIT}", ["MIT"]),
        (f"# {header}\n#\n{filler}", ["GPL-2.0"]),
        (
            f"{filler}\n\n{BSD.format(third_clause=BSD_NO_ENDORSEMENT_CLAUSE)}",
            ["BSD-3-Clause"],
        ),
        (f"{filler}\n\n{BSD.format(third_clause='')}", ["BSD-2-Clause"]),
        (f"{filler}. RELEASED under the *MIT* licence! Thanks.", ["MIT"]),
        (
            "a photo\nLicensed under CC BY-SA 4.0\n// SPDX-License-Identifier: ISC",
            ["CC-BY-SA-4.0", "ISC"],
        ),
        ("She studied at the MIT and holds a license to drive.", []),
        ("", []),
        (None, []),
    ]
    documents = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    actual = rows(
        scan_licenses(
            table(spark, DOCUMENTS_SCHEMA, [*documents, documents[0], (None, MIT)])
        )
    )
    assert actual[0] == (None, "MIT", 1.0, ["MIT"])
    assert [row[1::2] for row in actual[1:]] == [
        (min(names, default=None), names) for _, names in cases
    ]


def test_distinguishes_related_licenses_and_flags_unknown_variants(spark):
    notice = "This work is licensed under a Creative Commons Attribution{} License."
    cc_elements = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives"}
    cc_elements |= {
        f"-NC{code}": f"-NonCommercial{name}" for code, name in cc_elements.items()
    }
    cases = [
        (notice.format(f"{name} 4.0 International"), f"CC-BY{code}-4.0")
        for code, name in cc_elements.items()
    ]
    filler = " ".join(generate_words(random.Random(11), 20_000))
    for name, text in FULL_TEXTS.items():
        cases += [
            (text, name),
            (" ".join(text.split()), name),
            (f"{filler}\n\n{text}", name),
        ]
    cases += [
        (notice.format("-Non-Commercial-NoDerivs 3.0 Unported"), "CC-BY-NC-ND-3.0"),
        (FULL_TEXTS["GPL-3.0"].partition("END OF TERMS")[0], "GPL-3.0"),
        (FULL_TEXTS["LGPL-2.1"][-1_800:], "LGPL-2.1"),
    ]
    # These versions and combinations are made up for the test.
    unknown_variants = [
        notice.format(" 5.0 International"),
        notice.format("-NoDerivatives-ShareAlike 4.0 International"),
        GNU_HEADER.format(name="GNU Affero General Public License", version=4),
        f"{filler}\n\n{APACHE_HEADER.replace('2.0', '3.0')}",
    ]
    cases += [(text, UNKNOWN_VARIANT) for text in unknown_variants]

    result_df = scan_licenses(
        table(spark, DOCUMENTS_SCHEMA, enumerate(text for text, _ in cases))
    )

    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert [(row[1], {*row[3]} - {all_rights_reserved}) for row in rows(result_df)] == [
        (name, {name}) for _, name in cases
    ]


def test_license_scan_query_matches_brute_force_dice(spark, small_study):
    def get_bigrams(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    templates = [(name, get_bigrams(text)) for name, text in TEMPLATES]
    expected = []
    for doc_id, text in sorted(
        read_table_as_dict(small_study, "documents", "doc_id", "text").items()
    ):
        passages = map(get_bigrams, [text, *re.split(r"[.!?]\s|\n", text)])
        best_matches = [
            max(
                (2 * len(passage & template) / (len(passage) + len(template)), name)
                for name, template in templates
            )
            for passage in passages
        ]
        expected.append(
            (doc_id, sorted({name for dice, name in best_matches if dice >= 0.8}))
        )
    assert any(names for _, names in expected)
    assert (
        rows(queries.license_scan(spark, small_study), "doc_id", "licenses") == expected
    )


def test_license_scan_query_avoids_python_udfs_and_cross_joins(
    spark, medium_study, capsys
):
    markers = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    markers |= {
        "GNU General": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = read_table_as_dict(medium_study, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            sorted(markers[phrase] for phrase in markers if phrase in texts[doc_id]),
        )
        for doc_id in sorted(texts)
    ]
    result_df = queries.license_scan(spark, medium_study)
    assert (
        any(names for _, names in expected)
        and rows(result_df, "doc_id", "licenses") == expected
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_handles_empty_input_and_rejects_empty_templates(spark):
    assert rows(scan_licenses(table(spark, DOCUMENTS_SCHEMA, []))) == []
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(table(spark, DOCUMENTS_SCHEMA, []), [])
