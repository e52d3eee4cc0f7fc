"""Tests for detecting license notices embedded in synthetic text."""

import re
from unittest.mock import patch

import pytest

from gatewind.llm import licenses
from gatewind.llm.license_templates import TEMPLATES, LicenseTemplate
from gatewind.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

SCANNER = LicenseScanner()


def confirmed(text: str, scanner: LicenseScanner = SCANNER) -> list[str]:
    return [
        notice.license
        for notice in scanner.scan(
            f"{random_text(150, 1)}. {text}. {random_text(150, 2)}"
        )
        if notice.confirmed
    ]


def get_longest_template(license_name: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license_name),
        key=len,
    )


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_each_template_as_plain_text_and_uppercase_comment(template):
    assert (
        confirmed(template.text)
        == confirmed(template.text.upper().replace("\n", "\n * "))
        == [template.license]
    )


def test_matching_template_saves_the_most_bytes():
    words = re.findall(
        r"\w+",
        f"{random_text(40, 1)} {get_longest_template('ISC')} {random_text(40, 2)}".lower(),
    )
    (max_saved_bytes, best_index), *others = SCANNER.rank(words)
    assert TEMPLATES[best_index].license == "ISC"
    assert all(saved_bytes < max_saved_bytes for saved_bytes, _ in others)
    assert len(others) < len(TEMPLATES) / 4


def test_confirms_notice_with_minor_differences_and_reports_them():
    text = "Copyright 2020. " + get_longest_template("MIT").replace(
        "furnished", "supplied"
    ).replace("hereby ", "")
    (notice,) = SCANNER.scan(text)
    assert notice[:2] == ("MIT", True)
    assert (notice.missing_words, notice.added_words) == (
        "hereby furnished",
        "supplied",
    )
    assert (notice.start, notice.end) == (text.index("Permission"), len(text) - 1)


@pytest.mark.parametrize(
    "text",
    [
        "This is not licensed under the MIT License.",
        "Licensed under the GNU General Public License, version 4.",
        "Licensed under CC BY-NC 2.5.",
        get_longest_template("MIT").replace(
            "to deal in", "for non-commercial ends, to deal in"
        ),
    ],
)
def test_meaning_changing_word_leaves_notice_unconfirmed(text):
    assert [notice.confirmed for notice in SCANNER.scan(text)] == [False]


ADVERTISING_CLAUSE = "All advertising materials mentioning features or use of this software must display an acknowledgement."
DISCLAIMERS = """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM IN CONNECTION WITH THE SOFTWARE OR
ITS USE."""
RESTRICTED_LICENSE_TEXTS = {
    "Licensed under the MIT License. For academic research only.": "academic research only",
    "Licensed under the Apache License, Version 2.0. Additional terms apply.": "additional terms apply",
    f"{get_longest_template('MIT')}\n\n{DISCLAIMERS}\n\nMilitary use is forbidden.": "military use is forbidden",
    "Licensed under the MIT License for non-commercial use only.": "for non commercial use only",
    "LICENSED UNDER THE MIT LICENSE\nFOR NON-COMMERCIAL USE ONLY": "for non commercial use only",
    "This file is no longer licensed under the MIT License.": "no longer",
    "This file isn't licensed under the MIT License.": "isn t",
    "Commercial use is prohibited. Licensed under the MIT License.": "commercial use is prohibited",
    f"{get_longest_template('MIT')}\n\nThe Software shall be used for Good, not Evil.": "good not evil",
    get_longest_template("BSD-3-Clause").replace(
        "Neither", f"\n3. {ADVERTISING_CLAUSE}\n4. Neither"
    ): "advertising materials",
    "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": "no nuclear license",
    "SPDX-License-Identifier: MIT-0": "0",
    "Licensed under the GNU Library General Public License, version 2": "library",
    "Licensed under the GNU General Public License, version 3.1": "1",
}


@pytest.mark.parametrize(
    "text", RESTRICTED_LICENSE_TEXTS, ids=RESTRICTED_LICENSE_TEXTS.get
)
def test_qualifier_leaves_notice_unconfirmed_and_appears_in_added_words(text):
    (notice,) = SCANNER.scan(f"{random_text(30, 1)}.\n{text}\n\n{random_text(30, 2)}")
    assert not notice.confirmed
    assert RESTRICTED_LICENSE_TEXTS[text] in notice.added_words


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This work is licensed under the terms of the MIT license, see LICENSE for details",
            ["MIT"],
        ),
        (
            "Copyright (c) 2020-2024 Made Up & Sons, all rights reserved",
            ["All-Rights-Reserved"],
        ),
        (
            "Licensed under the GNU General Public License, version 3.0 or later",
            ["GPL-3.0"],
        ),
        (
            f"{get_longest_template('MIT')}\n\nThe software comes without warranty, including but not limited to fitness",
            ["MIT"],
        ),
        (
            f"{get_longest_template('Apache-2.0')}\n  http://licenses.example.org/LICENSE-2.0\n\n{DISCLAIMERS}",
            ["Apache-2.0"],
        ),
        (
            get_longest_template("BSD-3-Clause")
            .replace(" Re", " 1. Re")
            .replace("the copyright holder", "Acme"),
            ["BSD-3-Clause"],
        ),
    ],
)
def test_confirms_notice_with_common_boilerplate(text, expected):
    assert confirmed(text) == expected


def test_compression_ranking_matches_exhaustive_template_alignment():
    notices = [*RESTRICTED_LICENSE_TEXTS, *(template.text for template in TEMPLATES)]
    texts = [
        f"{random_text(20, seed)}. {notice}. {random_text(20, -seed)}"
        for seed, notice in enumerate(notices)
    ]
    with patch.object(licenses, "_MIN_SAVED_SHARE", -1000):
        exhaustive_results = [*map(SCANNER.scan, texts)]
    assert [*map(SCANNER.scan, texts)] == exhaustive_results


def test_ties_resolve_to_first_listed_template():
    duplicates = [
        LicenseTemplate(name, "Licensed under the house rules") for name in ("B", "A")
    ]
    assert confirmed(duplicates[0].text, LicenseScanner(duplicates)) + confirmed(
        duplicates[0].text, LicenseScanner(duplicates[::-1])
    ) == ["B", "A"]


def test_ignores_license_keywords_in_ordinary_prose():
    assert (
        SCANNER.scan(
            "She reserved a table, asked permission, and lost her driving license under the seat."
        )
        == []
    )


def test_finds_hundreds_of_adjacent_notices():
    lines = [
        "Released under the MIT Licence.",
        "All rights reserved.",
        "Licensed under CC BY-NC-SA 4.0.",
    ]
    assert (
        confirmed(" ".join(lines * 100))
        == ["MIT", "All-Rights-Reserved", "CC-BY-NC-SA-4.0"] * 100
    )


def test_custom_templates_require_a_cue():
    custom_templates = [
        LicenseTemplate("House", "Shared on the terms of the house agreement")
    ]
    assert confirmed(
        custom_templates[0].text, LicenseScanner(custom_templates, cues="agreement")
    ) == ["House"]
    with pytest.raises(ValueError, match="House has none of the cues"):
        LicenseScanner(custom_templates)


def test_finds_notice_whose_only_cue_is_a_synonym(spark):
    notices_df = scan_licenses(
        make_documents_df(spark, [(1, "Photo published under CC BY-SA 4.0")])
    )
    assert collect_sorted(notices_df, "license", "confirmed") == [
        ("CC-BY-SA-4.0", True)
    ]


def test_reports_every_row_and_scans_full_text(spark):
    long_text = f"\U0001f600 {random_text(60_000, 3)}\nAll rights reserved."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    notices_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    notice_row = (None, "All-Rights-Reserved", len(long_text) - 1)
    no_notice_rows = [(n, None, None) for n in range(len(EDGE_CASE_TEXTS))]
    assert collect_sorted(notices_df, "doc_id", "license", "end") == [
        notice_row,
        notice_row,
        *no_notice_rows,
    ]
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
