"""Tests for license detection and inheritance. Copyright holders and projects are fictional."""

from __future__ import annotations

import textwrap

import pytest

from tests.comparing import assert_same_rows, plain_rows
from tests.llm.samples import generate_text, with_conflicting_columns
from tidetable.llm.license_matching import NoticeMatcher
from tidetable.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tidetable.llm.licenses import MIN_SIMILARITY, UNRECOGNIZED, scan_licenses

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
MATCHER = NoticeMatcher(TEMPLATES, MIN_SIMILARITY)
MIT, APACHE, GPL = (TEMPLATES[name][-1] for name in ("MIT", "Apache-2.0", "GPL-3.0"))


def make_license_header(notice: str) -> str:
    lines = ["Copyright (c) 2021-2024 Example Widgets Ltd. All rights reserved.", ""]
    lines += textwrap.wrap(" ".join(notice.split()), 70)
    return "\n".join(
        ["/*", *(f" * {line}" for line in lines), " */", "int main() { return 0; }"]
    )


@pytest.mark.parametrize("name", TEMPLATES)
def test_distinguishes_similar_licenses_in_rewrapped_headers(name):
    assert {
        MATCHER.best(make_license_header(notice))[0] for notice in TEMPLATES[name]
    } == {name}


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_notice_embedded_in_prose(name):
    # The surrounding prose and the copyright holder are synthetic.
    for notice in TEMPLATES[name]:
        sentences = " ".join(notice.split()).rstrip(".")
        for holder in ("", "Copyright 2021 Example Widgets Ltd. "):
            line = f"{generate_text(1, 200)}. {holder}{sentences}. {generate_text(2, 200)}."
            assert MATCHER.best(line)[0] == name
            assert MATCHER.best(textwrap.fill(line, 70))[0] == name


def test_matches_inline_numbered_clauses_as_one_notice():
    clauses = " ".join(TEMPLATES["BSD-3-Clause"][-1].split())
    for number, prefix in enumerate(
        ("Redistributions of", "Redistributions in", "Neither"), 1
    ):
        clauses = clauses.replace(prefix, f"{number}. {prefix}")
    assert (
        MATCHER.best(f"{generate_text(1, 200)}. {clauses} {generate_text(2, 200)}.")[0]
        == "BSD-3-Clause"
    )


def test_detects_notice_after_unpunctuated_prose():
    line = (
        f"{generate_text(1, 50)} Released under the MIT License. {generate_text(2, 50)}"
    )
    assert MATCHER.best(line) == ("MIT", 1.0)


@pytest.mark.parametrize(
    "mention",
    [
        "We compared the MIT License with several others before choosing none.",
        "Last week our reading group argued at length about the Mozilla Public License.",
    ],
)
def test_ignores_incidental_license_mentions(mention):
    assert MATCHER.best(
        f"{generate_text(1, 50)}. {mention} {generate_text(2, 50)}."
    ) == (None, None)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
        ("Gadget is released under the MIT licence", "MIT"),
        ("Licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("Photos licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
        (GPL.replace("This program", "Gadget"), "GPL-3.0"),
        ("© 2020 Example Widgets Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving license under the bridge.", None),
        ("We compared the MIT License with several others before choosing none.", None),
    ],
)
def test_classifies_wording_not_in_templates(text, expected):
    assert MATCHER.best(text)[0] == expected


def test_cosine_similarity_uses_idf_weights():
    matcher = NoticeMatcher({"A": ["common alpha"], "B": ["common beta"]}, 0.0)
    common_idf, rare_idf = 0.693147, 1.098612
    norm = (common_idf**2 + 2 * rare_idf**2) ** 0.5
    assert matcher.cosines("alpha") == {0: pytest.approx(rare_idf / norm, abs=1e-5)}
    assert matcher.cosines("common alpha")[2] == pytest.approx(
        (common_idf / norm) ** 2, abs=1e-5
    )


def test_files_inherit_from_the_nearest_license_file(spark, either_join):
    cases = [
        ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("r", "main.c", "", "MIT", "inherited", "LICENSE"),
        *[("r", "a/b/c/deep.c", None, "MIT", "inherited", "LICENSE")] * 2,
        ("r", "a/own.c", make_license_header(GPL), "GPL-3.0", "header", "a/own.c"),
        (
            "r",
            "a/late.txt",
            f"{generate_text(1, 100_000)}\n\n{GPL}",
            "GPL-3.0",
            "header",
            "a/late.txt",
        ),
        ("r", "a/holder.c", "All rights reserved.", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "a/license.py",
            "def check(license): pass",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "lib/Copying.txt",
            APACHE,
            "Apache-2.0",
            "license_file",
            "lib/Copying.txt",
        ),
        ("r", "./lib//x/y.c", "code", "Apache-2.0", "inherited", "lib/Copying.txt"),
        ("r", "library/y.c", "code", "MIT", "inherited", "LICENSE"),
        ("r", "closed/LICENSE", None, UNRECOGNIZED, "license_file", "closed/LICENSE"),
        ("r", "closed/z.c", "code", UNRECOGNIZED, "inherited", "closed/LICENSE"),
        (
            "r",
            "dual/LICENSE-APACHE",
            APACHE,
            "Apache-2.0",
            "license_file",
            "dual/LICENSE-APACHE",
        ),
        ("r", "dual/LICENSE-MIT", MIT, "MIT", "license_file", "dual/LICENSE-MIT"),
        ("r", "dual/z.c", "code", "MIT", "inherited", "dual/LICENSE-MIT"),
        ("r", "", "code", "MIT", "inherited", "LICENSE"),
        ("r", None, "code", None, "none", None),
        ("other", "main.c", "code", None, "none", None),
        (
            "other",
            "holder.c",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "holder.c",
        ),
        (None, "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        (None, "main.c", "code", None, "none", None),
    ]
    files = spark.createDataFrame(
        [(None, *case[:3]) for case in cases], FILES_SCHEMA
    ).coalesce(3)
    scanned = scan_licenses(with_conflicting_columns(files))
    actual = plain_rows(
        scanned.select("repo", "path", "license", "origin", "license_path")
    )
    assert_same_rows(actual, [(*case[:2], *case[3:]) for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).collect() == []
