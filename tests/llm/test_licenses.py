"""Test that license detection ignores formatting but rejects changed wording."""

import re
import textwrap
from importlib import metadata
from pathlib import Path

import pytest

from seesaw.llm import queries
from seesaw.llm.known_licenses import RESTRICTED, LicenseText, get_known_license_texts
from seesaw.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sorted_tuples

NO_LICENSE_RESULT = ([], None, False)
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def get_license_text(license_id):
    return next(
        entry.text
        for entry in get_known_license_texts()
        if entry.license == license_id and len(entry.text) > 150
    )


def test_detects_licenses_in_example_documents(spark):
    # The copyright holders and years are fictional.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    commented = (
        textwrap.indent(textwrap.fill(mit, 40), " * ")
        .upper()
        .replace("SUBLICENSE", "Sub-Licence")
    )
    bulleted = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("copyright holder", "copyright\nowner")
    )
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2031 A. Nobody\n\n{mit}",
            (["MIT"], "permissive", True),
        ),
        (f"/*\n * © Someone Else\r\n{commented}\n */", (["MIT"], "permissive", True)),
        (
            f"Copyright 1999 X\nAll rights reserved.\n\n{bulleted}",
            (["BSD-3-Clause"], "permissive", True),
        ),
        (
            get_license_text("Apache-2.0").replace("http:", "https:"),
            (["Apache-2.0"], "permissive", True),
        ),
        (mit.replace("free of charge", "for a fee"), NO_LICENSE_RESULT),
        (
            f"Intro.\n\n{get_license_text('MPL-2.0')}\n \nMore.",
            (["MPL-2.0"], "copyleft", False),
        ),
        (
            "words " * 50_000 + "\nreleased under the M.I.T. licence",
            (["MIT"], "permissive", False),
        ),
        (
            "Licensed under CC BY-NC 4.0.\nText.\nAll rights reserved",
            (["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"], "proprietary", False),
        ),
        (
            "Text.\nLicensed under the GNU General Public License, version 3.",
            (["GPL-3.0"], "copyleft", False),
        ),
        ("# SPDX-License-Identifier: CC0-1.0", (["CC0-1.0"], "public_domain", True)),
        ("This is not released under the MIT License.", NO_LICENSE_RESULT),
        ("Copyright (c) 2031 A. Nobody", NO_LICENSE_RESULT),
        *((text, NO_LICENSE_RESULT) for text in EDGE_CASE_TEXTS),
    ]
    docs = make_documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(cases)],
        ["license", "unit", "id"],
    )
    assert sorted_tuples(scan_licenses(docs)) == sorted_tuples(
        (doc_id, *expected) for doc_id, (_, expected) in enumerate(cases)
    )


def test_custom_catalog_with_null_and_duplicate_ids(spark):
    catalog = [
        LicenseText("House", RESTRICTED, "Staff & guests only."),
        LicenseText("Blank", RESTRICTED, "..."),
    ]
    rows = [(1, "staff and guests only")] * 2 + [
        (1, "other"),
        (None, "x\nSTAFF & GUESTS ONLY"),
        (2, ""),
    ]
    docs = make_documents(spark, rows)
    expected = [
        (1, ["House"], "restricted", True),
        (2, *NO_LICENSE_RESULT),
        (None, ["House"], "restricted", False),
    ]
    assert sorted_tuples(scan_licenses(docs, catalog)) == expected
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_each_built_in_text_matches_exactly_one_license(spark):
    catalog = get_known_license_texts()
    result = scan_licenses(
        make_documents(spark, enumerate(entry.text for entry in catalog))
    )
    assert sorted_tuples(result) == sorted_tuples(
        (i, [entry.license], entry.terms, True) for i, entry in enumerate(catalog)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="the system has no folder of published licences",
)
def test_system_licenses_match_in_full_even_with_old_fsf_address(spark):
    license_by_file = {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    license_by_file |= {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    texts = [(SYSTEM_LICENSES / name).read_text() for name in license_by_file]
    altered = [
        text.replace("51 Franklin Street, Fifth Floor", "59 Temple Pl.").replace(
            "\n", "\r\n"
        )
        for text in texts
    ]
    rows = (
        scan_licenses(make_documents(spark, enumerate(texts + altered)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.whole_text) for row in rows] == [
        ([license_id], True) for license_id in license_by_file.values()
    ] * 2
    assert rows[-1].terms == "permissive"


def test_installed_package_license_files_match_in_full(spark):
    packages = {"pytest": "MIT", "xxhash": "BSD-2-Clause"}
    files = (
        next(file for file in metadata.files(name) if file.name.startswith("LICENSE"))
        for name in packages
    )
    result = scan_licenses(
        make_documents(spark, enumerate(file.read_text() for file in files))
    )
    assert sorted_tuples(result) == [
        (i, [license_id], "permissive", True)
        for i, license_id in enumerate(packages.values())
    ]


def test_query_matches_reference_per_line_lookup(spark, sample_dir):
    def normalize(text):
        alphanumeric = re.sub(r"[\W_]", "", text.lower().replace("&", "and"))
        return re.sub(
            "|".join(EQUIVALENT_SPELLINGS),
            lambda match: EQUIVALENT_SPELLINGS[match[0]],
            alphanumeric,
        )

    license_by_text = {
        normalize(entry.text): entry.license for entry in get_known_license_texts()
    }
    expected = [
        (
            row.doc_id,
            sorted(
                {license_by_text.get(normalize(line)) for line in row.text.split("\n")}
                - {None}
            ),
        )
        for row in queries.read_documents(spark, sample_dir).collect()
    ]
    assert any(licenses for _, licenses in expected)
    assert sorted_tuples(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses")
    ) == sorted_tuples((doc_id, ",".join(licenses)) for doc_id, licenses in expected)
