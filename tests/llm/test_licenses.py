import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from fitloom.llm.licenses import known_licenses, read_license_folder, scan_licenses
from fitloom.llm.licenses.catalogue import ALL_RIGHTS_RESERVED, full_texts
from fitloom.operators import joins
from fitloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

# Location of the standard license texts on Debian and its derivatives.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
# The copyright holders are fictional.
COPYRIGHT_NOTICES = (
    "Copyright (c) 2019-2024 Jo Example",
    "© 2001 Example GmbH. All rights reserved.",
    "Copyright The Example Authors\nAll Rights Reserved.",
    "(C) 1999 Somebody",
)


def reformat_license(text, copyright_notice, width):
    """Respell and rewrap a license as an uppercase CRLF comment block with a copyright notice."""
    respelled = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("http:", "https:")
    )
    wrapped = textwrap.fill(
        respelled, width, break_long_words=False, break_on_hyphens=False
    )
    return "\r\n".join(
        f" * {line}" for line in f"{copyright_notice}\n\n{wrapped}".upper().split("\n")
    )


def test_detects_full_licenses_regardless_of_formatting(spark):
    cases = [
        (name, reformat_license(text, COPYRIGHT_NOTICES[width % 4], width))
        for name, text in full_texts().items()
        for width in range(30, 80, 3)
    ]
    cases.append(
        (
            "MIT",
            f"The MIT License (MIT)\n\n{COPYRIGHT_NOTICES[0]}\n\n{full_texts()['MIT']}",
        )
    )
    expected, texts = zip(*cases)
    actual = collect_sorted(
        scan_licenses(documents(spark, texts), known_licenses(spark))
    )
    assert tuple(row.license for row in actual) == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    filenames = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3"}
    cases = []
    for name, filename in filenames.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        british_variant = (
            f"{COPYRIGHT_NOTICES[1]}\n{text.replace('icense', 'icence').upper()}"
        )
        cases += [
            (name, variant)
            for variant in (text, terms, terms + end_marker, british_variant)
        ]
        cases.append((None, text.replace("You may", "You may not", 1)))
    expected, texts = zip(*cases)
    actual = collect_sorted(
        scan_licenses(documents(spark, texts), known_licenses(spark))
    )
    assert tuple(row.license for row in actual) == expected


def test_license_folder_extends_catalogue(spark, tmp_path):
    # This license is fictional.
    (tmp_path / "House Terms-1.0+.txt").write_text("Use it freely,\nbut say thanks.\n")
    (tmp_path / "Blank.txt").write_text("\n")
    catalogue = known_licenses(spark).union(read_license_folder(spark, str(tmp_path)))
    bulleted_text = re.sub(r"\d\. ", "* ", full_texts()["BSD-3-Clause"])
    docs = documents(spark, ["USE IT FREELY, BUT SAY THANKS!", bulleted_text, "\n"])
    actual = collect_sorted(scan_licenses(docs, catalogue))
    assert [row.license for row in actual] == ["House Terms-1.0+", "BSD-3-Clause", None]


def test_matches_whole_line_or_paragraph_notices_but_not_modified_terms(spark):
    cases = {
        "Hi\nReleased under the MIT licence\nAll rights reserved.": [
            ALL_RIGHTS_RESERVED,
            "MIT",
        ],
        "// SPDX-License-Identifier: Apache-2.0\nint main;": ["Apache-2.0"],
        f"{textwrap.indent(full_texts()['MPL-2.0'], '# ')}#\nimport os": ["MPL-2.0"],
        "It was never released under the MIT License.": [],
        full_texts()["MIT"].replace("free of charge", "for a fee"): [],
        full_texts()["MIT"] + "Not for commercial use.": [],
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, cases), known_licenses(spark))
    )
    assert [(row.license, row.licenses) for row in actual] == [
        (None, x) for x in cases.values()
    ]


def test_handles_edge_case_rows_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    entries = [
        ("B", "The same row, twice"),
        ("A", "THE SAME ROW TWICE"),
        ("C", "?"),
        ("D", None),
    ]
    catalogue = create_local_df(spark, entries, "license string, text string")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "license")
    actual = collect_sorted(scan_licenses(docs.union(docs), catalogue))
    assert [row.license for row in actual] == [None] * 7 + ["A", "A", None, None]
    assert {row.digest for row in actual[:4]} == {hashlib.sha256().hexdigest()}
