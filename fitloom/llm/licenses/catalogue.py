"""Built-in catalogue of full license texts, standard headers and one-line notices.

To extend it, union it with the output of ``read_license_folder``, e.g. for the SPDX license list.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.licenses.scan import license_digests
from fitloom.sources.folders import escape_glob_path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common license names, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "Unlicense": (),
    "Zlib": ("zlib License",),
}
# Common name and versions of each license family.
_LICENSE_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("4.0",)),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
}
# Opening phrases of one-line license notices.
_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This software is released under",
    "This work is licensed under",
)
# Clauses often use bullets instead of numbers, and canonicalization strips the bullets.
_CLAUSE_NUMBER = re.compile(r"^\d\. ", re.MULTILINE)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one (``license``, ``digest``) row for each built-in license text variant."""
    template_digests = license_digests(
        _pairs_to_dataframe(spark, iter_license_templates(), "text")
    )
    return template_digests.union(
        _pairs_to_dataframe(spark, long_license_digests(), "digest")
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue from a folder of license texts, named by file name without ``.txt``."""
    files = spark.read.text(escape_glob_path(folder), wholetext=True)
    # Spark percent-encodes file names. Escape "+" so that url_decode does not turn it into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    license_texts = files.select(F.regexp_replace(file_name, r"\.txt$", ""), "value")
    return license_digests(license_texts.toDF("license", "text"))


def iter_license_templates() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for each built-in license text variant."""
    bodies = full_texts()
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for spdx_id, names in _all_license_names().items():
        titles = [
            article + name for name in (spdx_id, *names) for article in ("", "the ")
        ]
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from (
            (spdx_id, f"{prefix} {title}")
            for prefix in _NOTICE_PREFIXES
            for title in titles
        )
        if body := bodies.get(spdx_id):
            for variant in dict.fromkeys([body, _CLAUSE_NUMBER.sub("", body)]):
                yield from ((spdx_id, f"{title}\n{variant}") for title in ("", *titles))


def full_texts() -> dict[str, str]:
    """Load short licenses in full and the standard headers of long ones, by SPDX identifier."""
    files = (resources.files(__package__) / "texts").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }


def long_license_digests() -> list[tuple[str, str]]:
    """Load (SPDX identifier, digest) pairs for long licenses, with and without their appendices."""
    lines = (
        (resources.files(__package__) / "digests.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    entries = (line.split() for line in lines if not line.startswith("#"))
    return [(spdx_id, digest) for spdx_id, _, digest in entries]


def _pairs_to_dataframe(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], value_col: str
) -> DataFrame:
    entries_json = json.dumps(
        [{"license": name, value_col: value} for name, value in pairs]
    )
    rows = F.from_json(
        F.lit(entries_json), f"array<struct<license: string, {value_col}: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _all_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(_LICENSE_NAMES)
    for family, (title, versions) in _LICENSE_FAMILIES.items():
        for version in versions:
            version_aliases = dict.fromkeys([version, version.removesuffix(".0")])
            names[f"{family}-{version}"] = tuple(
                f"{title} {prefix}{alias}"
                for prefix in ("", "v", "version ")
                for alias in version_aliases
            )
    return names
