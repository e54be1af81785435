"""License detection ignores formatting but rejects modified terms. All copyright holders are fictional."""

import hashlib
import textwrap
from importlib.resources import files

from benefitmart.llm.license_texts import ALL_RIGHTS_RESERVED, known_licenses
from benefitmart.llm.licenses import read_catalogue, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.samples import frame, collect_sorted_rows

LICENSE_TEXTS = {
    license_id: text.strip()
    for license_id, text in known_licenses()
    if text.startswith("\n\n")
}


def run_license_scan(spark, texts, *columns, catalogue=None):
    return collect_by_id(scan_licenses(documents(spark, texts), catalogue), *columns)


def test_matches_license_regardless_of_case_wrapping_holder_and_spelling(spark):
    def make_variants(body):
        british = (
            body.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace("http:", "https:")
        )
        return [
            f"Copyright (c) 2019-2024 Jo Example <jo@example.org>\r\nAll rights reserved.\r\n\r\n{body}",
            f"© 2001 Example Ltd. All rights reserved.\n{body.upper()}",
            textwrap.indent(f"Copyright 1999 Example\n\n{british}", " * "),
            body.replace("\n1. ", "\n  * ")
            .replace("\n2. ", "\n  * ")
            .replace("\n3. ", "\n(c) "),
            *(
                "\n".join(textwrap.fill(line, width) for line in body.splitlines())
                for width in range(30, 80, 3)
            ),
        ]

    cases = [
        (text, license_id)
        for license_id, body in LICENSE_TEXTS.items()
        for text in make_variants(body)
    ]
    assert run_license_scan(spark, [text for text, _ in cases], "text_license") == [
        license_id for _, license_id in cases
    ]


def test_does_not_match_modified_license_or_passing_mention(spark):
    texts = [
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        f"{LICENSE_TEXTS['MIT']} No commercial use.",
        "This is not released under the MIT License.",
        generate_text(1),
        *EDGE_CASE_TEXTS,
    ]
    assert run_license_scan(spark, texts, "licenses", "text_license") == [
        ([], None)
    ] * len(texts)


def test_detects_embedded_notices_and_headers(spark):
    lines = [
        generate_text(1),
        "LICENCED under CC-BY-NC 4.0",
        "",
        LICENSE_TEXTS["MPL-2.0"],
        "",
        generate_text(2),
    ]
    lines += ["(c) 2020 X. All rights reserved"]
    ((licenses, matches),) = run_license_scan(
        spark, ["\n".join(lines)], "licenses", "matches"
    )
    assert licenses == ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MPL-2.0"]
    assert [(match["scope"], match["position"]) for match in matches] == [
        ("line", 2),
        ("line", 8),
        ("paragraph", 2),
    ]


def test_matches_long_license_with_or_without_appendix_unless_modified(spark):
    for license_id in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only"):
        text = (
            files("benefitmart.llm")
            .joinpath("long_licenses", f"{license_id}.txt")
            .read_text(encoding="utf-8")
        )
        variants = [
            text,
            textwrap.indent(text.upper(), "# "),
            text.partition("END OF TERMS")[0],
        ]
        modified = text.replace("You may", "You may not")
        assert run_license_scan(spark, [*variants, modified], "text_license") == [
            license_id
        ] * 3 + [None]


def test_detects_embedded_header_with_blank_lines(spark):
    headers = {
        "Apache-2.0": """Copyright 2020 Example Ltd.

            Licensed under the Apache License, Version 2.0 (the "License");
            you may not use this file except in compliance with the License.
            You may obtain a copy of the License at

                https://www.apache.org/licenses/LICENSE-2.0""",
        "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
            it under the terms of the GNU General Public License as published by
            the Free Software Foundation; either version 2 of the License, or
            (at your option) any later version.""",
        **{
            license_id: body.replace(".\n", ".\n\n")
            for license_id, body in LICENSE_TEXTS.items()
            if "GPL" in license_id
        },
    }
    texts = [
        f"{generate_text(1)}\n\n{textwrap.indent(header, '# ')}\n\n{generate_text(2)}"
        for header in headers.values()
    ]
    assert run_license_scan(spark, texts, "licenses", "text_license") == [
        ([license_id], None) for license_id in headers
    ]


def test_known_license_texts_are_unambiguous(spark):
    license_ids, texts = zip(*known_licenses())
    assert run_license_scan(spark, texts, "text_license") == list(license_ids)


def test_matches_custom_catalogue_and_computes_canonical_digest(spark):
    catalogue = frame(
        spark,
        license=["Own", "Own", "Void", None],
        text=["Use it, freely!", "use it freely", "--", "x"],
    )
    actual = run_license_scan(
        spark,
        ["USE IT\nFREELY", None],
        "text_license",
        "canonical_digest",
        catalogue=catalogue,
    )
    assert actual == [
        ("Own", hashlib.sha256(b"useitfreely").hexdigest()),
        (None, hashlib.sha256(b"").hexdigest()),
    ]


def test_reads_catalogue_from_directory_of_license_files(spark, tmp_path):
    (tmp_path / "Own-1.0+.txt").write_text(
        "Copyright <year> <holder>\n\nUse it\nfreely.\n"
    )
    assert run_license_scan(
        spark,
        ["Use it freely"],
        "licenses",
        catalogue=read_catalogue(spark, str(tmp_path)),
    ) == [["Own-1.0+"]]


def test_aggregates_licenses_across_duplicate_keys(spark):
    docs = documents(
        spark, ["License: MIT", "License: MIT", "License: CC0"], doc_id=[None] * 3
    )
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "licenses") == [
        (None, ["CC0-1.0", "MIT"])
    ]
