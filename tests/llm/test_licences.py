"""Test licence detection. Copyright holders and the surrounding documents are fictional."""

import textwrap

import pytest
from pyspark.sql.functions import lit

from reelwise.llm import licences
from reelwise.llm.licence_texts import ALL_RIGHTS_RESERVED, known_texts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
)

FULL_TEXTS = {name: text.strip() for name, _, text in known_texts() if "\n" in text}
MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
NO_MATCH = ([], None, False)

CASES = {
    "as published": (MIT, (["MIT"], "permissive", True)),
    "a licence file": (
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Nobody\nAll rights reserved.\n\n{MIT}\n",
        (["MIT"], "permissive", True),
    ),
    "other case, wrapping and quotes": (
        textwrap.fill(MIT.upper(), 40).replace('"', "“").replace("\n", "\r\n"),
        (["MIT"], "permissive", True),
    ),
    "copyright lines and other spellings": (
        "Copyright (c) 2031 Nobody Ltd\n© Someone Else\n"
        + MIT.replace("sublicense", "sub-licence")
        .replace("NONINFRINGEMENT", "non-infringement")
        .replace(" and ", " & "),
        (["MIT"], "permissive", True),
    ),
    "other list numbers and owners": (
        BSD.replace("1.", "(a)")
        .replace("2.", "*")
        .replace("3.", "")
        .replace("holder", "owner"),
        (["BSD-3-Clause"], "permissive", True),
    ),
    "a comment above code": (
        textwrap.indent(
            f"Copyright 2031 Nobody. All rights reserved.\n{BSD}", "# ", bool
        )
        + "\n\nprint(1)",
        (["BSD-3-Clause"], "permissive", False),
    ),
    "no blank line around it": (
        f"#!/bin/sh\n{textwrap.indent(MIT, '# ')}\nset -e",
        (["MIT"], "permissive", False),
    ),
    "a paragraph for every word": (
        "\n\n".join([generate_prose(4, 20), *MIT.split(), generate_prose(5, 20)]),
        (["MIT"], "permissive", False),
    ),
    "a spelling broken across lines": (
        MIT.replace("sublicense", "sub-\nlicence"),
        (["MIT"], "permissive", True),
    ),
    "a condition added to the last line": (f"{MIT} Not for resale.", NO_MATCH),
    "a notice on each of many lines": (
        "Released under the MIT License.\n" * 5_000,
        (["MIT"], "permissive", False),
    ),
    "one word changed": (MIT.replace("free of charge", "for a charge"), NO_MATCH),
    "a paragraph missing": (MIT.rpartition("\n\n")[0], NO_MATCH),
    "a mere mention": ("It was never released under the MIT License.", NO_MATCH),
    "a notice at the end of a long text": (
        generate_prose(1, 30_000) + "\nLicensed under the Apache License, Version 2.0.",
        (["Apache-2.0"], "permissive", False),
    ),
    "two notices": (
        f"Released under the MIT License.\n{generate_prose(2, 20)}\nLicenced under CC BY-NC 4.0.",
        (["CC-BY-NC-4.0", "MIT"], "non_commercial", False),
    ),
    "a tag": (
        "// SPDX-License-Identifier: GPL-3.0-only\nx = 1",
        (["GPL-3.0-only"], "copyleft", False),
    ),
    "rights reserved in a copyright line": (
        f"{generate_prose(3, 20)}\nCopyright © 2031 Nobody Ltd. All rights reserved.",
        ([ALL_RIGHTS_RESERVED], "reserved", False),
    ),
    "only a copyright line": ("Copyright 2031 The Licensing Society", NO_MATCH),
}


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [text for text, _ in CASES.values()]
    detections = collect_by_doc_id(
        licences.detect_licences(create_documents_df(spark, enumerate(texts)))
    )
    return {name: tuple(detections[doc_id])[1:] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_licences(scanned, case):
    assert scanned[case] == CASES[case][1]


def test_detects_every_known_licence_text(spark):
    known_licences = known_texts()
    detections = collect_by_doc_id(
        licences.detect_licences(
            create_documents_df(spark, enumerate(text for _, _, text in known_licences))
        )
    )
    for doc_id, (name, category, _) in enumerate(known_licences):
        assert tuple(detections[doc_id])[1:] == ([name], category, True)


def test_detects_long_custom_licence_without_keywords(spark, tmp_path):
    licence_text = "\n\n".join(generate_prose(seed, 15) for seed in range(20))
    (tmp_path / "Own.txt").write_text(licence_text)
    licences_df = licences.read_licence_files(spark, str(tmp_path), category="x")
    rows = [
        (1, licence_text.upper()),
        (2, MIT),
        (3, f"{generate_prose(30, 99)}\n{licence_text}\n{generate_prose(31, 99)}"),
    ]
    detections = sorted(
        licences.detect_licences(
            create_documents_df(spark, rows), licences_df
        ).collect()
    )
    assert detections == [
        (1, ["Own"], "x", True),
        (2, *NO_MATCH),
        (3, ["Own"], "x", False),
    ]


def test_empty_licence_table_returns_no_matches(spark):
    result_df = licences.detect_licences(
        create_documents_df(spark, [(1, MIT)]), licences.known_licences(spark).limit(0)
    )
    assert result_df.collect() == [(1, *NO_MATCH)]


def test_normalize_text(spark):
    text = lit(
        "Copyright 2031 Nobody\n 1. Sub-Licence: see HTTPS://example.org & more!"
    )
    normalized = spark.range(1).select(licences.normalize_text(text)).first()[0]
    assert normalized == "sublicense see http example org and more"


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (-1, MIT), (-1, MIT), (None, MIT)]
    detections = licences.detect_licences(create_documents_df(spark, rows)).collect()
    assert len(detections) == len(rows)
    assert sorted(str(row.doc_id) for row in detections if row.licences) == [
        "-1",
        "-1",
        "None",
    ]
    assert licences.detect_licences(create_documents_df(spark, [])).collect() == []
