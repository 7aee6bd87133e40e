import re

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.license_rules import RULES, SENTENCES, Rule
from fleetgauge.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    read_rows,
)

# The copyright holders and notices below are synthetic, based on the wording of public licenses.
BSD = [
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n",
]
ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of this software must say so.\n"
    " * This product includes software by Example Org.\n"
)
ENDORSE = " * Our name may not be used to endorse or promote products derived from this software.\n"
MIT = (
    "# Copyright (c) 2020 Example Org\n#\n# Permission is hereby granted, free of charge, to any\n"
    "# person obtaining a copy of this software, to deal in it.\n#\n# The above copyright notice\n"
    '# and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS".'
)
CASES = {
    MIT: ["MIT"],
    "".join(BSD): ["BSD-2-Clause"],
    "".join(BSD) + ENDORSE: ["BSD-3-Clause"],
    "".join(BSD) + ADVERTISING + ENDORSE: ["BSD-4-Clause"],
    "".join(reversed(BSD)): [],
    "Some other thought.\n\n".join(BSD): [],
    "RELEASED   UNDER THE\n// MIT LICENCE": ["MIT"],
    "junk!! without an end\nLicensed under the Apache License, Version 2.0 (the X)": [
        "Apache-2.0"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version 2 of the License.": [
        "GPL-2.0"
    ],
    "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
    "Licensed under GPLv3.": ["GPL-3.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0"],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "© 2021 Example Org\nAll rights reserved. Released under the MIT License.": [
        "MIT",
        "All-Rights-Reserved",
    ],
    "Released under the MIT License. " * 3
    + "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0", "MIT"],
    "This is not licensed under the MIT License.": [],
    "Licensed under the Mitten Agreement.": [],
}
GRANTS = [
    *(
        f"{verb} under the"
        for verb in "Licensed Released Distributed Published Available Provided".split()
    ),
    "You can modify it under the terms of the",
    "Subject to the",
    "Governed by the",
    "SPDX-License-Identifier:",
    "License:",
]


def test_detects_licenses_by_sentence_sequence(spark):
    rows_by_id = collect_by_id(scan_licenses(documents(spark, list(CASES))))
    assert {
        text: rows_by_id[doc_id].licenses for doc_id, text in enumerate(CASES)
    } == CASES
    assert all(
        row.license == [*row.licenses, "UNKNOWN"][0] for row in rows_by_id.values()
    )
    assert rows_by_id[0].sentence_ids == ["Copyright", "MitGrant", "MitNotice", "AsIs"]
    assert rows_by_id[0].category == "permissive"


def test_detects_licenses_by_short_name(spark):
    notices = {
        "Released under the AGPLv3.": "AGPL-3.0",
        "Distributed under the GNU LGPL v2.1.": "LGPL-2.1",
        "This library is distributed under the terms of the GNU LGPL, version 3.": "LGPL-3.0",
        "Released under the Unlicense.": "Unlicense",
    }
    result_df = scan_licenses(documents(spark, list(notices)), keep=["text"])
    assert {row.text: row.license for row in result_df.collect()} == notices


def test_keyword_prefilter_does_not_change_results(spark):
    license_names = [
        rule.license for rule in RULES if rule.sentences == f"Under{rule.license}"
    ]
    grants = {f"{grant} {name}.": name for grant in GRANTS for name in license_names}
    # Synthetic cases: legal wording without a license, and known sentences not covered by CASES.
    expected = grants | {
        "You may not redistribute this.": "UNKNOWN",
        "Example Org© 2020": "UNKNOWN",
        "Permission to use, copy, modify and distribute this software for any purpose is granted. "
        "The software is provided as is.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Placed in the public domain.": "Public-Domain",
    }
    docs_df = documents(spark, [*expected, *CASES, *EDGE_CASE_TEXTS])
    rows_by_id = collect_by_id(scan_licenses(docs_df))
    assert {
        text: rows_by_id[doc_id].license for doc_id, text in enumerate(expected)
    } == expected
    assert {
        name for row in rows_by_id.values() for name in row.sentence_ids
    } >= SENTENCES.keys()
    assert rows_by_id == collect_by_id(scan_licenses(docs_df, keywords=()))


def test_custom_keywords_are_optional_and_do_not_filter_out_legal_wording(spark):
    docs_df = documents(spark, ["Staff only.", "No warranty."])
    options = {
        "sentences": {"Staff": "staff only"},
        "rules": [Rule("In-House", "restricted", "Staff")],
    }
    for result_df in (
        scan_licenses(docs_df, **options),
        scan_licenses(docs_df, **options, keywords=["staff"]),
    ):
        assert [row.license for row in result_df.collect()] == ["In-House", "UNKNOWN"]


def test_detects_all_corpus_licenses_without_python_udfs_or_shuffle(spark, recording):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    result_df = queries.document_licenses(spark, recording)
    rows_by_id = collect_by_id(result_df)
    for doc in read_rows(recording, "documents"):
        expected = [name for notice, name in notices.items() if notice in doc["text"]]
        assert rows_by_id[doc["doc_id"]].licenses == expected
        assert rows_by_id[doc["doc_id"]].license == [*expected, "NONE"][0]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


@pytest.mark.parametrize("filler", ["word ", "A sentence. ", "\n", "license "])
def test_detects_notice_at_end_of_long_text(spark, filler):
    text = generate_text(0, 50) + " " + filler * 100_000 + "All rights reserved"
    assert scan_licenses(documents(spark, [text])).first().category == "restricted"


def test_handles_edge_case_texts_null_ids_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS, ids=[None] * len(EDGE_CASE_TEXTS))
    assert scan_licenses(docs_df).collect() == [(None, "NONE", "none", [], [])] * len(
        EDGE_CASE_TEXTS
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_supports_custom_sentences_and_rules(spark):
    docs_df = documents(spark, ["Staff only. Never share!", "Never share! Staff only."])
    result_df = scan_licenses(
        docs_df,
        sentences={"Staff": "staff only", "Closed": "never share"},
        rules=[Rule("In-House", "restricted", "Staff Closed")],
        keywords=["staff", "share"],
    )
    assert [row.license for row in result_df.collect()] == ["In-House", "UNKNOWN"]
