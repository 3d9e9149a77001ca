import re
from collections import Counter

from tests.llm.samples import (
    collect,
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillstream.llm import jobs
from tillstream.llm.licenses import scan_licenses

# Abridged license notices with a fictitious copyright holder.
MIT = """Copyright (c) 2020 Example Inc. All rights reserved.

Permission is hereby granted, free of charge, to any person
obtaining a copy of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
{}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS". */"""
NO_ENDORSEMENT = (
    " * 3. Neither the name of Example nor the names of its contributors may\n"
    " *    be used to endorse or promote products derived from this software."
)
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = {
    MIT: ("MIT",),
    re.sub("The above.*", "", MIT): ("MIT-0",),
    BSD.format(NO_ENDORSEMENT): ("BSD-3-Clause",),
    BSD.format(" *"): ("BSD-2-Clause",),
    GPL: ("GPL-2.0-or-later",),
    "Distributed under the GNU Lesser General Public Licence v2.1.": ("LGPL-2.1-only",),
    "licensed under GPLv3": ("GPL-3.0-only",),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": (
        "MPL-2.0",
    ),
    "// SPDX-License-Identifier: Apache-2.0": ("Apache-2.0",),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        "CC-BY-SA-3.0",
    ),
    "home | Licensed under CC BY-NC 4.0 | Released under the MIT License": (
        "CC-BY-NC-4.0",
        "MIT",
    ),
    "Released under the Example Corporation Community License.": (
        "LicenseRef-Unknown",
    ),
    "Licensed under the Apache License, Version 2.1.": ("LicenseRef-Unknown",),
    "© Example. ALL RIGHTS RESERVED.": ("LicenseRef-All-Rights-Reserved",),
    "This is not released under the MIT License.": (),
    "I read the MIT License at MIT, under a tree.": (),
    f"{generate_text(1, 60_000).replace('mo ', 'mo. ')} Released under the ISC license.": (
        "ISC",
    ),
}


def test_detects_license_notices_and_ignores_mentions(spark):
    scanned_df = scan_licenses(make_documents_df(spark, list(enumerate(CASES))))
    assert collect(scanned_df, "doc_id", "licenses") == Counter(
        enumerate(CASES.values())
    )


def test_extra_or_reordered_clauses_match_no_rule(spark):
    reversed_mit = "\n\n".join(MIT.split("\n\n")[:0:-1])
    rows = [(1, BSD.format(" * 3. You must send us a postcard.")), (2, reversed_mit)]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    assert collect(scanned_df, "doc_id", "licenses", "unmatched_sentences") == Counter(
        [
            (1, (), ("bsd-permission", "bsd-source", "bsd-binary", "as-is")),
            (2, (), ("as-is", "mit-notice", "mit-permission")),
        ]
    )


def test_handles_edge_case_rows(spark):
    scanned_df = scan_licenses(make_documents_df(spark, edge_case_rows()))
    expected = Counter((doc_id, (), ()) for doc_id, _ in edge_case_rows())
    assert collect(scanned_df, "doc_id", "licenses", "license_sentences") == expected


def test_handles_empty_input(spark):
    assert (
        scan_licenses(
            make_documents_df(spark, [], ("licenses", "sequence", "ruled"))
        ).collect()
        == []
    )


def test_job_detects_notices_without_python_udfs_or_shuffle(spark, corpus):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License": "MIT",
    }
    result = jobs.document_licenses(spark, corpus)
    assert {row.doc_id: row.licenses for row in result.collect()} == {
        doc_id: " ".join(name for notice, name in notices.items() if notice in text)
        for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text")
    }
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().toString()
    )
