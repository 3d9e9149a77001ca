"""Sentence patterns for the licence scanner, and rules that map sentence ids to licences.

Patterns are Java regular expressions over normalised text: lowercased, "license" spelled with an s,
and each run of non-alphanumeric characters collapsed to one space. The wording comes from the
original licence texts and notices, and licences are named by their SPDX identifiers.
"""

# Prefilter: no rule can match a text without one of these keywords, so it can be skipped.
KEYWORDS = (
    "licen",
    "under",
    "terms",
    "governed",
    "permi",
    "domain",
    "reserved",
    "copyright",
)

GRANT_PATTERN = (
    "(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it)"
    " under(?: the terms(?: and conditions)? of)?|licenses this file to you under"
    "|subject to the terms of|governed by|spdx license identifier|^license)(?: the| an?)? "
)
_VERSION_PATTERN = "(?: license)?(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?"
_OR_LATER_PATTERN = "(?: of the license)? or(?: at your option)?(?: any)? later"

# Licence family -> (name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("(?:gnu )?(?:affero general public|agpl)", ["3.0"]),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
        ["2.1", "2.0", "3.0"],
    ),
    "GPL": ("(?:gnu )?(?:general public|gpl)", ["1.0", "2.0", "3.0"]),
}
_VERSIONED_LICENSES = {
    "Apache": ("apache(?: software)?", ["1.1", "2.0"]),
    "MPL": ("(?:mozilla public|mpl)", ["1.1", "2.0"]),
    "EPL": ("(?:eclipse public|epl)", ["1.0", "2.0"]),
    "BSL": ("(?:boost software|bsl)", ["1.0"]),
}
_NAMED_LICENSES = {
    "MIT-0": "mit (?:0|no attribution)",
    "MIT": "mit",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-4-Clause": "(?:bsd 4 clause|4 clause bsd|original bsd)",
    "CC0-1.0": "(?:(?:creative commons )?cc0|creative commons zero)",
}
# Creative Commons licence conditions, with their valid combinations and versions.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
_CC_COMBINATIONS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("1.0", "2.5", "2.0", "3.0", "4.0")


def _build_versioned_pattern(name_pattern: str, version: str) -> str:
    major, minor = version.split(".")
    number_pattern = (
        f"{major}(?: 0|(?! [1-9]\\b))" if minor == "0" else f"{major} {minor}"
    )
    return f"{name_pattern}(?:{_VERSION_PATTERN}|v){number_pattern}"


def _build_title_patterns() -> dict[str, str]:
    """Map SPDX ids to licence title patterns. Where two overlap, the more specific comes first."""
    patterns = {}
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            patterns[f"{family}-{version}-or-later"] = (
                _build_versioned_pattern(name_pattern, version) + _OR_LATER_PATTERN
            )
            patterns[f"{family}-{version}-only"] = _build_versioned_pattern(
                name_pattern, version
            )
    for family, (name_pattern, versions) in _VERSIONED_LICENSES.items():
        patterns |= {
            f"{family}-{version}": _build_versioned_pattern(name_pattern, version)
            for version in versions
        }
    for conditions in _CC_COMBINATIONS:
        name_pattern = " ".join(
            ["(?:cc|creative commons)", *map(_CC_CONDITIONS.get, conditions.split("-"))]
        )
        patterns |= {
            f"CC-{conditions}-{version}": _build_versioned_pattern(
                name_pattern, version
            )
            for version in _CC_VERSIONS
        }
    return patterns | _NAMED_LICENSES


_TITLE_PATTERNS = _build_title_patterns()

# Grants that name a licence: sentence id -> title pattern that follows `GRANT_PATTERN`.
GRANT_TITLE_PATTERNS = {
    f"grant:{spdx_id}": pattern for spdx_id, pattern in _TITLE_PATTERNS.items()
}
GRANT_TITLE_PATTERNS["grant:other"] = "(?:[a-z0-9]+ ){0,6}?license"

SENTENCE_PATTERNS = {
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice (?:[a-z]+ ){0,4}?shall be"
    " included in all copies",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in"
    " all copies",
    "bsd-permission": "redistribution and use in source and binary forms with or without"
    " modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:released|dedicated|placed) (?:in|to|into) the public domain",
    "as-is": "software is provided (?:[a-z]+ ){0,8}?as is",
    "no-warranty": "in the hope that it will be useful but without any warranty",
    "copyright": "copyright(?: c)? (?:19|20)[0-9]{2}",
    "all-rights-reserved": "all rights reserved",
}

# Each rule pairs a licence with consecutive sentence ids; "?" marks an optional sentence, and
# "other" matches unrecognised sentences. Rules consume their matches, so order sets precedence.
_BSD = ("bsd-permission", "bsd-source", "bsd-binary")
RULES = (
    ("BSD-4-Clause", (*_BSD, "bsd-advertising", "other?", "bsd-endorsement", "as-is?")),
    ("BSD-3-Clause", (*_BSD, "bsd-endorsement", "as-is?")),
    ("BSD-2-Clause", (*_BSD, "as-is")),
    ("MIT", ("mit-permission", "mit-notice", "as-is?")),
    ("MIT-0", ("mit-permission", "as-is")),
    ("ISC", ("isc-permission", "isc-notice", "as-is?")),
    ("0BSD", ("isc-permission", "as-is")),
    ("Zlib", ("as-is", "other?", "zlib-permission", "zlib-origin")),
    ("Unlicense", ("unlicense-release",)),
    *((spdx_id, (f"grant:{spdx_id}", "no-warranty?")) for spdx_id in _TITLE_PATTERNS),
    ("LicenseRef-Public-Domain", ("dedication",)),
    ("LicenseRef-Unknown", ("grant:other",)),
    ("LicenseRef-All-Rights-Reserved", ("all-rights-reserved",)),
)
# "All rights reserved" directly before a licence is treated as part of its copyright notice.
PREAMBLE = ("copyright?", "other?", "all-rights-reserved?")
