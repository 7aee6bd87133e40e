"""Known licence sentence patterns, and the rules that map sequences of them to licences.

Patterns are matched against normalised text: lower-case words and version numbers separated by
single spaces.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence, named by its SPDX identifier where it has one, and the sentences that identify it.

    ``sentences`` lists consecutive sentence identifiers. ``A|B`` matches either one, ``A?`` is
    optional and ``*`` matches up to three sentences of any kind.
    """

    license: str
    category: str
    sentences: str


# Prefilter: every known sentence contains "©" or a word with one of these prefixes, so other
# texts can skip sentence splitting.
KEYWORDS = (
    "licen unlicen copyright rights permission redistribution domain apache mit gpl agpl lgpl bsd mpl "
    "isc commons cc endorse advertising provided"
).split()

# Legal terms that flag an unknown sentence for manual review, and prefixes covering all their spellings.
LEGAL_WORDS = (
    r"\b(?:license[ds]?|licensing|copyright|redistribut[a-z]+|warrant(?:y|ies))\b"
)
LEGAL_KEYWORDS = "licen copyright redistribut warrant".split()

# Spelling variants and the canonical forms that the patterns use.
SPELLING_REPLACEMENTS = (
    (r"\blicenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:version |ver |v ?)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\bcreative commons attribution", "cc by"),
    (r"\bcreative commons zero", "cc0"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(?:ative)?s", "nd"),
)

_GRANT = (
    r"(?<!not )(?<!never )(?<!longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?(?: gnu)? "
)
_PUBLISHER = r"(?: as published by the free software foundation)?(?: either)?"

# (category, name pattern) for licences that one sentence can grant by name, most specific first.
_NAMED_LICENSES = {
    "AGPL-3.0": ("copyleft", rf"agpl{_PUBLISHER} ?3"),
    "GPL-3.0": ("copyleft", rf"gpl{_PUBLISHER} ?3"),
    "GPL-2.0": ("copyleft", rf"gpl{_PUBLISHER} ?2"),
    "GPL": ("copyleft", "gpl"),
    "LGPL-3.0": ("copyleft", rf"lgpl{_PUBLISHER} ?3"),
    "LGPL-2.1": ("copyleft", rf"lgpl{_PUBLISHER} ?2\.1"),
    "MPL-2.0": ("copyleft", "mpl 2"),
    "CC-BY-NC-ND-4.0": ("restricted", "cc by nc nd 4"),
    "CC-BY-NC-SA-4.0": ("restricted", "cc by nc sa 4"),
    "CC-BY-NC-4.0": ("restricted", "cc by nc 4"),
    "CC-BY-NC": ("restricted", "cc by nc"),
    "CC-BY-ND-4.0": ("restricted", "cc by nd 4"),
    "CC-BY-SA-4.0": ("copyleft", "cc by sa 4"),
    "CC-BY-SA-3.0": ("copyleft", "cc by sa 3"),
    "CC-BY-4.0": ("permissive", "cc by 4"),
    "CC-BY-3.0": ("permissive", "cc by 3"),
    "Apache-2.0": ("permissive", "apache(?: software)?(?: license)? 2"),
    "MIT": ("permissive", "mit"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "ISC": ("permissive", "isc"),
    "CC0-1.0": ("public-domain", "cc0"),
    "Unlicense": ("public-domain", "unlicense"),
}

# Patterns for the opening words of sentences in well-known licences and notices, keyed by identifier.
SENTENCES = {
    "Copyright": r"copyright(?: c| copyright)? \d{4}",
    "AllRights": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "AsIs": "th(?:e|is) software is provided(?: by [a-z0-9 ]{1,80}?)? as is",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorse": "be used to endorse or promote products derived from this software",
    "Unencumbered": "this is free and unencumbered software released into the public domain",
    "PublicDomain": "(?<!not )(?:dedicated to|released into|placed in) the public domain",
    **{
        f"Under{name}": _GRANT + pattern
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
}

# A rule consumes the sentences that it matches, so longer rules must precede their shorter variants.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising * BsdEndorse",
    ),
    Rule("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorse AsIs?"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs?"),
    Rule("MIT", "permissive", "MitGrant MitNotice AsIs?"),
    Rule("ISC", "permissive", "IscGrant AsIs"),
    Rule("Unlicense", "public-domain", "Unencumbered"),
    *(
        Rule(name, category, f"Under{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    Rule("Public-Domain", "public-domain", "PublicDomain"),
    Rule("All-Rights-Reserved", "restricted", "Copyright? AllRights"),
)
