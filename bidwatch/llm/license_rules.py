"""Signature rules for licence notices, in order of preference.

Patterns match the lower-case words of a text, single spaces between them. A
family's names are written once and combined with its versions and with the
forms that notices take, which gives several hundred rules.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Rule:
    """``keyword`` must be among the text's words before ``pattern`` is tried.
    Of two matches, one inside the other, the lower ``priority`` stays."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float
    base: bool = False


#: Phrases that always count, wherever they stand, with their labels.
BASE = [
    Rule("mit", "mit", "under the mit license", 0, 1.0, True),
    Rule("apache-2", "apache", "apache license version 2", 0, 1.0, True),
    Rule("cc-by-nc", "cc", "cc by nc", 0, 1.0, True),
]

#: label, keyword, name, versions (each as its words; none if the family has no versions).
FAMILIES = [
    ("gpl", "general", "gnu general public", "1 2 3"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1 2 3"),
    ("lgpl", "lesser", "gnu lesser general public", "2.1 3"),
    ("lgpl", "library", "gnu library general public", "2"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2 2.1 3"),
    ("agpl", "affero", "(?:gnu )?affero general public", "1 3"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1 3"),
    ("gfdl", "documentation", "gnu free documentation", "1.1 1.2 1.3"),
    ("apache", "apache", "apache(?: software)?", "1 1.1 2"),
    ("mpl", "mozilla", "mozilla public", "1 1.1 2"),
    ("mpl", "mpl", "mpl", "1 1.1 2"),
    ("epl", "eclipse", "eclipse public", "1 2"),
    ("epl", "epl", "epl", "1 2"),
    ("eupl", "european", "european union public", "1 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1 1.1 1.2"),
    ("cddl", "common", "common development and distribution", "1 1.1"),
    ("cddl", "cddl", "cddl", "1 1.1"),
    ("cpl", "common", "common public", "1"),
    ("cecill", "cecill", "cecill", "1 2 2.1"),
    ("osl", "open", "open software", "1 2 2.1 3"),
    ("afl", "academic", "academic free", "1.1 1.2 2 2.1 3"),
    ("artistic", "artistic", "artistic", "1 2"),
    ("python", "python", "python(?: software foundation)?", "2"),
    ("php", "php", "php", "3 3.01"),
    ("zpl", "zope", "zope public", "1.1 2 2.1"),
    ("lppl", "latex", "latex project public", "1 1.1 1.2 1.3"),
    ("ofl", "font", "(?:sil )?open font", "1 1.1"),
    ("apsl", "apple", "apple public source", "1 1.1 1.2 2"),
    ("ms-pl", "microsoft", "microsoft public", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal", ""),
    ("bsl", "boost", "boost software", "1"),
    ("busl", "business", "business source", "1.1"),
    ("odbl", "database", "open database", "1"),
    ("odc-by", "commons", "open data commons attribution", "1"),
    ("mit", "mit", "mit", ""),
    ("mit", "expat", "expat", ""),
    ("isc", "isc", "isc", ""),
    ("x11", "x11", "x11", ""),
    ("zlib", "zlib", "zlib(?: libpng)?", ""),
    ("bsd-2-clause", "bsd", "(?:2 clause|simplified|freebsd) bsd", ""),
    ("bsd-3-clause", "bsd", "(?:3 clause|new|revised|modified) bsd", ""),
    ("bsd-4-clause", "bsd", "(?:4 clause|original) bsd", ""),
    ("bsd-2-clause", "bsd", "bsd 2 clause", ""),
    ("bsd-3-clause", "bsd", "bsd 3 clause", ""),
    ("bsd", "bsd", "bsd", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1 2"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa", ""),
    ("openssl", "openssl", "openssl", ""),
    ("vim", "vim", "vim", ""),
    ("ruby", "ruby", "ruby", ""),
]

#: Creative Commons: label, its words after "creative commons", its short words after "cc".
COMMONS = [
    ("cc-by", "attribution", "by"),
    ("cc-by-sa", "attribution share ?alike", "by sa"),
    ("cc-by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?", "by nd"),
    ("cc-by-nc", "attribution non ?commercial", "by nc"),
    ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
    ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?", "by nc nd"),
]

#: Sentences that stand in a licence's own text or notice.
TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("bsl-1", "boost", "distributed under the boost software license"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons", "creative commons zero"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("proprietary", "proprietary", "proprietary and confidential"),
]

#: How a notice names a licence: what stands before and after the name, priority and score.
FORMS = [
    ("(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?", "(?: licen[cs]e)?", 1, 0.9),
    ("", " licen[cs]e", 2, 0.7),
    ("spdx license identifier ", "", 0, 1.0),
]


def _version(number: str) -> str:
    """A version as notices write it: "3", "3 0", "version 3" or "v3"."""
    words = " ".join(number.split("."))
    return f"(?: version | v ?| ){words}" + ("(?: 0)?" if "." not in number else "")


def rules() -> list[Rule]:
    """All rules, base phrases first."""
    found = list(BASE)
    for before, after, priority, score in FORMS:
        for label, keyword, name, versions in FAMILIES:
            for number in versions.split():
                pattern = f"{before}{name}{after}{_version(number)}"
                found.append(Rule(f"{label}-{number}", keyword, pattern, 2 * priority, score))
            found.append(Rule(label, keyword, f"{before}{name}{after}", 2 * priority + 1, score - 0.1))
    for label, full, short in COMMONS:
        for number in ("", "2.0", "2.5", "3.0", "4.0"):
            tail = "".join(f" {part}" for part in number.split(".") if part)
            named = f"{label}-{number}".rstrip("-")
            found.append(Rule(named, "commons", f"creative commons {full}{tail}", 2 if number else 3, 0.9))
            found.append(Rule(named, "cc", f"cc {short}{tail}", 2 if number else 3, 0.9))
    found += [Rule(label, keyword, pattern, 0, 1.0) for label, keyword, pattern in TEXTS]
    return found


def as_rows() -> list[dict]:
    """The rules with their place in the order, for use in a query."""
    return [asdict(rule) | {"place": place} for place, rule in enumerate(rules())]
