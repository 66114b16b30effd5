"""Licences named or quoted in texts, recognised sentence by sentence.

A text is cut into sentences, which are reduced to their words. Known licence
sentences have identifiers; a rule is an ordered list of identifiers that
together stand for a licence. The identifiers found in a text, in its order,
are matched against the rules, longest rule first, so that a full licence text
is one finding and a bare notice another. Notices are worded in many ways ("this
project is released under the terms of the ..."), so they are first reduced to
"licensed under" and the licence's name; SPDX tags become sentences, and the
holder named in a BSD licence becomes "the copyright holder".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Licence sentences by identifier. Case, punctuation and line breaks do not matter.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an '
                    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
                 'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
                 'modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the '
                 'Software is furnished to do so, subject to the following conditions',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                  "Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                  "Software Foundation; either version 2 of the License, or (at your option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                 "conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

#: The names that notices use for each licence, by SPDX identifier. "The", "licence" for "license" and punctuation do not matter.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache 2 License",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "MIT": ["MIT License", "MIT", "MIT/Expat License", "Expat License"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPLv2"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
}
_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _long = "-".join(_CC_TERMS[t] for t in _terms.split("-"))
    for _version, _port in (("4.0", "International"), ("3.0", "Unported")):
        NAMES[f"CC-{_terms}-{_version}"] = [f"{name}{end}" for name in (f"CC {_terms} {_version}", f"Creative Commons {_long} {_version}", f"Creative Commons {_long} {_version} {_port}")
                                            for end in ("", " License")]

#: The GNU licences: short name, long name and versions.
_GNU = [("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",))]
_GNU_RULES = []
for _short, _long, _versions in _GNU:
    for _version in _versions:
        _brief = _version.removesuffix(".0")
        _names = [f"{name}{between}{v}" for name in (f"GNU {_long}", _long, f"GNU {_short}", _short) for between in (" ", ", version ", " v") for v in {_version, _brief}]
        _names += [f"{gnu}{_short}v{v}" for gnu in ("", "GNU ") for v in {_version, _brief}]
        NAMES[f"{_short}-{_version}-only"] = [f"{name}{end}" for name in _names for end in ("", " only", " License")]
        NAMES[f"{_short}-{_version}-or-later"] = [f"{name}{end}" for name in _names for end in (" or later", " or newer", " or any later version", " or (at your option) any later version")]
        for _n, _mark in enumerate(",;"):
            _head = f"you can redistribute it and/or modify it under the terms of the GNU {_long} as published by the Free Software Foundation{_mark}"
            for _end, _tail in (("or-later", f"either version {_brief} of the License, or (at your option) any later version"), ("only", f"version {_brief} of the License"), ("only", f"version {_brief}")):
                _name = f"{_short}-{_version}-{_end}-header-{_n}-{len(_tail)}"
                SENTENCES[_name] = f"{_head} {_tail}"
                _GNU_RULES += [(f"{_short}-{_version}-{_end}", [free, _name]) for free in ("gpl-free", "library-free", "software-free")]
                _GNU_RULES.append((f"{_short}-{_version}-{_end}", [_name]))

SENTENCES |= {
    "library-free": "This library is free software",
    "software-free": "This software is free software",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
                 "above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
                     "above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
                   "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
                   "works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
                  "freely, subject to the following restrictions:",
}
#: The headings of whole licence texts.
HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1-only": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0-only": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "CC0-1.0": "CC0 1.0 Universal",
    **{f"CC-{terms}-4.0": f"{'-'.join(_CC_TERMS[t] for t in terms.split('-'))} 4.0 International" for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    **{f"CC-{terms}-3.0": f"{'-'.join(_CC_TERMS[t] for t in terms.split('-'))} 3.0 Unported" for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}
SENTENCES |= {f"{license_id} heading": text for license_id, text in HEADINGS.items()}
_NAMED = {f"{license_id} named {n}": (license_id, text) for license_id, names in NAMES.items() for n, text in enumerate(
    [f"SPDX-License-Identifier {i}" for i in {license_id, license_id.removesuffix("-only")}] + [f"Licensed under {name}" for name in [*names, license_id]])}
SENTENCES |= {name: text for name, (_, text) in _NAMED.items()}

#: Rules as (SPDX identifier, sentence identifiers in order).
RULES = [
    ("Apache-2.0", ["apache-notice-long", "apache-comply", "apache-copy", "apache-as-is", "apache-see"]),
    ("Apache-2.0", ["apache-notice-long"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-later"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("MPL-2.0", ["mpl-header"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    *[(license_id, [f"{license_id} heading"]) for license_id in HEADINGS],
    *_GNU_RULES,
    *[(license_id, [name]) for name, (license_id, _) in _NAMED.items()],
]

_WORDS = re.compile(r"[^\W_]+")
#: A sentence ends at punctuation before white space, or at a line without words.
_ENDS = re.compile(r"[.;:!?]+(?=\s)|\n(?:[^\w\n]*\n)+")


#: A notice in its words: who is licensed, the licence's name, and where to read more.
_NOTICE = re.compile(r"(?:(?:\w+ ){1,8}?(?:is|are) )?(?:(?:dual|made|freely|open|source|also) )*(?:licensed|released|distributed|available|published|provided) "
                     r"under (?:the )?(?:terms (?:and conditions )?of )?(?:(?:the|a|an) )?(.+?)( (?:see|which) .*)?")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)", re.IGNORECASE)
#: A line that names the licence, and a choice between two.
_LINE = re.compile(r"^([ \t#*/]*)Licen[sc]e:[ \t]*(?=\S)", re.IGNORECASE | re.MULTILINE)
_CHOICE = re.compile(r"under\s+either\s+(?:of\s+)?(?:the\s+)?([^\n.;]{1,60}(?:\.\d[^\n.;]{0,20})?)\s+or\s+(?:the\s+)?([^\n;]{1,60}?),?\s+at\s+your\s+option", re.IGNORECASE)
_HOLDER = re.compile(r"(Neither[\W_]+the[\W_]+names?[\W_]+of\b).{1,300}?\b(nor[\W_]+the[\W_]+names[\W_]+of[\W_]+)(?:(?:its|their|any|other)[\W_]+)*contributors", re.IGNORECASE | re.DOTALL)


def normalized(sentence: str) -> str:
    """A sentence's words in lower case; notices in one wording."""
    words = " ".join(_WORDS.findall(sentence.lower())).replace("licence", "license")
    notice = _NOTICE.fullmatch(words) if " under " in words else None
    return f"licensed under {notice[1]}" if notice else words


def _tagged(tag: re.Match) -> str:
    """A sentence for each licence of an SPDX expression."""
    ids = [i for i in re.sub(r"\bWITH\s+\S+", " ", tag[1]).replace("(", " ").replace(")", " ").split() if i not in ("AND", "OR")]
    return "\n\n" + "".join(f"SPDX-License-Identifier {re.sub(r'[+]$', '-or-later', i)}\n\n" for i in ids)


class LicenseRules:
    """Licence sentences and rules made ready for matching."""

    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]]):
        parts = {name: [normalized(s) for s in _ENDS.split(text + "\n") if normalized(s)] for name, text in sentences.items()}
        self.ids = {part: i for i, part in enumerate(dict.fromkeys(p for ps in parts.values() for p in ps))}
        self.first_words = {part.split(" ", 1)[0] for part in self.ids}
        self.longest = max(map(len, self.ids), default=0) + 200  # with room for what stands before a licence's name
        self.by_first: dict[int, list[tuple[list[int], str]]] = {}
        for license_id, names in sorted(rules, key=lambda r: -sum(len(parts[n]) for n in r[1])):
            steps = [self.ids[p] for n in names for p in parts[n]]
            self.by_first.setdefault(steps[0], []).append((steps, license_id))

    def _sentence(self, text: str) -> int | None:
        """The identifier of a sentence. A heading without a full stop may stand above it, so it may begin at any line."""
        lines = [line for part in text.lower().split("\n") if (line := " ".join(_WORDS.findall(part)))]
        words, at = " ".join(lines).replace("licence", "license"), 0
        for line in lines:
            if (line.split(" ", 1)[0] in self.first_words or " under " in words[at:at + self.longest]) and (found := self._known(words, at)) is not None:
                return found
            at += len(line) + 1
        return None

    def _known(self, words: str, at: int) -> int | None:
        """The identifier of the words from ``at`` on. Only what follows a licence's name may be longer than all known sentences."""
        head, goes_on = words[at:at + self.longest], len(words) - at > self.longest
        notice = _NOTICE.fullmatch(head) if " under " in head else None
        if goes_on and not (notice and notice[2]):
            return None
        return self.ids.get(f"licensed under {notice[1]}" if notice else head)

    def find(self, text: str) -> list[tuple[str, int]]:
        """(licence, number of sentences matched) for every match, in the text's order."""
        text = _LINE.sub("\n\nLicensed under ", _TAG.sub(_tagged, text))
        text = _CHOICE.sub(r"under \1\n\nLicensed under \2\n\n", text)
        text = _HOLDER.sub(r"\1 the copyright holder \2its contributors", text)
        found = [i for s in _ENDS.split(text + "\n") if (i := self._sentence(s)) is not None]
        out, at = [], 0
        while at < len(found):
            steps, license_id = next(((s, n) for s, n in self.by_first.get(found[at], []) if found[at:at + len(s)] == s), ([0], None))
            if license_id:
                out.append((license_id, len(steps)))
            at += len(steps)
        return out


def licenses(text: Column, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """All licences found in each text, in order and with repeats: the ``license`` and
    the number of ``sentences`` that named it. Texts without any, null texts
    included, have an empty list. Sentences of a licence that complete no rule
    are not reported.

    The licences covered are those of ``NAMES``: Apache, MIT, ISC, BSD, MPL, EPL,
    GPL, LGPL, AGPL, Creative Commons 3.0 and 4.0, CC0, Unlicense, Boost and zlib,
    by notice or SPDX tag, and most of them by their text or header as well."""
    @F.arrow_udf("array<struct<license string, sentences int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LicenseRules(sentences, rules)
        kind = pa.list_(pa.struct([("license", pa.string()), ("sentences", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"license": a, "sentences": n} for a, n in matcher.find(t.as_py() or "")] for t in texts], kind)

    return found(text)
