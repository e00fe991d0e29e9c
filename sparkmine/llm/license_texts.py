"""Texts of common licences, and one-line notices that put a work under a licence."""

import re
from importlib.resources import files

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

LICENSE_TEXTS = {
    "MIT": f"{_MIT}\n\n{_WARRANTY}",
    "ISC": f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_WARRANTY}",
    "0BSD": f"{_GRANT}.\n\n{_ISC_WARRANTY}",
}

# Names by which notices call a licence.
_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "Artistic-1.0-Perl": ["Artistic License 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0"],
}
for _short, _long, _versions in [
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
]:
    for _version in _versions:
        _spelled = {_version, _version.removesuffix(".0")}
        _NAMES[f"{_short}-{_version}"] = [f"{n}{v}{s}" for s in _spelled for n, v in [(_long, ", version "), (_long, " v"), (_long, " "), (f"GNU {_short}", " v"), (_short, " v")]]
for _short, _long in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    _full = f"Creative Commons {_long} 4.0 International"
    _NAMES[f"CC-{_short}-4.0"] = [f"CC {_short} 4.0", f"{_full} License", _full, f"Creative Commons {_long} 4.0 License"]

_SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ", "This code is "]
_GRANTS = ["licensed under", "released under", "distributed under", "available under"]
LICENSE_NOTICES = [
    (license_id, f"{subject}{grant}{article} {name}.")
    for license_id, names in _NAMES.items() for name in names for subject in _SUBJECTS for grant in _GRANTS for article in ("", " the", " a", " the terms of the")
]

# SPDX ids of each licence; the GNU ones also say whether later versions are allowed.
_SPDX = [(i, f"{i}{end}") for i in _NAMES for end in (["", "-only", "-or-later"] if i.startswith(("GPL", "LGPL", "AGPL", "GFDL")) else [""])]
LICENSE_NOTICES += [(license_id, f"SPDX-License-Identifier: {spdx}") for license_id, spdx in _SPDX]
# A choice of two licences names both.
LICENSE_NOTICES += [
    (license_id, f"SPDX-License-Identifier: {first} OR {second}")
    for one, first in _SPDX for two, second in _SPDX if one != two for license_id in (one, two)
]

# The lines of the usual file headers that name the licence and its version.
LICENSE_NOTICES += [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
]

LICENSE_TEXTS |= {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("sparkmine.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")}


def usual_forms(license_id: str, text: str) -> set[str]:
    """A licence text as it is commonly copied: under a title, without its appendix, with its copyright line filled in, or with bullets for numbers."""
    forms = {text, text.replace("Copyright [yyyy] [name of copyright owner]", "")}
    end = re.search(r"END OF TERMS AND CONDITIONS", text)
    if end:
        forms |= {text[: end.start()], text[: end.end()]}
    if text.startswith("Redistribution and use"):
        forms.add(re.sub(r"(?m)^\d\. ", "* ", text))
    if len(text) < 3000:
        forms |= {f"{article}{name}\n\n{form}" for form in forms for name in _NAMES[license_id] for article in ("", "The ")}
    return forms
