"""Default licence catalogue: standard texts of short licences and common one-line notices."""

from collections.abc import Iterator
from itertools import product

# Spelling variants that are equivalent under the SPDX matching guidelines, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgment": "acknowledgement",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "modelled": "modeled",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Published texts of short licences, plus the standard Apache licence header.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}\n\n{_ISC_DISCLAIMER}",
    "MIT": MIT,
}

# Phrases and licence names used to generate one-line notices.
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a")
_PERMISSIVE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
}
_COPYLEFT_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def standard_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (license_id, category, text) rows, where category is 'permissive', 'copyleft' or 'restricted'."""
    yield ALL_RIGHTS_RESERVED, "restricted", "All rights reserved."
    for license_id, category, names in _named_licenses():
        texts = [f"SPDX-License-Identifier: {license_id}"]
        # Omit "a" before IDs: matching ignores whitespace, so "a GPL-3.0" would collide with "AGPL-3.0".
        references = [
            license_id,
            f"the {license_id}",
            *map(" ".join, product(_ARTICLES, names)),
        ]
        texts += map(" ".join, product(_SUBJECTS, _VERBS, references))
        if license_id in FULL_TEXTS:
            titles = ("", *names, *(f"The {name}" for name in names))
            texts += (f"{title}\n{FULL_TEXTS[license_id]}" for title in titles)
        yield from ((license_id, category, text) for text in texts)


def _named_licenses() -> Iterator[tuple[str, str, tuple[str, ...]]]:
    for license_id, names in _PERMISSIVE_NAMES.items():
        yield license_id, "permissive", names
    for family, (title, versions) in _COPYLEFT_FAMILIES.items():
        for version in versions:
            version_numbers = dict.fromkeys([version, version.removesuffix(".0")])
            names = tuple(
                f"{title}, {prefix} {number}"
                for prefix in ("version", "v")
                for number in version_numbers
            )
            yield f"{family}-{version}", "copyleft", names
    for (terms, category), version in product(
        _CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        title = f"Creative Commons {'-'.join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} {version}"
        yield f"CC-{terms}-{version}", category, (
            f"{title} License",
            f"{title} International License",
        )
