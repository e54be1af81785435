"""Built-in licence texts and standard notices for the licence scanner, with their SPDX identifiers."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <http://www.gnu.org/licenses/>.
"""

# The header paragraph that names the licence. It is delimited by blank lines, so it needs its own catalogue entry.
_APACHE_GRANT = """{opening} under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. {pointer}"""
_APACHE_OPENINGS = (
    "Licensed",
    """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
    file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
    file to you""",
)
_APACHE_POINTERS = (
    "",
    "You may obtain a copy of the License at",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
)
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
{terms}"""
_GNU_WORKS = ("program", "library", "file", "package")
_GNU_TERMS = {
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version.": "or-later",
    "as published by the Free Software Foundation; either version {}, or (at your option) any later "
    "version.": "or-later",
    "as published by the Free Software Foundation; version {} of the License.": "only",
    "version {} as published by the Free Software Foundation.": "only",
}

# Copies of a long licence often omit the instructions that follow its terms.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# The older GNU licences were reissued whenever the Free Software Foundation changed its address.
_FSF_ADDRESS = re.compile(
    r"51 Franklin St(?:reet)?, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA"
)
_OTHER_FSF_ADDRESSES = (
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)

# The full name and versions of each GNU licence family.
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_LICENSE_TEXTS = {
    "MIT": _MIT,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    **{
        f"{family}-3.0-or-later": _GNU_HEADER.format(name=name)
        for family, (name, _) in _GNU_FAMILIES.items()
    },
}
_LICENSE_NAMES = {
    "MIT": ("MIT", "MIT License", "MIT License (MIT)"),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause License"),
    "Apache-2.0": (
        "Apache 2.0",
        "Apache 2.0 License",
        "Apache License 2.0",
        "Apache License, Version 2.0",
    ),
    "MPL-2.0": (
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("Unlicense",),
}
# The parts of a one-sentence notice such as "This work is licensed under the ...".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "Text is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "the terms of the")


def known_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for full licences and notices, including common title and wording variants."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for identifier, body in _LICENSE_TEXTS.items():
        titles = [
            "",
            *(
                f"{article} {name}"
                for article in ("", "The")
                for name in _LICENSE_NAMES.get(identifier, ())
            ),
        ]
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield identifier, f"{title}\n{rights_notice}\n{body}"
    yield from _long_licenses()
    yield from _header_grants()
    for identifier, names in [
        *_LICENSE_NAMES.items(),
        *_gnu_names(),
        *_creative_commons_names(),
    ]:
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name in names:
            yield identifier, f"License: {name}"
            # "a" is grammatical only in "a ... License", and "a GPL" would collide with "AGPL" after normalisation.
            articles = (*_ARTICLES, "a") if name.endswith("License") else _ARTICLES
            for subject, verb, article in product(_SUBJECTS, _VERBS, articles):
                yield identifier, f"{subject} {verb} under {article} {name}"


def _long_licenses() -> Iterator[tuple[str, str]]:
    for file in sorted(
        files(__package__).joinpath("long_licenses").iterdir(),
        key=lambda file: file.name,
    ):
        text = file.read_text(encoding="utf-8").strip()
        for full_text in dict.fromkeys(
            [
                text,
                *(_FSF_ADDRESS.sub(address, text) for address in _OTHER_FSF_ADDRESSES),
            ]
        ):
            terms, end_marker, _ = full_text.partition(_END_OF_TERMS)
            for variant in dict.fromkeys([full_text, terms + end_marker, terms]):
                yield file.name.removesuffix(".txt"), variant


def _header_grants() -> Iterator[tuple[str, str]]:
    for opening, pointer in product(_APACHE_OPENINGS, _APACHE_POINTERS):
        yield "Apache-2.0", _APACHE_GRANT.format(opening=opening, pointer=pointer)
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version, work, (template, suffix) in product(
            versions, _GNU_WORKS, _GNU_TERMS.items()
        ):
            terms = template.format(version.removesuffix(".0"))
            yield f"{family}-{version}-{suffix}", _GNU_GRANT.format(
                work=work, name=name, terms=terms
            )


def _gnu_names() -> Iterator[tuple[str, list[str]]]:
    for family, (full_name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            version_aliases = sorted({version, version.removesuffix(".0")})
            names = [
                *map(
                    " ".join,
                    product(
                        (family, f"GNU {family}", full_name),
                        ("v", "version"),
                        version_aliases,
                    ),
                )
            ]
            yield f"{family}-{version}-only", names
            yield f"{family}-{version}-or-later", [f"{name} or later" for name in names]


def _creative_commons_names() -> Iterator[tuple[str, list[str]]]:
    for commercial_terms, derivative_terms, version in product(
        ([], ["NC"]), ([], ["SA"], ["ND"]), ("3.0", "4.0")
    ):
        terms = ["BY", *commercial_terms, *derivative_terms]
        identifier = f"CC-{'-'.join(terms)}-{version}"
        full_name = f"Creative Commons {'-'.join(_CREATIVE_COMMONS_TERMS[term] for term in terms)} {version}"
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield identifier, [
            f"{name} {suffix}"
            for name in (identifier, full_name, f"{full_name} {jurisdiction}")
            for suffix in ("", "License")
        ]
