"""Default license texts and notices to match documents against when the caller provides no templates."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license. `license` is the SPDX identifier, if one exists."""

    license: str
    category: str
    text: str


# License identifier -> (category, *aliases used in notices).
NAMED_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "Creative Commons Zero"),
    "Unlicense": ("public_domain",),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD License", "New BSD License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "BSL-1.0": ("permissive", "Boost Software License"),
    "MPL-2.0": ("weak_copyleft", "Mozilla Public License, Version 2.0"),
    "EPL-2.0": ("weak_copyleft", "Eclipse Public License, Version 2.0"),
}
# GNU license family -> (category, name, versions).
GNU_LICENSES = {
    "LGPL": ("weak_copyleft", "GNU Lesser General Public License", ("2.1", "3.0")),
    "GPL": ("copyleft", "GNU General Public License", ("2.0", "3.0")),
    "AGPL": ("copyleft", "GNU Affero General Public License", ("3.0",)),
    "GFDL": ("copyleft", "GNU Free Documentation License", ("1.2", "1.3")),
}
# Creative Commons license family -> (category, name). All families share the versions listed below.
CREATIVE_COMMONS_LICENSES = {
    "CC-BY": ("permissive", "Attribution"),
    "CC-BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "CC-BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "CC-BY-NC": ("restricted", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
# Phrases that precede the license name in a notice.
NOTICE_PREFIXES = [
    *(
        f"{verb} under{article}"
        for verb in ("licensed", "released", "distributed", "available")
        for article in ("", " the", " a")
    ),
    "under the terms of the",
    "subject to the terms of the",
]

# Standard text of short licenses and license headers.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
GNU_HEADER = "under the terms of the {name} as published by the Free Software Foundation, either version {version}"


def _build_notice_templates(
    identifier: str, category: str, *aliases: str
) -> list[LicenseTemplate]:
    notices = [
        f"{prefix} {name}"
        for name in (identifier, *aliases)
        for prefix in NOTICE_PREFIXES
    ]
    return [
        LicenseTemplate(identifier, category, text)
        for text in (*notices, f"SPDX-License-Identifier: {identifier}")
    ]


def default_templates() -> list[LicenseTemplate]:
    """Return templates for the standard texts above and for every combination of notice prefix and license name."""
    templates = [
        LicenseTemplate("MIT", "permissive", MIT_TEXT),
        LicenseTemplate("ISC", "permissive", ISC_TEXT),
        LicenseTemplate("BSD-2-Clause", "permissive", BSD_TEXT.format(third_clause="")),
        LicenseTemplate(
            "BSD-3-Clause", "permissive", BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE)
        ),
        LicenseTemplate("Apache-2.0", "permissive", APACHE_HEADER),
        LicenseTemplate("Unlicense", "public_domain", UNLICENSE_OPENING),
        LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
    ]
    for identifier, metadata in NAMED_LICENSES.items():
        templates += _build_notice_templates(identifier, *metadata)
    for family, (category, name, versions) in GNU_LICENSES.items():
        templates += _build_notice_templates(family, category, name, f"GNU {family}")
        for version in versions:
            identifier = f"{family}-{version}"
            templates += _build_notice_templates(
                identifier, category, f"{name} {version}", f"GNU {identifier}"
            )
            templates.append(
                LicenseTemplate(
                    identifier, category, GNU_HEADER.format(name=name, version=version)
                )
            )
    for family, (category, name) in CREATIVE_COMMONS_LICENSES.items():
        templates += _build_notice_templates(
            family, category, f"Creative Commons {name}"
        )
        for version in CREATIVE_COMMONS_VERSIONS:
            templates += _build_notice_templates(
                f"{family}-{version}", category, f"Creative Commons {name} {version}"
            )
    return templates
