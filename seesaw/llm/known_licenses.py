"""Built-in catalogue for the licence scan: public licence texts, standard headers and one-line notices."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive for reuse.
LICENSE_CATEGORIES = PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseText(NamedTuple):
    """A licence text variant, with its SPDX identifier and its category from ``LICENSE_CATEGORIES``."""

    license: str
    terms: str
    text: str


class LicenseDigest(NamedTuple):
    """A licence text variant stored only as the lowercase hex SHA-256 of its ``licenses.normalize_license_text``."""

    license: str
    terms: str
    digest: str


# Digests of the official texts of long licences. Where a licence has two, the second is the text without its appendix.
KNOWN_DIGESTS = (
    LicenseDigest(
        "Apache-2.0",
        PERMISSIVE,
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ),
    LicenseDigest(
        "Apache-2.0",
        PERMISSIVE,
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    LicenseDigest(
        "Artistic-1.0-Perl",
        PERMISSIVE,
        "b957a9eaec1e1099a1bd5608d0feda9339117271a9fc102abbc97540c1e790e7",
    ),
    LicenseDigest(
        "CC0-1.0",
        PUBLIC_DOMAIN,
        "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    ),
    LicenseDigest(
        "GFDL-1.2",
        COPYLEFT,
        "7e1bd8b55f8bc8f0f2ecb39e2f7eadd5eb7831c62436af47a131371bb36341c4",
    ),
    LicenseDigest(
        "GFDL-1.3",
        COPYLEFT,
        "bcea486508fbf96b3b475e252765c55517c226acf19898785425506be6025ad5",
    ),
    LicenseDigest(
        "GPL-1.0",
        COPYLEFT,
        "8518125a238c0ebc5ef1fd288b221802fae057ef6758bdb0ef5cf42770127882",
    ),
    LicenseDigest(
        "GPL-1.0",
        COPYLEFT,
        "391de8a513fcd9a2598d54343d023f64778b62dafcc167bd74c0dda3b0a006d1",
    ),
    LicenseDigest(
        "GPL-2.0",
        COPYLEFT,
        "d43b1fdbb3abb63827fc63d152e0ce321644d43bce5faeea97b6670bb488797d",
    ),
    LicenseDigest(
        "GPL-2.0",
        COPYLEFT,
        "c2af6b152a6e285e083d0a1fb6ea286f5e2ecf33a064362e8fc5146b4986a99f",
    ),
    LicenseDigest(
        "GPL-3.0",
        COPYLEFT,
        "9e9e5510eaee48b97e61778eb314cab34e602482df3e76432cc2f069b3710e81",
    ),
    LicenseDigest(
        "GPL-3.0",
        COPYLEFT,
        "3c224e5488a88af697271216b752d42d3b6c58e21f3ffbc0f3189ddb7e9779ba",
    ),
    LicenseDigest(
        "LGPL-2.0",
        COPYLEFT,
        "87593f1ccd6872b2fe5d29af867c0b9686b9ec81b1e76a34486814cbd603246c",
    ),
    LicenseDigest(
        "LGPL-2.0",
        COPYLEFT,
        "9b63b51ba5f523c40c78b39b50105db0ee0ffa525e495e2922d86888fd21ec67",
    ),
    LicenseDigest(
        "LGPL-2.1",
        COPYLEFT,
        "cceb65dd0465b28938e69ac0f7ee5aabc1d3c4c5210f1e2c9a50173525809163",
    ),
    LicenseDigest(
        "LGPL-2.1",
        COPYLEFT,
        "36fcc84590c2e0bfb0a99ae010163685d70fd809757b3aae27da45e9cf3ecf3c",
    ),
    LicenseDigest(
        "LGPL-3.0",
        COPYLEFT,
        "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",
    ),
    LicenseDigest(
        "MPL-1.1",
        COPYLEFT,
        "7b4b5986cd590b69d92932c3f21f1f7c8151049ecb91c9a582acdc349cf2c172",
    ),
    LicenseDigest(
        "MPL-2.0",
        COPYLEFT,
        "dc9023fab55c2fc1e4aa99c12dcda1a4d13b0acbf2ba94f35685c3432eb2418a",
    ),
)

# One-line notices are generated from every combination of subject, verb, connector and licence name.
_SUBJECTS = (
    "",
    "This work is",
    "This document is",
    "This file is",
    "This project is",
    "This software is",
)
_VERBS = ("licensed", "released", "distributed", "published", "available")
_CONNECTORS = ("under", "under the", "under the terms of the")

# Maps each Creative Commons licence code to its full name and category.
_CREATIVE_COMMONS_LICENSES = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", RESTRICTED),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", RESTRICTED),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", RESTRICTED),
}
# The GNU licences: short name, full name and version.
_GNU_LICENSES = (
    ("GPL", "General Public License", "2.0"),
    ("GPL", "General Public License", "3.0"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0"),
    ("AGPL", "Affero General Public License", "3.0"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""


def get_known_license_texts() -> list[LicenseText]:
    """Return every licence text variant in the built-in catalogue."""
    license_texts = [
        LicenseText(
            "LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved."
        )
    ]

    def add_license(
        spdx_id: str, category: str, aliases: list[str], *bodies: str
    ) -> None:
        notices = map(
            " ".join,
            product(
                _SUBJECTS,
                _VERBS,
                _CONNECTORS,
                [spdx_id, f"{spdx_id} License", *aliases],
            ),
        )
        titles = [
            "",
            *(
                f"{article} {name}"
                for article in ("", "The")
                for name in [f"{spdx_id} License", *aliases]
            ),
        ]
        texts = [
            f"SPDX-License-Identifier: {spdx_id}",
            *notices,
            *map("\n".join, product(titles, bodies)),
        ]
        license_texts.extend(LicenseText(spdx_id, category, text) for text in texts)

    add_license("MIT", PERMISSIVE, ["MIT License (MIT)"], _MIT)
    add_license(
        "ISC", PERMISSIVE, [], f"{_ISC_GRANT}, {_ISC_CONDITION}\n{_ISC_DISCLAIMER}"
    )
    add_license(
        "0BSD",
        PERMISSIVE,
        ["BSD Zero Clause License"],
        f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    )
    add_license(
        "BSD-2-Clause",
        PERMISSIVE,
        ["Simplified BSD License"],
        f"{_BSD_GRANT}\n{_BSD_DISCLAIMER}",
    )
    add_license(
        "BSD-3-Clause",
        PERMISSIVE,
        ["New BSD License"],
        f"{_BSD_GRANT}\n{_BSD_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
    )
    apache_aliases = [
        "Apache License 2.0",
        "Apache License, Version 2.0",
        'Apache License, Version 2.0 (the "License")',
    ]
    add_license("Apache-2.0", PERMISSIVE, apache_aliases, _APACHE_HEADER)
    add_license(
        "MPL-2.0",
        COPYLEFT,
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
        _MOZILLA_HEADER,
    )
    add_license("CC0-1.0", PUBLIC_DOMAIN, ["CC0", "CC0 1.0 Universal"])
    add_license("Unlicense", PUBLIC_DOMAIN, [])
    for short_name, name, spdx_version in _GNU_LICENSES:
        version = spdx_version.removesuffix(".0")
        aliases = map(
            " ".join,
            product(
                (short_name, f"GNU {short_name}", f"GNU {name}"),
                ("v", "version"),
                [version],
            ),
        )
        headers = (
            _GNU_HEADER.format(work=work, name=name, version=version)
            for work in ("program", "library")
        )
        add_license(
            f"{short_name}-{spdx_version}",
            COPYLEFT,
            [*aliases, f"GNU {name} v{spdx_version}"],
            *headers,
        )
    for (code, (full_name, category)), version in product(
        _CREATIVE_COMMONS_LICENSES.items(), ("3.0", "4.0")
    ):
        name = f"Creative Commons {full_name} {version}"
        add_license(
            f"CC-{code}-{version}",
            category,
            [f"{name} License", f"{name} International License"],
        )
    return license_texts
