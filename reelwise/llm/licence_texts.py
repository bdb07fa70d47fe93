"""Built-in licence texts and notices, keyed by SPDX identifier."""

from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# SPDX id -> (category, names used in notices, full texts or standard headers).
_LICENCES = {
    "MIT": ("permissive", ["MIT"], [_MIT]),
    "ISC": ("permissive", ["ISC"], [_ISC]),
    "BSD-2-Clause": (
        "permissive",
        ["BSD 2-Clause"],
        [_BSD_TWO_CLAUSES + _BSD_DISCLAIMER],
    ),
    "BSD-3-Clause": (
        "permissive",
        ["BSD 3-Clause"],
        [_BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER],
    ),
    "Apache-2.0": (
        "permissive",
        ["Apache 2.0", "Apache License, Version 2.0"],
        [_APACHE_HEADER],
    ),
    "MPL-2.0": (
        "copyleft",
        ["MPL 2.0", "Mozilla Public License 2.0"],
        [_MOZILLA_HEADER],
    ),
    "GPL-2.0-only": (
        "copyleft",
        ["GPLv2", "GNU General Public License, version 2"],
        [],
    ),
    "GPL-3.0-only": (
        "copyleft",
        ["GPLv3", "GNU General Public License, version 3"],
        [],
    ),
    "GPL-2.0-or-later": (
        "copyleft",
        ["GPLv2 or later"],
        [_GNU_HEADER.format("General", 2)],
    ),
    "GPL-3.0-or-later": (
        "copyleft",
        ["GPLv3 or later"],
        [_GNU_HEADER.format("General", 3)],
    ),
    "LGPL-3.0-or-later": ("copyleft", [], [_GNU_HEADER.format("Lesser General", 3)]),
    "AGPL-3.0-or-later": ("copyleft", [], [_GNU_HEADER.format("Affero General", 3)]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0"], []),
    "CC-BY-4.0": ("permissive", ["CC BY 4.0"], []),
    "CC-BY-SA-4.0": ("copyleft", ["CC BY-SA 4.0"], []),
    "CC-BY-ND-4.0": ("no_derivatives", ["CC BY-ND 4.0"], []),
    "CC-BY-NC-4.0": ("non_commercial", ["CC BY-NC 4.0"], []),
    "CC-BY-NC-SA-4.0": ("non_commercial", ["CC BY-NC-SA 4.0"], []),
    "CC-BY-NC-ND-4.0": ("non_commercial", ["CC BY-NC-ND 4.0"], []),
    ALL_RIGHTS_RESERVED: ("reserved", [], ["All rights reserved."]),
}

# One-line notices combine a subject, verb and name, e.g. "Released under the MIT License".
_SUBJECTS = (
    "",
    "This work is ",
    "This project is ",
    "This software is ",
    "This file is ",
)
_VERBS = ("licensed", "released", "distributed")
_NAME_TEMPLATES = ("{}", "the {}", "the {} License")

# A licence file may start with a title and have "All rights reserved" below its copyright line.
_TITLE_TEMPLATES = ("", "{} License", "The {} License", "The {0} License ({0})")
_RIGHTS_NOTICES = ("", "All rights reserved.")


def known_texts() -> list[tuple[str, str, str]]:
    """Return (licence, category, text) for every text, header, one-line notice and SPDX tag."""
    rows = []
    for licence, (category, names, texts) in _LICENCES.items():
        notices = [
            f"{subject}{verb} under {template.format(name)}"
            for subject, verb, template, name in product(
                _SUBJECTS, _VERBS, _NAME_TEMPLATES, names
            )
        ]
        file_texts = [
            f"{title.format(name)}\n{rights_notice}\n{text}"
            for title, name, rights_notice, text in product(
                _TITLE_TEMPLATES, names, _RIGHTS_NOTICES, texts
            )
        ]
        tag = f"SPDX-License-Identifier: {licence}"
        rows += [
            (licence, category, text) for text in [*file_texts, *texts, *notices, tag]
        ]
    return rows
