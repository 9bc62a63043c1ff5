"""Templates for common license texts and the notices that refer to them, labeled by SPDX identifier."""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A license's reference text and the criteria for matching it.

    ``min_coverage`` is the fraction of words that must match; short notices can differ by a single word.
    Licenses share much of their wording, so a match must also contain all ``key_phrases``.
    ``form`` is one of ``text`` (the full license), ``header`` (its standard file header), ``notice`` or ``tag``.
    """

    license: str
    form: str
    text: str
    min_coverage: float = 0.6
    key_phrases: tuple[str, ...] = ()


def _stored_text(spdx: str) -> str:
    """Load a license text from package resources, stripping surrounding whitespace and trailing punctuation."""
    return (
        (files(__package__) / "texts" / f"{spdx}.txt")
        .read_text("utf-8")
        .strip()
        .rstrip(".!>]")
    )


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_OLD_MOZILLA = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
https://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY
OF ANY KIND, either express or implied. See the License for the specific language governing rights and limitations under
the License."""

_GNU_DOCUMENTATION = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version {version} or any later version published by the Free Software Foundation."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following: The copyright notices in the Software and this entire
statement, including the above license grant, this restriction and the following disclaimer, must be included in all
copies of the Software, in whole or in part, and all derivative works of the Software, unless such copies or derivative
works are solely in the form of machine-executable object code generated by a source language processor.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE
COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under
copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_DOCUMENTATION_VERSIONS = ("1.1", "1.2", "1.3")

_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_COMMONS = [
    (code, terms, version)
    for code, terms in _COMMONS_TERMS.items()
    for version in ("3.0", "4.0")
]

# Long licenses are stored in ``texts/``. They reference one another, so only their titles distinguish them.
_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0",
    **{
        f"MPL-{version}": f"Mozilla Public License, Version {version}"
        for version in ("1.1", "2.0")
    },
    **{
        spdx: f"{name}, Version {version}"
        for spdx, (name, version) in _GNU_LICENSES.items()
        if spdx != "AGPL-3.0"
    },
    **{
        f"GFDL-{version}": f"GNU Free Documentation License, Version {version}"
        for version in ("1.2", "1.3")
    },
}

# Each entry is (SPDX identifier, license text, *key phrases).
_TEXTS = [
    ("MIT", _MIT),
    (
        "JSON",
        _MIT.replace(
            "THE SOFTWARE IS",
            "The Software shall be used for Good, not Evil. THE SOFTWARE IS",
        ),
        "Evil",
    ),
    ("ISC", _ISC),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "BSD-4-Clause",
        f"{_BSD_CONDITIONS} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "advertising",
    ),
    ("Zlib", _ZLIB),
    ("BSL-1.0", _BOOST, "machine-executable object code"),
    ("Unlicense", _UNLICENSE),
    *((spdx, _stored_text(spdx), title) for spdx, title in _TITLES.items()),
]

_HEADERS = [
    ("Apache-2.0", _APACHE, "Apache"),
    ("MPL-1.1", _OLD_MOZILLA, "Mozilla Public License Version 1.1"),
    ("MPL-2.0", _MOZILLA, "Mozilla"),
    *(
        (spdx, _GNU.format(name=name, version=version), name, f"version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (
            f"GFDL-{version}",
            _GNU_DOCUMENTATION.format(version=version),
            f"Documentation License, Version {version}",
        )
        for version in _DOCUMENTATION_VERSIONS
    ),
]

_NOTICES = [
    ("MIT", "under the MIT License"),
    ("ISC", "under the ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("Unlicense", "free and unencumbered software released into the public domain"),
    *(
        (f"GFDL-{version}", f"GNU Free Documentation License, Version {version}")
        for version in _DOCUMENTATION_VERSIONS
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        (spdx, f"{name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-{version}", f"CC {code} {version}")
        for code, _, version in _COMMONS
    ),
    *(
        (f"CC-{code}-{version}", f"Creative Commons {terms} {version}")
        for code, terms, version in _COMMONS
    ),
]

_IDENTIFIERS = dict.fromkeys(spdx for spdx, *_ in _TEXTS + _HEADERS + _NOTICES)

TEMPLATES = (
    *(
        Template(spdx, "text", text, key_phrases=tuple(phrases))
        for spdx, text, *phrases in _TEXTS
    ),
    *(
        Template(spdx, "header", text, key_phrases=tuple(phrases))
        for spdx, text, *phrases in _HEADERS
    ),
    *(Template(spdx, "notice", text, 1.0) for spdx, text in _NOTICES),
    *(
        Template(spdx, "tag", f"SPDX-License-Identifier: {spdx}", 1.0)
        for spdx in _IDENTIFIERS
    ),
)
