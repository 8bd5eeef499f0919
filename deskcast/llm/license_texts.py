"""Default templates for licence scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a licence. A matching passage must contain all the ``required`` words."""

    license: str
    family: str
    text: str
    required: str = ""


# Maps each SPDX identifier to its licence family, followed by the names used in notices.
_LICENSE_METADATA = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "Zlib": ("permissive", "the zlib License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC0-1.0": ("public domain", "CC0 1.0"),
    "Unlicense": ("public domain", "the Unlicense"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "CC-BY-ND-4.0": ("restricted", "CC BY-ND 4.0"),
}

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under the terms of",
)

# The public texts of the short licences, and the standard headers of the long ones.
_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

{_WARRANTY_DISCLAIMER.format("AUTHORS OR COPYRIGHT HOLDERS")}"""

_UNLICENSE = f"""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

{_WARRANTY_DISCLAIMER.format("AUTHORS")}"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for
more details.

You should have received a copy of the {0} along with this program."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "Unlicense": _UNLICENSE,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MOZILLA,
    "GPL-2.0": _GNU.format("GNU General Public License", 2),
    "GPL-3.0": _GNU.format("GNU General Public License", 3),
    "LGPL-3.0": _GNU.format("GNU Lesser General Public License", 3),
    "AGPL-3.0": _GNU.format("GNU Affero General Public License", 3),
}

STANDARD_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, _LICENSE_METADATA[spdx_id][0], text)
        for spdx_id, text in LICENSE_TEXTS.items()
    ),
    *(
        LicenseTemplate(spdx_id, family, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id, (family, *_) in _LICENSE_METADATA.items()
    ),
    *(
        LicenseTemplate(
            spdx_id,
            family,
            f"{prefix} {title}",
            title.removeprefix("the ").removeprefix("a "),
        )
        for spdx_id, (family, *titles) in _LICENSE_METADATA.items()
        for title in titles
        for prefix in _NOTICE_PREFIXES
    ),
)
