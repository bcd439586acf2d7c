"""License notices and short license texts, by SPDX identifier.

Longer licenses are known by the notice that files carry; their full texts repeat
it in an appendix. Names, years and addresses, which vary, are left out.
"""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice, and the phrase of five words or more without which it names another license."""

    license: str
    text: str
    telling: str | None = None


_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""

_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by"""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""


def _gnu_notices(short: str, name: str, version: str) -> list[Notice]:
    """The file notices of one GNU license: for this version or later ones, and for this version only."""
    spdx = f"{short}-{version if '.' in version else version + '.0'}"
    terms = f"the terms of the {name}"
    published = "as published by the Free Software Foundation"
    start = "This program is free software; you can redistribute it and/or modify it under"
    warranty = f"""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
    later = f"{terms} {published}; either version {version} of the License"
    this = f"{terms} {published}; version {version}"
    linked = f"{terms} version {version} {published}"
    short_form = f"licensed under the {name}, version {version}"
    return [
        Notice(f"{spdx}-or-later", f"{start} {later}, or (at your option) any later version. {warranty}", later),
        Notice(f"{spdx}-only", f"{start} {this}. {warranty}", this),
        Notice(f"{spdx}-only", f"{start} {this} of the License. {warranty}", this),
        Notice(f"{spdx}-only", f"{start} {linked}. {warranty}", linked),
        Notice(f"{spdx}-only", f"This work is {short_form}.", short_form),
    ]


NOTICES = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    Notice("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_DISCLAIMER}"),
    Notice("BSD-3-Clause", f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}", "used to endorse or promote products"),
    Notice(
        "BSD-4-Clause",
        f"{_BSD_GRANT} {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "All advertising materials mentioning features",
    ),
    Notice(
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0",
    ),
    Notice(
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0"),
    Notice(
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License 2.0",
    ),
    *_gnu_notices("GPL", "GNU General Public License", "2"),
    *_gnu_notices("GPL", "GNU General Public License", "3"),
    *_gnu_notices("LGPL", "GNU Lesser General Public License", "2.1"),
    *_gnu_notices("LGPL", "GNU Lesser General Public License", "3"),
    *_gnu_notices("AGPL", "GNU Affero General Public License", "3"),
    Notice("ISC", f"{_ISC_GRANT}{_ISC_CONDITION} {_ISC_DISCLAIMER}", _ISC_CONDITION),
    Notice("0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}", "fee is hereby granted. THE SOFTWARE"),
    Notice("MIT", "Released under the MIT License."),
    Notice("MIT", "Licensed under the MIT License."),
    Notice("MIT", f"{_MIT_GRANT}{_MIT_CONDITION} {_AS_IS}", "subject to the following conditions"),
    Notice("MIT-0", f"{_MIT_GRANT}. {_AS_IS}", "furnished to do so. THE SOFTWARE"),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License, v. 2.0",
    ),
    Notice(
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    ),
)
