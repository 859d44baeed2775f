"""License phrases and templates in the markup that :mod:`kestrel.llm.licenses` compiles."""

from __future__ import annotations

#: A license's usual names, and the label each stands for.
PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

COPYRIGHT = "<<beginOptional>>Copyright <<beginOptional>>(c)<<endOptional>> <<var;words=40>><<endOptional>>"

MIT = f"""<<beginOptional>>The MIT License <<beginOptional>>(MIT)<<endOptional>><<endOptional>> {COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL <<var;words=12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

ISC = f"""<<beginOptional>>ISC License<<endOptional>> {COPYRIGHT}
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;words=8>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;words=8>> BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_HEAD = f"""{COPYRIGHT} <<beginOptional>>All rights reserved.<<endOptional>>
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_NAMES = """<<beginOptional>>3.<<endOptional>> Neither the name of <<var;words=12>> nor the names of
<<var;words=3>> contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY <<var;words=12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;words=12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Notices that name a license with its version; {v} is the version's first number.
_GPL = "GNU General Public License <<beginOptional>>as published by the Free Software Foundation; either<<endOptional>> version {v}"
_LATER = "<<beginOptional>>.0<<endOptional>> <<beginOptional>>of the License<<endOptional>> or (at your option) any later version"
_APACHE = "<<beginOptional>>Licensed under the<<endOptional>> Apache License, Version 2.0"


def _creative_commons() -> list[tuple[str, str]]:
    """Short and long notices of the attribution licenses, versions 1 to 4."""
    words = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
    found = []
    for parts in ((), ("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa")):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            label = "-".join(("cc-by", *parts, version))
            long = " ".join(("Creative Commons Attribution", *(words[p] for p in parts)))
            found.append((label, f"CC BY {' '.join(parts)} {version}"))
            found.append((label, f"{long} {version} <<beginOptional>>International<<endOptional>> License"))
    return found


#: Labels and templates of whole license texts and of notices that name a version.
TEMPLATES = (
    ("mit", MIT),
    ("isc", ISC),
    ("bsd-2-clause", f"{_BSD_HEAD} {_BSD_TAIL}"),
    ("bsd-3-clause", f"{_BSD_HEAD} {_BSD_NAMES} {_BSD_TAIL}"),
    ("apache-2.0", _APACHE),
    *((f"gpl-{v}.0", _GPL.format(v=v)) for v in (1, 2, 3)),
    *((f"gpl-{v}.0-or-later", f"{_GPL.format(v=v)} {_LATER}") for v in (1, 2, 3)),
    *_creative_commons(),
)
