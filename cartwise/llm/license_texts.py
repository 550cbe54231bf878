"""License notices, headers and texts by SPDX identifier.

Square brackets mark the words that tell a license from its relatives.  Long
licenses lie word for word in ``license_files``.
"""

from __future__ import annotations

from importlib.resources import files

# One sentence that names the license.
NOTICES = {
    "Apache-2.0": "Licensed under the [Apache License], Version [2.0].",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0].",
    "GPL-3.0-only": "This work is licensed under the [GNU General Public License], version [3].",
    "MIT": "Released under the [MIT License].",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0].",
    "BSD-3-Clause": "Released under the [BSD 3-Clause] License.",
    "BSD-2-Clause": "Released under the [BSD 2-Clause] License.",
    "CC-BY-4.0": "Licensed under [CC BY 4.0].",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4.0].",
    "CC-BY-ND-4.0": "Licensed under [CC BY-ND 4.0].",
    "CC-BY-NC-SA-4.0": "Licensed under [CC BY-NC-SA 4.0].",
    "CC-BY-NC-ND-4.0": "Licensed under [CC BY-NC-ND 4.0].",
    "GPL-2.0-only": "This work is licensed under the [GNU General Public License], version [2].",
    "LGPL-3.0-only": "This work is licensed under the [GNU Lesser General Public License], version [3].",
    "AGPL-3.0-only": "This work is licensed under the [GNU Affero General Public License], version [3].",
}

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [Redistributions of source code must retain] the above copyright notice, this list of conditions
and the following disclaimer. [Redistributions in binary form must reproduce] the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}General Public
License] as published by the Free Software Foundation, either version [{version}] of the License, or (at your option) [any later
version]."""

# The titles of the licenses in license_files.
TITLES = {
    "Apache-2.0": "Apache License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2-only": "GNU Free Documentation License",
    "GFDL-1.3-only": "GNU Free Documentation License",
    "GPL-1.0-only": "GNU GENERAL PUBLIC LICENSE",
    "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE",
    "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE",
    "LGPL-2.0-only": "GNU LIBRARY GENERAL PUBLIC LICENSE",
    "LGPL-2.1-only": "GNU LESSER GENERAL PUBLIC LICENSE",
    "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def full_texts() -> list[tuple[str, str]]:
    """The long licenses, each with its title in square brackets."""
    folder = files("cartwise.llm") / "license_files"
    return [
        (name, (folder / f"{name}.txt").read_text("utf-8").replace(title, f"[{title}]", 1)) for name, title in TITLES.items()
    ]


# Short full texts and file headers.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this [permission notice]
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", _BSD + _AS_IS),
    ("BSD-3-Clause", _BSD + """Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or
promote products] derived from this software without specific prior written permission. """ + _AS_IS),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this [permission notice appear in all copies]. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Unlicense", """This is free and unencumbered software released into the [public domain]. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""),
    ("Apache-2.0", """Licensed under the [Apache License], Version [2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    *((f"{short}-{version}.0-or-later", _GNU.format(name=name, version=version))
      for short, name, version in (("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser ", 3), ("AGPL", "Affero ", 3))),
    ("LGPL-2.1-or-later", _GNU.format(name="Lesser ", version="2.1")),
]
