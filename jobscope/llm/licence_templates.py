"""Licence texts and notices that the licence scan compares with.

Keys are SPDX identifiers, without the version where a notice names none.  The texts are the
public wording without copyright lines; short notices stand beside the full text of the same
licence.

The best match decides, so licences that differ in a word or a number each have the same
forms here.  A form has enough words of its own that the words common to all notices, such as
"licensed under the", never reach the scan's threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_2_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

BSD_3_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License.
"""

MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

MPL_1_NOTICE = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software
distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied.
See the License for the specific language governing rights and limitations under the License.
"""

EPL_NOTICE = """
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is
available at https://www.eclipse.org/legal/epl-2.0/
"""

EPL_1_NOTICE = """
All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public
License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html
"""

ZLIB_TEXT = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The
origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered
source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice
may not be removed or altered from any source distribution.
"""

UNLICENSE_TEXT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means.
"""

BOOST_TEXT = """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the
Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do
so, all subject to the following:
"""

BOOST_NOTICE = """
Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)
"""

GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {terms}. This {work} is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""

GNU_TERMS = (
    "{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
    "{name} as published by the Free Software Foundation, version {version} of the License",
    "{name} version {version} as published by the Free Software Foundation",
)

#: Abbreviation, name and versions.
GNU_LICENCES = (
    ("GPL", "GNU General Public License", ("3", "2", "1")),
    ("LGPL", "GNU Lesser General Public License", ("3", "2.1", "2")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

#: Names that stand in one-line notices.
NAMES = (
    ("MIT", "MIT", "MIT License"),
    ("ISC", "ISC", "ISC License"),
    ("BSD", "BSD", "BSD License"),
    ("0BSD", "Zero-Clause BSD License", "BSD Zero Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    ("BSD-4-Clause", "BSD 4-Clause License", "4-Clause BSD License", "Original BSD License", "BSD-4-Clause"),
    ("Apache", "Apache License"),
    *((f"Apache-{v}", f"Apache License, Version {v}", f"Apache License {v}", f"Apache {v} License", f"Apache {v}") for v in ("2.0", "1.1", "1.0")),
    ("MPL", "Mozilla Public License"),
    *(
        (f"MPL-{v}", f"Mozilla Public License, Version {v}", f"Mozilla Public License, v. {v}", f"Mozilla Public License {v}")
        for v in ("2.0", "1.1", "1.0")
    ),
    ("EPL", "Eclipse Public License"),
    *(
        (f"EPL-{v}", f"Eclipse Public License, Version {v}", f"Eclipse Public License v{v}", f"Eclipse Public License {v}")
        for v in ("2.0", "1.0")
    ),
    ("BSL-1.0", "Boost Software License", "Boost Software License, Version 1.0", "Boost Software License 1.0"),
    ("Zlib", "zlib License"),
    ("CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    ("OFL-1.1", "SIL Open Font License", "SIL Open Font License, Version 1.1"),
    ("GFDL", "GNU Free Documentation License"),
    *((f"GFDL-{v}", f"GNU Free Documentation License, Version {v}") for v in ("1.3", "1.2", "1.1")),
)

ABBREVIATIONS = (
    ("0BSD", "0BSD"),
    ("Unlicense", "Unlicense"),
    ("CC0-1.0", "CC0", "CC0 1.0"),
    ("MPL", "MPL"),
    *((f"MPL-{v}", f"MPL {v}", f"MPL v{v}") for v in ("2.0", "1.1", "1.0")),
    ("EPL", "EPL"),
    *((f"EPL-{v}", f"EPL {v}", f"EPL v{v}") for v in ("2.0", "1.0")),
    ("GFDL", "GFDL"),
    *((f"GFDL-{v}", f"GFDL {v}", f"GFDL v{v}") for v in ("1.3", "1.2", "1.1")),
)

#: The parts of Creative Commons licences, each as written in full.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"),
    ("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"),
)
CREATIVE_COMMONS_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic"))


def one_line(licence: str, *names: str) -> Iterator[tuple[str, str]]:
    """Notices that only name the licence."""
    for name in names:
        for verb in ("Licensed", "Released", "Distributed", "Available"):
            yield licence, f"{verb} under {name}."
            # With one word of its own, this form would be found in any "licensed under the".
            if " " in name or "-" in name:
                yield licence, f"{verb} under the {name}."


def abbreviated(licence: str, *names: str) -> Iterator[tuple[str, str]]:
    """Notices with a name that means nothing but the licence."""
    for name in names:
        yield licence, f"under {name}."
        # "under the GNU" alone would be found in the longer form.
        yield licence, "the GNU " + name[4:] if name.startswith("GNU ") and name.count(" ") == 1 else f"under the {name}."


def gnu_licences() -> Iterator[tuple[str, str]]:
    for short, name, versions in GNU_LICENCES:
        # Long enough not to be found in "a copy of the GNU General Public License".
        yield short, f"is licensed under {name}."
        yield short, f"is licensed under the {name}."
        yield from abbreviated(short, short, f"GNU {short}")
        for version in versions:
            full = version if "." in version else f"{version}.0"
            licence = f"{short}-{full}"
            for work in ("program", "library"):
                for terms in GNU_TERMS:
                    yield licence, GNU_NOTICE.format(work=work, name=name, terms=terms.format(name=name, version=version))
            yield licence, f"This work is licensed under the {name}, version {version}."
            yield licence, f"Licensed under version {version} of the {name}."
            numbers = (f"version {version}", f"v{version}", f"v{full}", full)
            yield from one_line(licence, *(f"{name} {n}" for n in numbers))
            yield from abbreviated(licence, *(f"{called} {n}" for called in (short, f"GNU {short}") for n in numbers))
            yield from abbreviated(licence, f"{short}v{version}", f"GNU {short}v{version}")


def creative_commons() -> Iterator[tuple[str, str]]:
    for parts, *names in CREATIVE_COMMONS:
        yield f"CC-{parts}", f"Licensed under CC {parts}."
        for name in names:
            yield f"CC-{parts}", f"This work is licensed under a Creative Commons {name} License."
            yield f"CC-{parts}", f"the Creative Commons {name} License."
        for version, reach in CREATIVE_COMMONS_VERSIONS:
            licence = f"CC-{parts}-{version}"
            yield licence, f"Licensed under CC {parts} {version}."
            for name in names:
                yield licence, f"This work is licensed under a Creative Commons {name} {version} {reach} License."
                yield licence, f"This work is licensed under a Creative Commons {name} {version} License."
                yield licence, f"the Creative Commons {name} {version} {reach} License."
                yield licence, f"the Creative Commons {name} License {version}."


def every_template() -> Iterator[tuple[str, str]]:
    found = [
        ("MIT", MIT_TEXT),
        ("ISC", ISC_TEXT),
        ("BSD-2-Clause", BSD_2_TEXT + BSD_DISCLAIMER),
        ("BSD-3-Clause", BSD_2_TEXT + BSD_3_CLAUSE + BSD_DISCLAIMER),
        ("Apache-2.0", APACHE_NOTICE),
        ("MPL-2.0", MPL_NOTICE),
        ("MPL-1.1", MPL_1_NOTICE),
        ("EPL-2.0", EPL_NOTICE),
        ("EPL-1.0", EPL_1_NOTICE),
        ("Zlib", ZLIB_TEXT),
        ("Unlicense", UNLICENSE_TEXT),
        ("BSL-1.0", BOOST_TEXT),
        ("BSL-1.0", BOOST_NOTICE),
        *(form for row in NAMES for form in one_line(*row)),
        *(form for row in ABBREVIATIONS for form in abbreviated(*row)),
        *gnu_licences(),
        *creative_commons(),
    ]
    yield from found
    for licence in dict.fromkeys(licence for licence, _ in found):
        yield licence, f"License-Identifier: {licence}"


TEMPLATES: tuple[tuple[str, str], ...] = tuple(every_template())
