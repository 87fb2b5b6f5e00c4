"""Licence notices to look for: SPDX identifier and text.

Words in double square brackets tell a notice from its neighbours: its name, version
and conditions. They must stand in the text as they are, in a row.
"""

import re
from importlib.resources import files

_GNU = [("GPL", "GNU General Public License", ["1", "2", "3"]), ("LGPL", "GNU Library General Public License", ["2"]),
        ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
        ("AGPL", "GNU Affero General Public License", ["3"]), ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"])]

# Names as they stand in one line statements.
_NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("LicenseRef-BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-1.1", "Mozilla Public License 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-2.0", "Eclipse Public License, version 2.0"),
]
_GNU_HEADERS = []
for _short, _name, _versions in _GNU:
    for _version in _versions:
        _id = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        for _tail, _kind in (("", "only"), (" or later", "or-later"), (" or any later version", "or-later"),
                             (" or (at your option) any later version", "or-later")):
            _NAMES += [(f"{_id}-{_kind}", f"{_name}{link}{_version}{_tail}") for link in (", version ", " v")]
        _NAMES.append((f"{_id}-only", f"{_short}v{_version}"))
        for _tail, _kind in (("", "only"), (", or (at your option) any later version", "or-later")):
            _GNU_HEADERS += [(f"{_id}-{_kind}", f"""{start} you can redistribute it and/or modify it under the terms of
                the [[{_name}]] as published by the Free Software Foundation{link}[[version {_version} of the
                License{_tail}]].""") for start in ("This program is free software:", "This library is free software;")
                for link in ("; either ", "; ")]

_CONDITIONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
               ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
               ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
_COMMONS = [(f"CC-{short}-{version}", text) for short, name in _CONDITIONS for version, scope in (
    ("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")) for text in (
    f"Licensed under [[CC {short} {version}]].",
    f"This work is licensed under a Creative Commons [[{name} {version}]] {scope} License.")]

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_ENDORSEMENT = """Neither the [[name of]] the copyright holder nor the names of its contributors [[may be used to endorse
    or promote products]] derived from this software without specific prior written permission."""
_ADVERTISING = """3. [[All advertising materials]] mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""

# Full texts, with the title that tells them apart.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0", "Artistic-1.0-Perl": "The Artistic License",
    "CC0-1.0": "CC0 1.0 Universal", "GFDL-1.2-only": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3-only": "GNU Free Documentation License Version 1.3", "GPL-1.0-only": "GNU General Public License Version 1",
    "GPL-2.0-only": "GNU General Public License Version 2", "GPL-3.0-only": "GNU General Public License Version 3",
    "LGPL-2.0-only": "GNU Library General Public License Version 2",
    "LGPL-2.1-only": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0-only": "GNU Lesser General Public License Version 3", "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def _full_text(name: str, title: str) -> str:
    text = files("bonusgrid.llm").joinpath("licenses", f"{name}.txt").read_text("utf-8")
    return re.sub(r"\W+".join(map(re.escape, title.split())), r"[[\g<0>]]", text, count=1, flags=re.IGNORECASE)


NOTICES = [
    *[(name, f"{start} [[{text}]]") for name, text in _NAMES for start in (
        "Licensed under the", "Released under the", "Distributed under the", "This work is licensed under the",
        "This project is licensed under the", "This project is licensed under the terms of the")],
    *_COMMONS,
    *_GNU_HEADERS,
    ("BSD-2-Clause", _REDISTRIBUTION),
    ("BSD-3-Clause", f"{_REDISTRIBUTION} 3. {_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{_REDISTRIBUTION} {_ADVERTISING} 4. {_ENDORSEMENT}"),
    ("Apache-2.0", """Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies."""),
    *[(name, _full_text(name, title)) for name, title in _TITLES.items()],
]
