"""Whole licence texts and the standard headers that files carry, by licence."""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_GNU_HEADER = """is free software; you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation; either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
# Where the licence is to be found, in the wordings of different years.
_GNU_ENDINGS = (
    "",
    " You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.",
    """ You should have received a copy of the {name} along with this program; if not, write to the Free Software
Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
)

_HEADERS = (
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    ),
    (
        "Apache-2.0",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    (
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/
Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express
or implied. See the License for the specific language governing rights and limitations under the License.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
)

_NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. This Corresponding Source shall include the
Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to
the following paragraph. """


def _affero(gpl: str) -> str:
    """The Affero licence is the GPL under its own name, with another section 13."""
    before, rest = gpl.split("13. Use with the GNU Affero General Public License.")
    named = [re.sub(r"(?i)GNU General Public License", "GNU Affero General Public License", t) for t in (before, rest)]
    return named[0] + _NETWORK_USE + named[1]


def _non_commercial(attribution: str) -> str:
    """The licence for non-commercial use is the attribution licence with a narrower grant."""
    text = re.sub(r"Attribution 4\.0", "Attribution-NonCommercial 4.0", attribution)
    text = text.replace("in whole or in part; and", "in whole or in part, for NonCommercial purposes only; and")
    text = text.replace("and Share Adapted Material.", "and Share Adapted Material for NonCommercial purposes only.")
    text = text.replace(
        "reserves any right to collect such royalties.",
        "reserves any right to collect such royalties, including when the Licensed Material is used other than for "
        "NonCommercial purposes.",
    )
    meaning = (
        "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. "
        "For purposes of this Public License, the exchange of the Licensed Material for other material subject to Copyright "
        "and Similar Rights by digital file-sharing or similar means is NonCommercial provided there is no payment of "
        "monetary compensation in connection with the exchange. "
    )
    return text.replace("Share means to provide", meaning + "Share means to provide")


@cache
def license_templates() -> tuple[tuple[str, str], ...]:
    """(licence, text) of all whole licences and multi-line headers."""
    folder = files("pagemill.llm") / "license_texts"
    found = sorted((f.name.removesuffix(".txt"), " ".join(f.read_text("utf-8").split())) for f in folder.iterdir())
    whole = dict(found)
    whole["AGPL-3.0"] = _affero(whole["GPL-3.0"])
    whole["CC-BY-NC-4.0"] = _non_commercial(whole["CC-BY-4.0"])
    gnu = [
        (f"{short}-{version if '.' in version else version + '.0'}", (_GNU_HEADER + ending).format(name=name, version=version))
        for short, name, versions in _GNU
        for version in versions
        for ending in _GNU_ENDINGS
    ]
    return (*whole.items(), *gnu, *_HEADERS)
