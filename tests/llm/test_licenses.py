from __future__ import annotations

import textwrap

from pagemill.llm.license_templates import license_templates
from pagemill.llm.licenses import scan_licenses
from tests.llm.conftest import prose


def test_notices_and_nearest_directory(spark):
    body = " ".join(prose(1, 60))
    rows = [
        (1, "repo/LICENSE", f"{body}\nReleased under the MIT License.\n{body}"),
        (2, "repo/src/a.c", body),
        (3, "repo/src/deep/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (4, "repo/src/deep/er/b.c", body),
        (5, "repo/src/c.c", f"{body}. Licensed under the Apache License, Version 2.0. {body}"),
        (6, "other/d.c", "the licence of the general public, and other words about a license to read"),
        (7, None, body),
        (8, "repository/e.c", None),
        (9, "top.c", ""),
        (None, "repo/src/a.c", "Licensed under CC BY-NC 4.0."),
        (2, "repo/src/a.c", body),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string").repartition(3))
    assert sorted(((r.doc_id, r.license, r.found_in) for r in got.collect()), key=str) == sorted(
        [
            (1, "MIT", "repo/LICENSE"),
            (2, "MIT", "repo/LICENSE"),
            (2, "MIT", "repo/LICENSE"),
            (3, "GPL-3.0", "repo/src/deep/COPYING.txt"),
            (4, "GPL-3.0", "repo/src/deep/COPYING.txt"),
            (5, "Apache-2.0", "repo/src/c.c"),
            (6, None, None),
            (7, None, None),
            (8, None, None),
            (9, None, None),
            (None, "CC-BY-NC-4.0", "repo/src/a.c"),
        ],
        key=str,
    )


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


GNU_HEADER = """{what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version.

{what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details.

You should have received a copy of the GNU {kind}General Public License along with {what}. {where}"""
ON_THE_WEB = "If not, see <http://www.gnu.org/licenses/>."
BY_POST = "If not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"


def found_in(spark, rows):
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, file struct<path: string, text: string>")
    got = scan_licenses(table.select("doc_id", "file.path", "file.text").repartition(3)).collect()
    return {r.path: (r.license, r.found_in) for r in got}


def test_whole_licences_are_named_and_inherited(spark):
    texts = {}
    for name, text in license_templates():
        texts.setdefault(name, text)
    rows, expected = [], {}
    for name, text in texts.items():
        wrapped = "\n".join(textwrap.wrap(f"Copyright (c) 2019 The Authors. All rights reserved. {text}", 72))
        rows += [(f"{name}/COPYING", wrapped), (f"{name}/src/a.c", "int a;"), (f"{name}-plain/about.txt", f"int b;\n{wrapped}\nint c;")]
        expected |= {f"{name}/COPYING": (name, f"{name}/COPYING"), f"{name}/src/a.c": (name, f"{name}/COPYING")}
        expected[f"{name}-plain/about.txt"] = (name, f"{name}-plain/about.txt")
    assert found_in(spark, rows) == expected


def test_headers_over_several_lines(spark):
    body = "\n".join(prose(2, 400))
    texts = {
        name: text for name, text in license_templates() if name in ("Apache-2.0", "MIT", "MPL-2.0") and len(text) < 1500
    }  # the last of each is its header
    for version, kind, name in (("2", "", "GPL-2.0"), ("3", "", "GPL-3.0"), ("2.1", "Lesser ", "LGPL-2.1"), ("3", "Affero ", "AGPL-3.0")):
        for where in (ON_THE_WEB, BY_POST):
            texts[name, where] = GNU_HEADER.format(what="Frob", kind=kind, version=version, where=where)
    rows, expected = [], {}
    for i, (key, text) in enumerate(texts.items()):
        lines = ["frob.c - made-up tool", "Copyright (C) 2011 The Authors", "", *textwrap.wrap(text, 60)]
        for style, header in {
            "block": "/*\n" + "".join(f" * {line}\n" for line in lines) + " */\n",
            "hash": "#!/bin/sh\n" + "".join(f"# {line}\n" for line in lines),
            "one-line": f"// {text}\n",
        }.items():
            path = f"{i}/{style}"
            rows.append((path, header + body))
            expected[path] = (key if isinstance(key, str) else key[0], path)
    assert found_in(spark, rows) == expected


def test_reworded_opening_of_a_header(spark):
    header = GNU_HEADER.format(what="Frob", kind="", version="3", where=ON_THE_WEB).replace("is free software: you can", "is free: anybody may")
    commented = "".join(f"// {line}\n" for line in textwrap.wrap(header, 70))
    assert found_in(spark, [("a.c", f"{commented}int a;")]) == {"a.c": ("GPL-3.0", "a.c")}
