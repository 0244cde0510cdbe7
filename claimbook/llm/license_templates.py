"""Built-in templates for the license scanner, in the markup of :mod:`claimbook.llm.licenses`.

They cover common license names, the standard notices recommended by license stewards, and the
operative clauses of short permissive licenses.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern, its label, and the confidence that a matching text has that license."""

    label: str
    confidence: float
    markup: str


_MENTION, _STATEMENT, _NOTICE = 0.5, 0.8, 1.0

_VERSION = "<<beginOptional>>version<<endOptional>>"
_THE = "<<beginOptional>>the<<endOptional>>"
_UNDER = f"under <<beginOptional>>the terms of<<endOptional>> {_THE}"

NAME_TEMPLATES = (
    Template("gpl", _MENTION, "GNU General Public License"),
    Template("apache", _MENTION, "Apache License"),
    Template("cc-by", _MENTION, "CC BY"),
    Template("mit", _MENTION, "MIT License"),
)

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<var;name="bullet";words="0,1">> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";words="0,1">> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.
"""


def _gnu_notice(name: str, version: str) -> str:
    return f"""
        is free software: you can redistribute it and/or modify it under the terms of the {name} as
        published by the Free Software Foundation, <<beginOptional>>either<<endOptional>> version
        {version} <<beginOptional>>of the License <<beginOptional>>, or (at your option) any later
        version<<endOptional>><<endOptional>>
    """


TEMPLATES = (
    *NAME_TEMPLATES,
    Template("lgpl", _MENTION, "GNU Lesser General Public License"),
    Template("agpl", _MENTION, "GNU Affero General Public License"),
    Template("mpl", _MENTION, "Mozilla Public License"),
    Template("cc-by", _MENTION, "Creative Commons Attribution"),
    Template("all-rights-reserved", _MENTION, "All rights reserved"),
    Template(
        "all-rights-reserved",
        _STATEMENT,
        'Copyright <<var;name="holder";words="1,12">> All rights reserved',
    ),
    Template(
        "gpl-2.0", _STATEMENT, f"{_UNDER} GNU General Public License, {_VERSION} 2"
    ),
    Template(
        "gpl-3.0", _STATEMENT, f"{_UNDER} GNU General Public License, {_VERSION} 3"
    ),
    Template("apache-2.0", _STATEMENT, f"{_UNDER} Apache License, {_VERSION} 2.0"),
    Template("mit", _STATEMENT, f"{_UNDER} MIT License"),
    Template("cc-by-4.0", _STATEMENT, f"{_UNDER} CC BY 4.0"),
    Template("cc-by-sa-4.0", _STATEMENT, f"{_UNDER} CC BY-SA 4.0"),
    Template("cc-by-nd-4.0", _STATEMENT, f"{_UNDER} CC BY-ND 4.0"),
    Template("cc-by-nc-4.0", _STATEMENT, f"{_UNDER} CC BY-NC 4.0"),
    Template("cc-by-nc-sa-4.0", _STATEMENT, f"{_UNDER} CC BY-NC-SA 4.0"),
    Template("cc-by-nc-nd-4.0", _STATEMENT, f"{_UNDER} CC BY-NC-ND 4.0"),
    Template("cc0-1.0", _STATEMENT, f"{_UNDER} CC0"),
    Template("gpl-2.0", _NOTICE, _gnu_notice("GNU General Public License", "2")),
    Template("gpl-3.0", _NOTICE, _gnu_notice("GNU General Public License", "3")),
    Template(
        "lgpl-2.1", _NOTICE, _gnu_notice("GNU Lesser General Public License", "2.1")
    ),
    Template(
        "lgpl-3.0", _NOTICE, _gnu_notice("GNU Lesser General Public License", "3")
    ),
    Template(
        "agpl-3.0", _NOTICE, _gnu_notice("GNU Affero General Public License", "3")
    ),
    Template(
        "apache-2.0",
        _NOTICE,
        """under the Apache License, Version 2.0 <<beginOptional>>(the "License")<<endOptional>>;
        you may not use <<var;name="work";words="1,4">> except in compliance with the License.""",
    ),
    Template(
        "mpl-2.0",
        _NOTICE,
        """Source Code Form is subject to the terms of the Mozilla Public License,
        <<var;name="version";words="0,1">> 2.0.""",
    ),
    Template(
        "mit",
        _NOTICE,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";words="1,4">> <<beginOptional>>and associated documentation files (the
        <<var;name="work";words="1,2">>)<<endOptional>>, to deal in the
        <<var;name="work";words="1,2">> without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies""",
    ),
    Template(
        "bsd-2-clause",
        _NOTICE,
        f"""{_BSD_CLAUSES} THIS SOFTWARE IS PROVIDED
        <<beginOptional>>BY <<var;name="holder";words="1,12">><<endOptional>> "AS IS".""",
    ),
    Template(
        "bsd-3-clause",
        _NOTICE,
        f"""{_BSD_CLAUSES} <<var;name="bullet";words="0,1">> Neither the name of
        <<var;name="holder";words="1,12">> nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written
        permission.""",
    ),
    Template(
        "isc",
        _NOTICE,
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "unlicense",
        _NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
)
