"""Reference licence texts and notices used for licence detection."""

from __future__ import annotations

from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public domain",
    "permissive",
    "copyleft",
    "no derivatives",
    "non-commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text for a licence. ``terms`` is one of ``TERMS``."""

    license: str
    terms: str
    text: str


# Maps each SPDX identifier to its licence category, followed by its common names.
LICENSES = {
    "CC0-1.0": (
        "public domain",
        "CC0 1.0",
        "CC0 1.0 Universal",
        "the Creative Commons Zero License",
    ),
    "Unlicense": ("public domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "no derivatives",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

# Common one-line notices. The long forms are only used with names of more than two words; otherwise the boilerplate
# would outweigh the name and match the notice of any licence.
SHORT_NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}")
LONG_NOTICES = ("This work is licensed under {}", "This project is licensed under {}")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# The grant text of short licences and the standard file headers of long ones, as published by their stewards.
STANDARD_TEXTS = {
    "Unlicense": """This is free and unencumbered software released into the public domain.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "LGPL-2.1": _GNU_HEADER.format(
        work="library", kind="Lesser General", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(work="library", kind="Lesser General", version="3"),
    "GPL-2.0": _GNU_HEADER.format(work="program", kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(work="program", kind="General", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(work="program", kind="Affero General", version="3"),
}


def standard_templates() -> list[LicenseTemplate]:
    """Return the default templates: SPDX tags, one-line notices, standard texts and an all-rights-reserved notice."""
    templates = [
        LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved")
    ]
    for spdx_id, (terms, *names) in LICENSES.items():
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += [notice.format(name) for name in names for notice in SHORT_NOTICES]
        texts += [
            notice.format(name)
            for name in names
            for notice in LONG_NOTICES
            if len(name.split()) > 2
        ]
        texts += [STANDARD_TEXTS[spdx_id]] if spdx_id in STANDARD_TEXTS else []
        templates += [LicenseTemplate(spdx_id, terms, text) for text in texts]
    return templates
