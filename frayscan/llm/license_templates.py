"""Templates for common licence notices, using the officially published wording and labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. A match must contain all of its `decisive` words and numbers, in position."""

    license: str
    text: str
    decisive: str = ""


# Licence names as they appear in one-line licence statements.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Each licence's grant clause or standard file header.
_NOTICE_TEMPLATES = [
    Template("AGPL-3.0", _GNU_NOTICE.format("Affero General", "3"), "Affero"),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS, "permitted"),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        "permitted endorse",
    ),
    Template("GPL-2.0", _GNU_NOTICE.format("General", "2")),
    Template("GPL-3.0", _GNU_NOTICE.format("General", "3")),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "granted",
    ),
    Template("LGPL-2.1", _GNU_NOTICE.format("Lesser General", "2.1"), "Lesser"),
    Template("LGPL-3.0", _GNU_NOTICE.format("Lesser General", "3"), "Lesser"),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "granted sell",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Mozilla",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "public domain",
    ),
]

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        Template(license, f"under {name}", f"under {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(license, f"SPDX-License-Identifier: {license}", f"SPDX {license}")
        for license in _LICENSE_NAMES
    ),
)

# Adding or removing one of these words changes which licence a notice refers to, or negates it.
LICENSE_MODIFIER_WORDS = frozenset(
    "affero lesser library nc nd no noderivatives non noncommercial not sa sharealike".split()
)
