"""Built-in licence templates: full texts, standard headers, titles, grants and common notices."""

from importlib.resources import files

_CREATIVE_COMMONS = {
    "CC-BY-4.0": ("CC BY 4.0", "Attribution"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Attribution-ShareAlike"),
}
# Names used to cite each licence, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    **{
        spdx: [short_name, f"a Creative Commons {terms} 4.0 International License"]
        for spdx, (short_name, terms) in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
}
# Phrases that precede the licence name in a notice. The "is" variants match any short subject, e.g. "This project".
_NOTICE_PREFIXES = (
    "This work is licensed under",
    *(
        template.format(verb)
        for verb in ("licensed", "released", "distributed", "available")
        for template in ("{} under", "is {} under", "{} under the terms of")
    ),
)

# The GNU headers differ only in the name and version of the licence.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_GNU_GRANT = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_HEADER = _GNU_GRANT + (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details. You should have "
    "received a copy of the {1} along with this {0}."
)
# The published wording of grants and standard headers.
_PARAGRAPHS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# The remainder of each standard header, following its entry in `_PARAGRAPHS`.
_HEADER_SUFFIXES = {
    "Apache-2.0": (
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "MPL-2.0": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}
# Licences without a file in `whole_licenses` are matched by title.
_TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    **{
        spdx: f"Creative Commons {terms} 4.0 International Public License"
        for spdx, (_, terms) in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = [
    *(
        (spdx, f"{prefix} {name}.")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *_TITLES.items(),
    *(
        (spdx, template.format(work_type, *name_and_version))
        for spdx, name_and_version in _GNU_LICENSES.items()
        for template in (_GNU_GRANT, _GNU_HEADER)
        for work_type in ("program", "library")
    ),
    *(
        (spdx, f"{_PARAGRAPHS[spdx]} {suffix}")
        for spdx, suffix in _HEADER_SUFFIXES.items()
    ),
    *_PARAGRAPHS.items(),
]


def load_full_texts() -> list[tuple[str, str]]:
    """Load the SPDX identifier and full text of each licence bundled with the package."""
    license_dir = files("dimloom.llm") / "whole_licenses"
    return sorted(
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in license_dir.iterdir()
    )
