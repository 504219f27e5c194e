"""Text templates for detecting common licenses, keyed by SPDX identifier."""

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Each license's name as used in notices, and a distinctive excerpt of its standard header or text.
TEMPLATES = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "other materials provided with the distribution. 3. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
} | {
    f"CC-{abbreviation}-4.0": (f"CC {abbreviation} 4.0", f"Creative Commons {name} 4.0")
    for abbreviation, name in _CREATIVE_COMMONS.items()
}
