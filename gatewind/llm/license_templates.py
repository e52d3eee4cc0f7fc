"""Templates for common license notices, labeled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier and one variant of its notice text."""

    license: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Maps Creative Commons license abbreviations to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_MOZILLA_LINK_TEXT = (
    """If a copy of the MPL was not distributed with this file, You can obtain one at"""
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, f"Licensed under {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", f"Licensed under {name}")
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for name in (
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
    ),
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format(kind="Affero General", version="3")),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format(kind="General", version="2")),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format(kind="General", version="3")),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate(
        "LGPL-2.1", _GNU_HEADER.format(kind="Lesser General", version="2.1")
    ),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format(kind="Lesser General", version="3")),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate("MPL-2.0", f"{_MOZILLA_HEADER} {_MOZILLA_LINK_TEXT}"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
