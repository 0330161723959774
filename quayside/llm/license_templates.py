"""Text templates for detecting license families."""

from __future__ import annotations

# Common names for each license family, phrased to follow the word "under".
LICENSE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL",
        "AGPLv3",
    ),
    "Apache": ("the Apache License", "the Apache Software License", "Apache License"),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the 3-Clause BSD License",
        "a BSD-style license",
    ),
    "CC-BY": (
        "CC BY",
        "a Creative Commons Attribution",
        "the Creative Commons Attribution",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial",
        "a Creative Commons Attribution-NonCommercial-ShareAlike",
        "the Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives",
        "the Creative Commons Attribution-NoDerivs",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike",
        "the Creative Commons Attribution-ShareAlike",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
        "LGPLv3",
    ),
    "MIT": (
        "the MIT License",
        "the MIT Licence",
        "MIT License",
        "an MIT-style license",
    ),
    "MPL": ("the Mozilla Public License", "the MPL"),
    "proprietary": (),
    "public-domain": ("CC0", "the Unlicense", "Creative Commons Zero"),
}

# The SPDX identifiers of each family.
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-3-Clause",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-3.0",),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-3.0",),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Clauses from published license texts and standard notices that do not mention the license by name.
LICENSE_CLAUSES = {
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "released into the public domain",
        "dedicated to the public domain",
    ),
}

# Licenses outside the supported families, which must be classified as unknown.
OTHER_LICENSE_NAMES = (
    "the Artistic License",
    "the Boost Software License",
    "the Eclipse Public License",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the Open Database License",
    "the SIL Open Font License",
    "the zlib License",
    "a commercial license",
)

# Sentences that share vocabulary with license notices but do not grant a license.
HARD_NEGATIVES = (
    "She studied at MIT and later renewed her driving license",
    "The Apache server was running under the wrong account",
    "The general public may use the library without a license",
    "A gnu stood under the tree",
    "Mozilla released a new version of the browser",
    "All the seats were reserved and all rights of way were closed",
    "The House of Commons praised the creative work",
    "The public can register a domain free of charge",
    "The tool was ported to BSD by the ISC",
    "The attribution of the painting is disputed",
    "Put me in CC and reply by Monday from NC or SA",
    "People argue about whether the GPL or the LGPL is better",
)


def build_notices(name: str) -> tuple[str, ...]:
    """Return minimal notice phrases for the given license name."""
    short_name = (
        name.removeprefix("the ")
        .removeprefix("a ")
        .removeprefix("an ")
        .removesuffix(" License")
    )
    return (
        f"under {name}",
        f"terms of {name}",
        f"governed by {name}",
        f"License: {short_name}",
    )


def templates() -> dict[str, list[str]]:
    """Return all templates, keyed by license family."""
    return {
        family: [
            *(notice for name in names for notice in build_notices(name)),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDENTIFIERS.get(family, ())
            ),
            *LICENSE_CLAUSES.get(family, ()),
        ]
        for family, names in LICENSE_NAMES.items()
    }
