"""Templates for detecting common licenses by their standard notices and short names."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED = TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
)


class LicenseTemplate(NamedTuple):
    """A text variant that identifies a license.

    ``marks`` holds required keywords from ``text``, such as a name or version, that distinguish it
    from similarly worded licenses. A match must contain all of them. ``preamble`` flags text that
    can also precede other licenses, in which case it is not reported as a separate notice.
    """

    license: str
    terms: str
    marks: str
    text: str
    preamble: bool = False


# License grant clauses and standard file header notices.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_3 = f"""{BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

APACHE_2 = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE = "This is free and unencumbered software released into the public domain."

ALL_RIGHTS_RESERVED = "All rights reserved"

GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_GNU_FAMILY = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_CREATIVE_COMMONS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Spelling variants of each condition in Creative Commons license titles.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": ["Attribution"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": [
        "NoDerivatives",
        "NoDerivs",
        "No Derivatives",
        "No Derivs",
        "No Derivative Works",
    ],
    "NC": ["NonCommercial", "Non Commercial"],
}


def _build_name_templates(
    license_id: str, terms: str, *names: str
) -> Iterator[LicenseTemplate]:
    """Build a template for each short name, with every word required for a match."""
    return (LicenseTemplate(license_id, terms, name, name) for name in names)


def _templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", PERMISSIVE, "", MIT)
    yield from _build_name_templates(
        "MIT", PERMISSIVE, "MIT License", "SPDX-License-Identifier: MIT"
    )
    yield LicenseTemplate("ISC", PERMISSIVE, "", ISC)
    yield from _build_name_templates(
        "ISC", PERMISSIVE, "ISC License", "SPDX-License-Identifier: ISC"
    )
    yield LicenseTemplate("BSD-2-Clause", PERMISSIVE, "", BSD_2)
    yield from _build_name_templates("BSD-2-Clause", PERMISSIVE, "BSD 2-Clause")
    yield LicenseTemplate("BSD-3-Clause", PERMISSIVE, "", BSD_3)
    yield from _build_name_templates("BSD-3-Clause", PERMISSIVE, "BSD 3-Clause")
    yield LicenseTemplate("Apache-2.0", PERMISSIVE, "Apache 2", APACHE_2)
    yield from _build_name_templates(
        "Apache-2.0", PERMISSIVE, "Apache License, Version 2.0", "Apache License 2.0"
    )
    yield from _build_name_templates(
        "Apache-2.0", PERMISSIVE, "SPDX-License-Identifier: Apache-2.0"
    )
    yield LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla 2", MPL_2)
    yield from _build_name_templates(
        "MPL-2.0", COPYLEFT, "Mozilla Public License 2.0", "MPL-2.0"
    )
    yield LicenseTemplate("Unlicense", PUBLIC_DOMAIN, "", UNLICENSE)
    yield from _build_name_templates("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0")
    yield LicenseTemplate(
        "All-Rights-Reserved",
        RESTRICTED,
        ALL_RIGHTS_RESERVED,
        ALL_RIGHTS_RESERVED,
        preamble=True,
    )
    for license_id, variant, version in _GNU_FAMILY:
        title = f"GNU {variant} General Public License"
        notice = GNU_NOTICE.format(title=title, version=version)
        yield LicenseTemplate(license_id, COPYLEFT, f"{variant} {version}", notice)
        yield from _build_name_templates(
            license_id,
            COPYLEFT,
            f"{title}, version {version}",
            f"{title} v{version}",
            license_id,
        )
    for (code, terms), version in product(
        _CREATIVE_COMMONS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        license_id = f"CC-{code}-{version}"
        spellings = product(
            *(_CREATIVE_COMMONS_CONDITIONS[condition] for condition in code.split("-"))
        )
        titles = (
            f"Creative Commons {'-'.join(spelling)} {version}" for spelling in spellings
        )
        yield from _build_name_templates(license_id, terms, license_id, *titles)


TEMPLATES = tuple(_templates())
