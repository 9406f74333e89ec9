"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A passage that identifies a licence, named by its SPDX identifier where one exists.

    Templates in the same `family` are similar enough that one notice can match several of them.
    """

    license: str
    terms: str
    text: str
    family: str | None = None


# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = LICENSE_CATEGORIES

_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

# One-line notices and opening clauses from the official licence texts.
TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", PROPRIETARY, "All rights reserved"),
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "under the Apache License 2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla Public License Version 2.0"),
    LicenseTemplate("EPL-2.0", COPYLEFT, "Eclipse Public License 2.0"),
    LicenseTemplate("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        LicenseTemplate(spdx, COPYLEFT, text.format(variant, version), family="GNU")
        for spdx, variant, version in _GNU_LICENSES
        for text in ("GNU {} Public License, version {}", _GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, text)
        for code, name, category in _CREATIVE_COMMONS
        for text in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)
