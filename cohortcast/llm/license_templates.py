"""Default notice templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice to match. Text outside ``key_phrases`` may vary; with no key phrases, every word must match."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Names, SPDX tags and the opening sentences of the standard notices of common public licences.
NOTICES = (
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
        ("permission to use", "with or without fee", "is hereby granted"),
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
