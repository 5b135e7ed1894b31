"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence text and the ``label`` assigned to documents that match it.

    ``key_phrases`` are the parts of ``text`` that must appear verbatim in a document; the rest is
    fuzzy-matched. A template without key phrases is a licence name and must match in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Licence family names.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Standard notices that release a work under a public licence or reserve all rights.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "under the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ("CC BY-NC",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", ("CC BY-ND",)),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ("CC BY-SA",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *[
        LicenseTemplate(
            f"gpl-{version}.0",
            text,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for text in (
            f"licensed under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )
    ],
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate("mit", "under the MIT License", ("under the MIT License",)),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
