"""Phrases and notice templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice. Templates in a ``family`` are nearly identical, so only the best match per block is kept."""

    label: str
    text: str
    family: str | None = None


# Licence names matched as exact word sequences, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# A distinctive sentence from each licence's text or standard notice.
TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("gpl", "under the GNU General Public License", "gnu"),
    LicenseTemplate("lgpl", "under the GNU Lesser General Public License", "gnu"),
    LicenseTemplate("agpl", "under the GNU Affero General Public License", "gnu"),
    LicenseTemplate("cc-by", "Licensed under CC BY", "cc"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA", "cc"),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND", "cc"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC", "cc"),
    LicenseTemplate("cc-by-nc-sa", "Licensed under CC BY-NC-SA", "cc"),
    LicenseTemplate("cc-by-nc-nd", "Licensed under CC BY-NC-ND", "cc"),
    LicenseTemplate("cc-by", "Creative Commons Attribution License", "cc"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike License", "cc"
    ),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives License", "cc"
    ),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial License", "cc"
    ),
    LicenseTemplate(
        "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "cc",
    ),
    LicenseTemplate(
        "cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "cc",
    ),
    LicenseTemplate("cc0", "CC0 Public Domain Dedication"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
