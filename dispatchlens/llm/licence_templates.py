"""Licence notice templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. Braces mark key phrases that must match word for word."""

    label: str
    text: str


# Phrases that are sufficient for a match on their own.
BASE_PHRASES = (
    Template("cc-by", "{cc by}"),
    Template("gpl", "{general public license}"),
    Template("reserved", "{all rights reserved}"),
)

# Creative Commons licence codes mapped to their full names, and the widely used versions.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# GNU licence labels mapped to the name and version used in their notices.
GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
    "gfdl-1.3": ("GNU Free Documentation License", "1.3"),
}

# Short licence declarations and the opening words of standard licence texts.
NOTICES = (
    Template("mit", "Released under {the MIT License}."),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files, {to deal in the Software} without "
        "restriction",
    ),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template(
        "mpl-2.0", "Subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template(
        "epl-2.0",
        "Made available under the terms of the {Eclipse Public License} {2.0}",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software {for any purpose with or "
        "without fee is hereby granted}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal"),
    *(
        Template(f"cc-{code}-{version}", f"Licensed under {{{name} {version}}}")
        for code, full_name in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
        for name in (f"CC {code}", f"Creative Commons {full_name}")
    ),
    *(
        Template(
            label, f"Under the terms of the {{{name}}}{separator} {{version {version}}}"
        )
        for label, (name, version) in GNU.items()
        for separator in (",", " as published by the Free Software Foundation, either")
    ),
)
