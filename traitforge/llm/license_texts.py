"""Phrases and notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice sentence. ``marks`` holds keywords that distinguish it from similar ones."""

    label: str
    text: str
    marks: str = ""


# Maps license names to labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Maps each variant to its parent license. A variant's notice contains nearly all the parent's words.
VARIANTS = {
    "agpl": "gpl",
    "lgpl": "gpl",
    "cc-by-nc": "cc-by",
    "cc-by-nd": "cc-by",
    "cc-by-sa": "cc-by",
}

# Sentences from the standard notices of common public licenses, and their usual short forms.
TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the GNU Affero General Public License", "affero"
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", "apache"
    ),
    LicenseTemplate("apache", "http://www.apache.org/licenses/LICENSE-2.0", "apache"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by", "licensed under a Creative Commons Attribution License", "attribution"
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc"),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial License",
        "noncommercial",
    ),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc nd"),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives License",
        "noderivatives",
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc sa"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike License", "sharealike"
    ),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    LicenseTemplate(
        "epl", "made available under the terms of the Eclipse Public License", "eclipse"
    ),
    LicenseTemplate(
        "gpl", "licensed under the GNU General Public License, version", "gnu"
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "gnu",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "fee",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU Lesser General Public License", "lesser"
    ),
    LicenseTemplate("mit", "Released under the MIT License", "mit license"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "mpl", "is subject to the terms of the Mozilla Public License", "mozilla"
    ),
    LicenseTemplate("proprietary", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
