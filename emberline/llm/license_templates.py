"""Templates for licence detection. Braces mark key phrases, which must match word for word."""

from dataclasses import dataclass

NAME = "name"
NOTICE = "notice"


@dataclass(frozen=True)
class Template:
    """Licence text to match: either the licence ``name``, or a ``notice`` that grants or reserves rights."""

    label: str
    text: str
    kind: str = NOTICE


NAMES = (
    Template("gpl", "{GNU General Public License}", NAME),
    Template("apache", "{Apache License}", NAME),
    Template("cc-by", "{CC BY}", NAME),
    Template("mit", "{MIT License}", NAME),
)

# The standard notices of public licences, or their opening sentences.
NOTICES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published "
        "by the Free Software Foundation; either {version 2} of the License",
    ),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published "
        "by the Free Software Foundation, either {version 3} of the License",
    ),
    Template(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License} as "
        "published by the Free Software Foundation",
    ),
    Template(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the {GNU Affero General Public License} as "
        "published by the Free Software Foundation",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or {distribute this software for any purpose with or without fee} "
        "{is hereby granted}, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0 Universal}"),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    Template("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = NAMES + NOTICES
