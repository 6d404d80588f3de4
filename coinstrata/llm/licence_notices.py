"""Names and standard notices of common licences, as published by their stewards."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice. A passage matches only if it contains all ``key_phrases`` verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps phrases that explicitly name a licence to their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_LICENCES = {
    "agpl-3.0": ("GNU Affero General Public License", "3"),
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)


def _exact_notice(label: str, phrase: str) -> Notice:
    return Notice(label, phrase, (phrase,))


_TEXT_NOTICES = (
    _exact_notice("all-rights-reserved", "All rights reserved"),
    _exact_notice("apache-2.0", "Apache License, Version 2.0"),
    Notice("bsd-2-clause", _BSD_CONDITIONS, ("source and binary forms", "must retain")),
    Notice(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
        ("source and binary forms", "endorse or promote"),
    ),
    *(
        _exact_notice(f"cc-{terms}-4.0", f"CC {terms} 4.0")
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Notice(
            f"cc-{terms}-4.0",
            f"licensed under a Creative Commons {title} 4.0 International License",
            (f"Creative Commons {title} 4.0",),
        )
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
    ),
    _exact_notice("cc0-1.0", "CC0 1.0"),
    *(
        _exact_notice(label, f"{name}, version {version}")
        for label, (name, version) in _GNU_LICENCES.items()
    ),
    *(
        Notice(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the"
            f" {name} as published by the Free Software Foundation, either version {version} of"
            " the License",
            (name, f"version {version}"),
        )
        for label, (name, version) in _GNU_LICENCES.items()
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("with or without fee", "appear in all copies"),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)

_SPDX_LABELS = sorted(
    {notice.label for notice in _TEXT_NOTICES} - {"all-rights-reserved"}
)

NOTICES = (
    *_TEXT_NOTICES,
    *(
        _exact_notice(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_LABELS
    ),
)
