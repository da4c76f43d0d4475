"""Common license names and the standard notices recommended by their publishers."""

from __future__ import annotations

from typing import NamedTuple

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class NoticeTemplate(NamedTuple):
    """A license notice template.

    `telling`, if non-empty, is a required phrase that distinguishes this license from similar ones.
    """

    label: str
    telling: str
    text: str


def _gnu_notices(label: str, variant: str) -> list[NoticeTemplate]:
    name = f"GNU {variant} General Public License"
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version."
    )
    return [
        NoticeTemplate(label, name, grant),
        NoticeTemplate(label, name, f"Licensed under the {name}"),
    ]


def _creative_commons_notices(code: str, terms: str) -> list[NoticeTemplate]:
    return [
        NoticeTemplate(code.lower(), code, f"Licensed under {code} 4.0"),
        NoticeTemplate(
            code.lower(),
            f"Creative Commons {terms}",
            f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
        ),
    ]


NOTICES = [
    *_gnu_notices("gpl", ""),
    *_gnu_notices("lgpl", "Lesser"),
    *_gnu_notices("agpl", "Affero"),
    *_creative_commons_notices("CC-BY", "Attribution"),
    *_creative_commons_notices("CC-BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_notices("CC-BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_notices("CC-BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_notices("CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_notices(
        "CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    NoticeTemplate(
        "apache", "Apache", "Licensed under the Apache License, Version 2.0"
    ),
    NoticeTemplate(
        "apache",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    NoticeTemplate("mit", "MIT", "Released under the MIT License"),
    NoticeTemplate(
        "mit",
        "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    NoticeTemplate(
        "bsd",
        "",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    NoticeTemplate(
        "isc",
        "",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    NoticeTemplate(
        "mpl",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    NoticeTemplate(
        "cc0",
        "waived",
        "To the extent possible under law, has waived all copyright and related or neighboring "
        "rights to this work.",
    ),
    NoticeTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    NoticeTemplate("all-rights-reserved", "", "All rights reserved."),
]
