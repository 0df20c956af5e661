"""Default licence and notice templates for the licence scanner."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One wording of a licence. A match must include the ``key_words``, which distinguish it from similar licences."""

    license: str
    category: str
    key_words: str
    text: str


def _build_gnu_templates(
    license_id: str, name: str, version: str
) -> list[LicenseTemplate]:
    key_words = f"{name} {version}"
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the {name} Public
        License as published by the Free Software Foundation, either version {version} of the License, or (at
        your option) any later version."""
    notice = f"Licensed under the {name} Public License, version {version}."
    return [
        LicenseTemplate(license_id, "copyleft", key_words, text)
        for text in (header, notice)
    ]


def _build_creative_commons_templates(
    terms: str, name: str, category: str
) -> list[LicenseTemplate]:
    license_id = f"CC-{terms}-4.0"
    notice = f"Licensed under a Creative Commons {name} 4.0 International License."
    return [
        LicenseTemplate(
            license_id, category, f"CC {terms} 4.0", f"Licensed under CC {terms} 4.0."
        ),
        LicenseTemplate(license_id, category, f"{name} 4.0", notice),
    ]


# Common one-line notices, standard headers and grant clauses, identified by SPDX id.
TEMPLATES = (
    LicenseTemplate(
        "CC0-1.0",
        "public_domain",
        "CC0",
        "Dedicated to the public domain under CC0 1.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "MIT", "permissive", "MIT License", "Released under the MIT License."
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "endorse",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Apache 2.0",
        "Licensed under the Apache License, Version 2.0.",
    ),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "Mozilla 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_build_gnu_templates("GPL-2.0", "GNU General", "2"),
    *_build_gnu_templates("GPL-3.0", "GNU General", "3"),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General", "3"),
    *_build_gnu_templates("AGPL-3.0", "GNU Affero General", "3"),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "proprietary"
    ),
    LicenseTemplate(
        "All-Rights-Reserved",
        "proprietary",
        "all rights reserved",
        "All rights reserved.",
    ),
)
