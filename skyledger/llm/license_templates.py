"""License text templates matched by the license scan."""

from dataclasses import dataclass

# License categories, from the least to the most restrictive for reuse.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, LIMITED, RESERVED = CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "limited",
    "reserved",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license text. Words in braces must match, to distinguish similar licenses."""

    license: str
    category: str
    text: str


def _notice_templates(
    license_id: str, category: str, *names: str
) -> list[LicenseTemplate]:
    """Build templates for the standard one-line notice under each name, and for the SPDX tag."""
    notices = [f"licensed {{under}} {name}" for name in names]
    notices.append(f"{{SPDX}}-License-Identifier: {{{license_id}}}")
    return [LicenseTemplate(license_id, category, notice) for notice in notices]


def _gnu_templates(license_id: str, name: str, version: str) -> list[LicenseTemplate]:
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the"
        f" {{GNU {name}}} Public License as published by the Free Software Foundation, either"
        f" version {{{version}}} of the License, or (at your option) any later version."
    )
    notice = f"the {{GNU {name}}} Public License, version {{{version}}}"
    return [
        *_notice_templates(license_id, COPYLEFT, notice),
        LicenseTemplate(license_id, COPYLEFT, header),
    ]


def _creative_commons_templates(
    short_name: str, full_name: str, category: str
) -> list[LicenseTemplate]:
    return [
        template
        for version in ("3.0", "4.0")
        for template in _notice_templates(
            f"CC-{short_name}-{version}",
            category,
            f"{{CC {short_name} {version}}}",
            f"a {{Creative Commons {full_name} {version}}} License",
        )
    ]


# Published license texts and notices, under their SPDX identifiers.
_MIT_TEXT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse} or promote products derived from this software without specific prior written
    permission.
"""
_ISC_TEXT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_APACHE_TEXT = """
    Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA_TEXT = """
    This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a
    copy of the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE_TEXT = (
    "This is free and {unencumbered} software released into the public domain."
)

TEMPLATES = (
    *_notice_templates("MIT", PERMISSIVE, "the {MIT} License"),
    LicenseTemplate("MIT", PERMISSIVE, _MIT_TEXT),
    *_notice_templates("Apache-2.0", PERMISSIVE, "the {Apache} License, Version {2}.0"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_TEXT),
    *_notice_templates("BSD-2-Clause", PERMISSIVE, "the {BSD 2}-Clause License"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_TEXT),
    *_notice_templates("BSD-3-Clause", PERMISSIVE, "the {BSD 3}-Clause License"),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, _BSD_TEXT + _BSD_THIRD_CLAUSE),
    *_notice_templates("ISC", PERMISSIVE, "the {ISC} License"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_TEXT),
    *_notice_templates(
        "MPL-2.0", COPYLEFT, "the {Mozilla} Public License, version {2}.0"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA_TEXT),
    *_gnu_templates("GPL-2.0", "General", "2"),
    *_gnu_templates("GPL-3.0", "General", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General", "3"),
    *_creative_commons_templates("BY", "Attribution", PERMISSIVE),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives", LIMITED),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial", LIMITED),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", LIMITED
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", LIMITED
    ),
    *_notice_templates("CC0-1.0", PUBLIC_DOMAIN, "{CC0} 1.0"),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE_TEXT),
    LicenseTemplate("All-Rights-Reserved", RESERVED, "{All rights reserved}"),
)
