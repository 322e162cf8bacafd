"""Notice templates for common licenses."""

from dataclasses import dataclass

SPDX_TAG = "SPDX-License-Identifier:"


@dataclass(frozen=True)
class LicenseTemplate:
    """One form of notice for ``license``. It is only matched against text around the keywords in ``cues``.

    If ``ends_in_identifier`` is set, a prefix of a longer identifier does not match: MIT-0 is not MIT.
    """

    license: str
    cues: tuple[str, ...]
    wording: str
    ends_in_identifier: bool = False


def _gnu_templates(code: str, name: str, version: str) -> list[LicenseTemplate]:
    license_id = f"{code}-{float(version)}"
    header = (
        f"free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )
    return [
        LicenseTemplate(f"{license_id}-or-later", ("gnu", "redistribute"), header),
        LicenseTemplate(
            f"{license_id}-or-later", ("gnu",), f"{name}, version {version} or later"
        ),
        LicenseTemplate(license_id, ("gnu",), f"{name}, version {version}"),
        *(
            _spdx_tag_template(license_id + suffix)
            for suffix in ("-or-later", "-only", "")
        ),
        *(
            _url_template(license_id, f"gnu.org/licenses/{subpath}{license_id.lower()}")
            for subpath in ("", "old-licenses/")
        ),
    ]


def _creative_commons_templates(
    code: str, name: str, version: str
) -> list[LicenseTemplate]:
    license_id = f"CC-{code}-{version}"
    return [
        LicenseTemplate(license_id, ("commons",), f"Creative Commons {name} {version}"),
        LicenseTemplate(license_id, ("cc",), f"under CC {code} {version}"),
        _spdx_tag_template(license_id),
        _url_template(
            license_id, f"creativecommons.org/licenses/{code.lower()}/{version}"
        ),
    ]


def _named_license_templates(license_id: str, name: str) -> list[LicenseTemplate]:
    grant_templates = (
        LicenseTemplate(license_id, ("license",), f"{prefix} {name}")
        for prefix in ("under the", "under the terms of the")
    )
    url_templates = (
        _url_template(license_id, f"opensource.org/{subpath}/{license_id}")
        for subpath in ("license", "licenses")
    )
    return [*grant_templates, _spdx_tag_template(license_id), *url_templates]


def _spdx_tag_template(license_id: str) -> LicenseTemplate:
    return LicenseTemplate(
        license_id, ("spdx",), f"{SPDX_TAG} {license_id}", ends_in_identifier=True
    )


def _url_template(license_id: str, url: str) -> LicenseTemplate:
    return LicenseTemplate(
        license_id, (url.partition(".")[0],), url, ends_in_identifier=True
    )


# Maps SPDX identifiers to full license names, including versions.
_LICENSE_NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, v. 2.0",
}
_GNU_LICENSES = [
    ("AGPL", "GNU Affero General Public License", "3"),
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
]
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Grant clauses of the licenses that are usually quoted in full.
_MIT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_ISC_TEXT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

TEMPLATES = (
    *(
        template
        for license_id, name in _LICENSE_NAMES.items()
        for template in _named_license_templates(license_id, name)
    ),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _gnu_templates(*gnu_license)
    ),
    *(
        template
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for template in _creative_commons_templates(code, name, version)
    ),
    LicenseTemplate("MIT", ("hereby", "sublicense"), _MIT_TEXT),
    LicenseTemplate("ISC", ("hereby",), _ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", ("redistributions",), _BSD_TEXT),
    LicenseTemplate(
        "BSD-3-Clause", ("redistributions",), f"{_BSD_TEXT} {_BSD_THIRD_CLAUSE}"
    ),
    _url_template("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    _url_template("MPL-2.0", "mozilla.org/MPL/2.0"),
    LicenseTemplate("CC0-1.0", ("cc0",), "CC0 1.0 Universal"),
    _spdx_tag_template("CC0-1.0"),
    _url_template("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    _spdx_tag_template("Unlicense"),
    LicenseTemplate(
        "Unlicense",
        ("unencumbered",),
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", ("reserved",), "All rights reserved."
    ),
)
