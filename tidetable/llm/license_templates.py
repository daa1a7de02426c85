"""Notice templates for common licenses, keyed by SPDX identifier. A license may have several."""

from __future__ import annotations

# Grants no rights, so any license grant in the same file takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software."""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
    agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
    http://mozilla.org/MPL/2.0/."""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_NOTICES = (
    "GNU {0} Version {1}",
    "This work is licensed under the GNU {0}, version {1}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or
    (at your option) any later version.""",
)
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "Licensed under CC {0} 4.0.",
    "This work is licensed under a Creative Commons {1} 4.0 International License.",
)

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        _MIT_GRANT,
        f"{_MIT_GRANT} {_MIT_CONDITION} {_WARRANTY_DISCLAIMER}",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_GRANT,
        f"{_APACHE_GRANT} {_APACHE_TERMS}",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_CLAUSES),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ),
    "ISC": ("Licensed under the ISC License.", _ISC_GRANT),
    "MPL-2.0": ("Mozilla Public License Version 2.0", _MPL_NOTICE),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0."),
    **{
        license_id: tuple(notice.format(*title_and_version) for notice in _GNU_NOTICES)
        for license_id, title_and_version in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": tuple(
            notice.format(terms, title) for notice in _CREATIVE_COMMONS_NOTICES
        )
        for terms, title in _CREATIVE_COMMONS_LICENSES.items()
    },
    ALL_RIGHTS_RESERVED: ("All rights reserved.", "Copyright. All rights reserved."),
}
