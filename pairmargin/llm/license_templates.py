"""Standard notice and grant texts for common licenses, keyed by SPDX identifier."""

# An "all rights reserved" notice with no grant. Headers that grant a license often include it too.
ALL_RIGHTS_RESERVED = "LicenseRef-Reserved"

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)


def _gnu_templates(name: str, abbreviation: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name}, version {version} ({abbreviation}).",
        f"This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the GNU {name} as published by the Free Software Foundation, either version"
        f" {version} of the License, or (at your option) any later version.",
    )


def _creative_commons_templates(name: str, abbreviation: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {abbreviation} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_templates("Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License. Unless"
        " required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
        "Apache License, Version 2.0, January 2004. Terms and conditions for use, reproduction,"
        " and distribution.",
    ),
    "BSD-2-Clause": (_BSD_TEXT,),
    "BSD-3-Clause": (
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be"
        " used to endorse or promote products derived from this software without specific prior"
        " written permission.",
    ),
    "CC-BY-4.0": _creative_commons_templates("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons_templates("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-SA-4.0": _creative_commons_templates("Attribution-ShareAlike", "BY-SA"),
    "GPL-2.0": _gnu_templates("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_templates("General Public License", "GPL", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "LGPL-3.0": _gnu_templates("Lesser General Public License", "LGPL", "3"),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
