"""Texts of common licenses and license notices, by SPDX identifier; reserved rights, which have none, by name."""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""
BSD_2_CLAUSE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied.
"""
GPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version.
"""
LGPL_NOTICE = """
This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
License, or (at your option) any later version.
"""
LGPL_3_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
"""
AGPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Affero General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
"""
GPL_2_NOTICE = """
This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License,
or (at your option) any later version.
"""
BSD_3_CLAUSE = BSD_2_CLAUSE + """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
EPL_NOTICE = """
This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/
"""
BOOST = """
Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or
copy at http://www.boost.org/LICENSE_1_0.txt)
"""
UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.
"""
ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to
use this software for any purpose, including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions
"""

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}

TEMPLATES = [
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-2-Clause", BSD_2_CLAUSE),
    ("BSD-3-Clause", BSD_3_CLAUSE),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", GPL_2_NOTICE),
    ("GPL-3.0", GPL_NOTICE),
    ("LGPL-2.1", LGPL_NOTICE),
    ("LGPL-3.0", LGPL_3_NOTICE),
    ("AGPL-3.0", AGPL_NOTICE),
    *(
        (f"{short}-{version}", f"licensed under the GNU {name} Public License, version {version.removesuffix('.0')}.")
        for short, name in GNU.items()
        for version in {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}[short]
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", MPL_NOTICE),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("EPL-2.0", EPL_NOTICE),
    ("BSL-1.0", BOOST),
    ("Unlicense", UNLICENSE),
    ("Zlib", ZLIB),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short in CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *(
        (f"CC-{short}-{version}", f"licensed under a Creative Commons {name} {version} International License.")
        for short, name in CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("All-rights-reserved", "All rights reserved."),
]

# Words that name a license: a notice without them, or with further ones of the second group, is another license's.
NAMES = frozenset("mit isc apache mozilla eclipse boost cc cc0 lesser affero nc sa nd noncommercial sharealike noderivatives".split())
VARIANTS = frozenset("lesser affero nc sa nd noncommercial sharealike noderivatives".split())
