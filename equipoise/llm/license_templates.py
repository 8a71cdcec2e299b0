"""Templates for licence detection: standard notices, titles and short licence texts.

Licences are named by SPDX identifier, without the "-only" or "-or-later" suffix.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. The Software is provided "as is", without warranty of any
    kind, express or implied, including but not limited to the warranties of merchantability,
    fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
    holders be liable for any claim, damages or other liability, whether in an action of contract,
    tort or otherwise, arising from, out of or in connection with the Software or the use or other
    dealings in the Software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "as is" basis, without
    warranties or conditions of any kind, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    http://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {title} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.
"""

_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_TITLES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("EPL-2.0", "the Eclipse Public License, Version 2.0"),
    ("GFDL-1.2", "the GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "the GNU Free Documentation License, Version 1.3"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    *(
        (name, f"the GNU {title}, version {v}")
        for name, (title, v) in _GNU_LICENSES.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {title} 4.0 International License")
        for code, title in _CREATIVE_COMMONS.items()
    ),
]
_NOTICE_PREFIXES = (
    "",
    "Licensed under ",
    "Released under ",
    "This work is licensed under ",
)

TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", _APACHE_NOTICE),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("ISC", _ISC_GRANT),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("LicenseRef-All-Rights-Reserved", "Copyright (c). All rights reserved."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_CONDITIONS),
    ("MPL-2.0", _MOZILLA_NOTICE),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (name, _GNU_NOTICE.format(title=t, version=v))
        for name, (t, v) in _GNU_LICENSES.items()
    ),
    *((name, prefix + title) for name, title in _TITLES for prefix in _NOTICE_PREFIXES),
    *((name, f"SPDX-License-Identifier: {name}") for name in dict(_TITLES)),
]
