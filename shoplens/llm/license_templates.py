"""Licence notices and texts that files are compared with: (identifier, text).

The notices are the usual one- or two-sentence forms and the standard file headers. The full
texts lie in ``license_texts``, one file per licence.
"""

from pathlib import Path

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted, provided that the above copyright notice and "
            "this permission notice appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("CC0-1.0", "Released under the Creative Commons CC0 1.0 public domain dedication."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All-rights-reserved", "All rights reserved."),
]


def gnu_headers() -> list[tuple[str, str]]:
    """The file headers that the GNU licences recommend: whole and their first paragraph."""
    found = []
    for identifier, name, version in [
            ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
        terms = (f"This program is free software: you can redistribute it and/or modify it under the "
                 f"terms of the GNU {name} Public License as published by the Free Software "
                 f"Foundation, either version {version} of the License, or (at your option) any "
                 f"later version.")
        rest = (f"This program is distributed in the hope that it will be useful, but WITHOUT ANY "
                f"WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                f"PARTICULAR PURPOSE. See the GNU {name} Public License for more details. You should "
                f"have received a copy of the GNU {name} Public License along with this program. If "
                f"not, see <https://www.gnu.org/licenses/>.")
        found += [(identifier, terms), (identifier, f"{terms} {rest}")]
    return found


def other_headers() -> list[tuple[str, str]]:
    return [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                       "use this file except in compliance with the License. You may obtain a copy of "
                       "the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                       "applicable law or agreed to in writing, software distributed under the License "
                       "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                       "KIND, either express or implied. See the License for the specific language "
                       "governing permissions and limitations under the License."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                    "If a copy of the MPL was not distributed with this file, You can obtain one at "
                    "https://mozilla.org/MPL/2.0/.")]


def full_texts() -> list[tuple[str, str]]:
    texts = {file.stem: file.read_text(encoding="utf-8")
             for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # These differ from a sister licence mostly in the name, which decides between the two.
    texts["AGPL-3.0"] = (texts["GPL-3.0"].replace("GNU General", "GNU Affero General")
                         .replace("GNU GENERAL", "GNU AFFERO GENERAL"))
    for kind, name in [("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike")]:
        texts[f"CC-{kind}-4.0"] = texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", name)
    return list(texts.items())


TEMPLATES = NOTICES + gnu_headers() + other_headers() + full_texts()
