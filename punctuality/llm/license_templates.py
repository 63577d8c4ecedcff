"""Default templates for licence detection: notices and licence texts in their publishers' wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A passage that identifies a licence. If ``exact`` is set, it must match word for word."""

    label: str
    text: str
    exact: bool = False


BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by", exact=True),
    LicenseTemplate("gpl", "general public license", exact=True),
    LicenseTemplate("reserved", "all rights reserved", exact=True),
)

LICENSE_NAMES = (
    LicenseTemplate("agpl-3.0", "Affero General Public License, version 3", exact=True),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", exact=True),
    LicenseTemplate("cc-by-4.0", "CC BY 4.0", exact=True),
    LicenseTemplate("cc-by-nc-4.0", "CC BY-NC 4.0", exact=True),
    LicenseTemplate("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0", exact=True),
    LicenseTemplate("cc-by-nd-4.0", "CC BY-ND 4.0", exact=True),
    LicenseTemplate("cc-by-sa-4.0", "CC BY-SA 4.0", exact=True),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", exact=True),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("mit", "under the MIT License", exact=True),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

LICENSE_TEXTS = (
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    LicenseTemplate("bsd", _BSD_CONDITIONS),
    LicenseTemplate(
        "gpl-notice",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_TEXTS
