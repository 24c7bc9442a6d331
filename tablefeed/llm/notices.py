"""Notice templates for detecting common licences. Square brackets mark required phrases."""

from tablefeed.llm.licences import NoticeTemplate

# Short phrases that are sufficient to identify a licence.
BASE_NOTICES = (
    NoticeTemplate("mit", "[under the MIT License]"),
    NoticeTemplate("apache-2", "[Apache License, Version 2]"),
    NoticeTemplate("cc-by-nc", "[CC BY-NC]"),
)

# Opening lines of the licence texts, plus the standard notices and SPDX tags recommended by their authors.
STANDARD_NOTICES = (
    NoticeTemplate(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License], [version 3]",
    ),
    NoticeTemplate(
        "agpl-3",
        "[GNU Affero General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    NoticeTemplate("all-rights-reserved", "[All rights reserved]"),
    NoticeTemplate("apache-2", "[www.apache.org/licenses/LICENSE-2.0]"),
    NoticeTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    NoticeTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    NoticeTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    NoticeTemplate("cc-by", "[CC BY 4.0]"),
    NoticeTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    NoticeTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    NoticeTemplate("cc-by-nd", "[CC BY-ND]"),
    NoticeTemplate("cc-by-sa", "[CC BY-SA]"),
    NoticeTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    NoticeTemplate("cc0", "[CC0 1.0] Universal"),
    NoticeTemplate("gpl-2", "under the [GNU General Public License], [version 2]"),
    NoticeTemplate(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    NoticeTemplate("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    NoticeTemplate("gpl-3", "under the [GNU General Public License], [version 3]"),
    NoticeTemplate(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    NoticeTemplate("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    NoticeTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    NoticeTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    NoticeTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    NoticeTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    NoticeTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    NoticeTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

NOTICES = (*BASE_NOTICES, *STANDARD_NOTICES)
