"""Published names and standard text of common licences, plus negative training examples."""

# Common licence names, keyed by family and SPDX identifier. An identifier equal to the family
# name means that no version is specified.
NAMES = {
    "MIT": {"MIT": ("MIT License", "MIT Licence", "MIT", "Expat License")},
    "Apache": {
        "Apache-2.0": (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
        ),
        "Apache": ("Apache License", "Apache Software License"),
    },
    "BSD": {
        "BSD-2-Clause": ("BSD-2-Clause", "Simplified BSD License"),
        "BSD-3-Clause": ("BSD-3-Clause", "New BSD License"),
        "BSD": ("BSD License", "BSD-style license"),
    },
    "ISC": {"ISC": ("ISC License", "ISC")},
    "MPL": {
        "MPL-2.0": (
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License 2.0",
            "MPL-2.0",
        ),
        "MPL": ("Mozilla Public License",),
    },
    "GPL": {
        "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
        "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
        "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    },
    "LGPL": {
        "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        "LGPL-3.0": (
            "GNU Lesser General Public License, version 3",
            "LGPL-3.0",
            "LGPLv3",
        ),
        "LGPL": ("GNU Lesser General Public License", "LGPL"),
    },
    "AGPL": {
        "AGPL-3.0": (
            "GNU Affero General Public License, version 3",
            "AGPL-3.0",
            "AGPLv3",
        ),
        "AGPL": ("GNU Affero General Public License", "AGPL"),
    },
    "CC-BY": {
        "CC-BY-3.0": ("CC BY 3.0", "Creative Commons Attribution 3.0"),
        "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    },
    "CC-BY-SA": {
        "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
        "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    },
    "CC-BY-NC": {
        "CC-BY-NC-4.0": (
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0",
        ),
        "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
        "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
        "CC-BY-NC": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    },
    "CC-BY-ND": {
        "CC-BY-ND-4.0": (
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0",
        ),
        "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    },
    "public-domain": {
        "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
        "Unlicense": ("Unlicense",),
    },
}

# Excerpts from each licence's text or standard header, keyed by family and identifier.
WORDINGS = {
    "MIT": {
        "MIT": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        )
    },
    "Apache": {
        "Apache-2.0": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
        )
    },
    "BSD": {
        "BSD": (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        )
    },
    "ISC": {
        "ISC": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        )
    },
    "MPL": {
        "MPL-2.0": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        )
    },
    "GPL": {
        "GPL": (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
        )
    },
    "LGPL": {
        "LGPL": (
            "This library is free software; you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License as published by the Free Software "
            "Foundation",
        )
    },
    "AGPL": {
        "AGPL": (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU Affero General Public License as published by the Free Software "
            "Foundation",
        )
    },
    "public-domain": {
        "Unlicense": (
            "This is free and unencumbered software released into the public domain.",
        ),
        "public-domain": (
            "dedicated to the public domain",
            "released into the public domain",
        ),
    },
    "proprietary": {
        "proprietary": (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file is strictly prohibited.",
        )
    },
}

# Common notice formats, each with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} International License.",
    "Distributed under the terms of the {}.",
    "The content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}; see the LICENSE file for details.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Licences outside the families above, used as training examples for the "unknown" class.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License 2.0",
    "European Union Public Licence",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Open Database License",
    "SIL Open Font License",
    "GNU Free Documentation License",
    "Server Side Public License, version 1",
    "zlib License",
    "EPL-2.0",
    "CDDL",
    "license",
    "",
)

# Synthetic sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied physics at MIT.",
    "Wir fahren mit dem Zug.",
    "The Apache web server, version 2.0, is available.",
    "You need a driving license to use this car.",
    "The pub is licensed to sell wine.",
    "The prisoner was released under supervision.",
    "The general public may not use this entrance.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "Install the GNU tools on BSD or use the Mozilla browser.",
    "Send it by mail and cc the creative team.",
    "The ISC meets in the House of Commons.",
    "Permission is granted to leave early, free of charge.",
    "This work is distributed over 3 public servers in one domain.",
    "See the source code and documentation files for details.",
)
