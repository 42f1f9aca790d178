"""Reference text for training the licence classifier and for template matching."""

# Licence names and aliases by family.
LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"),
    "cc-by": (
        "CC BY",
        "Creative Commons Attribution",
        "Creative Commons Attribution International License",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution Share Alike",
    ),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
    ),
    "mit": ("MIT License", "MIT-style license", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL"),
    "proprietary": ("proprietary license", "commercial license"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Excerpts from the licence texts and from the standard notices recommended by their stewards.
LICENSE_NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT.",
        "License: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ),
}

# Licences outside the supported families, used as examples of the classifier's "unknown" class.
OTHER_LICENSE_NAMES = (
    "Academic Free License",
    "Artistic License",
    "Boost Software License",
    "Business Source License",
    "CDDL",
    "Common Public License",
    "Eclipse Public License",
    "Educational Community License",
    "EPL",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC License",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Government Licence",
    "Open Software License",
    "PostgreSQL License",
    "Server Side Public License",
    "SIL Open Font License",
    "zlib License",
)

# Templates and version suffixes for generating licence declarations.
DECLARATION_TEMPLATES = (
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "The text is available under a {} licence.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
VERSION_SUFFIXES = (
    "",
    ", Version 2.0",
    " 4.0",
    ", version 3",
    "",
    " 3.0 or later",
    " 1.0",
)

# Synthetic sentences that share vocabulary with licence notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "She studied at MIT and now works in public health.",
    "Sie spricht mit ihrer Schwester.",
    "Kaffee mit Milch, bitte.",
    "The bar had its license taken away in the spring.",
    "A license plate was found by the road.",
    "The Apache people live in the southwest of the country.",
    "Restart the Apache server after you modify this file.",
    "You may not drive without a license.",
    "He is a licensed doctor and has a fishing licence.",
    "The general public was not permitted to use the library.",
    "All seats are reserved for the authors.",
    "Human rights belong to all of us, by law.",
    "Version 2.0 of this software was released in May, and 3.0 or 4.0 will come later.",
    "The work is done under the bridge, and it is free of charge.",
    "The source code and documentation files are available with this program.",
    "In terms of creative writing, the commons is an open subject.",
    "Food was distributed under the eyes of the government.",
    "The following conditions must be met in any case, as agreed.",
)
