"""Text templates that identify licence families, and hard negatives that resemble them."""

# Common names and SPDX identifiers for each family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "cc-by": (
        "CC BY 3.0",
        "CC BY 4.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "cc-by-nc": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT Licence", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0",
        "Creative Commons Zero",
        "Unlicense",
        "Public Domain Dedication",
    ),
}

# Excerpts from the licence texts and their recommended file headers.
PASSAGES = {
    "agpl": (
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS.',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
    ),
}

# Families with near-identical wording, where a notice for one almost matches the others.
RELATED_FAMILIES = (("agpl", "gpl", "lgpl"), ("cc-by", "cc-by-nc"))

# Notice templates; the placeholder takes a licence name.
NOTICES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}, version 2 or later.",
    "Distributed under the terms of the {}, version 3.",
    "Text is available under the {}; additional terms may apply.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Hard negatives: names that fit a notice but belong to no family above, and prose with similar vocabulary.
OTHER_NAMES = (
    "Broadcasting Act",
    "Eclipse Public License",
    "Open Database License 1.0",
    "Open Font License, Version 1.1",
    "general terms of sale",
    "same terms as before",
)
OTHER_PASSAGES = (
    "The driver's license was renewed for ten years.",
    "She studied physics at MIT before moving west.",
    "The museum is open to the general public.",
    "All seats are reserved for members.",
    "Human rights are the subject of this work.",
    "The Apache people have lived in the region for centuries.",
    "Version 2.0 of the program was released in the spring.",
    "The gnu is an antelope of the open plains.",
    "The server runs BSD and is free of charge.",
    "A creative speech in the House of Commons.",
    "The public can register a domain for a small fee.",
)
