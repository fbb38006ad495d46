"""Reference texts for training the licence classifier and for template matching."""

# Per licence family: its names, its SPDX tag, and identifying sentences from its standard notice.
NOTICES = {
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Distributed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "SPDX-License-Identifier: GPL",
        "Licensed under the GPL",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
    ),
}

# Generic prefixes for any licence, included so the classifier learns that these words do not distinguish families.
NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "This work is licensed under a",
    "This project is released under the",
    "Copyright (c) 2020 the authors. Distributed under the terms of the",
    "Text is available under version 3 or any later version of the",
    "License:",
)

# Synthetic sentences that share vocabulary with the notices but do not state a licence.
HARD_NEGATIVES = (
    "You need a driving license and a permit to rent a car",
    "The general public was not admitted to the hearing",
    "Researchers at MIT released a new version of the study",
    "The Apache lived in the south west of North America",
    "All seats are reserved and all human rights apply",
    "The House of Commons debated the creative industries",
    "A gnu is an antelope, and the lesser kudu is another",
    "Permission to land was granted free of charge",
    "The restaurant is licensed under the local alcohol act",
    "Mozilla published the source code of a browser for BSD",
)
