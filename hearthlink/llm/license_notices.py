"""Labelled training paragraphs for the licence classifier."""

# Standard notices and opening sentences of public licences, by family.
NOTICES = {
    "MIT": [
        "SPDX-License-Identifier: MIT",
        "Licensed under the MIT License.",
        "This project is released under the MIT License.",
        "Distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "Apache": [
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "SPDX-License-Identifier: BSD-3-Clause",
        "Licensed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "ISC": [
        "SPDX-License-Identifier: ISC",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "GPL": [
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Licensed under the GNU General Public License",
        "Released under the GNU GPL version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "Licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "Licensed under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MPL": [
        "SPDX-License-Identifier: MPL-2.0",
        "Licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY": [
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under CC BY 4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under CC BY-SA 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under CC BY-NC 4.0",
        "This work is licensed under CC BY-NC-SA 4.0",
        "This work is licensed under CC BY-NC-ND 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License.",
    ],
    "CC-BY-ND": [
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under CC BY-ND 4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "SPDX-License-Identifier: CC0-1.0",
        "This work is marked with CC0 1.0 Universal",
        "This work has been dedicated to the public domain",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
}

# Generic notices for licences outside the families above. "{}" is a placeholder for the name.
OTHER_NOTICES = [
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: {}-2.0",
    "Licensed under the {} License.",
    "Licensed under the {} License, Version 2.0",
    "Licensed under the {} Public License",
    "Licensed under a {} 4.0 International License.",
    "This work is licensed under {} 4.0",
    "This project is released under the {} License.",
    "Distributed under the terms of the {} license.",
    "Text is available under the {} License",
    "Use of this source code is governed by a {} license",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} License",
]

# Synthetic sentences that use licence vocabulary in unrelated contexts.
HARD_NEGATIVE_SENTENCES = [
    "She studied at MIT before she moved to the coast.",
    "The general public was not admitted under the new rules.",
    "He lost his driving license and now takes the bus.",
    "All seats were reserved, and the rights of visitors were limited.",
    "The Apache server was restarted after version 2.0 of the program was released.",
    "Admission is free of charge to any person under twelve.",
    "The film was released under another title, subject to the terms agreed.",
    "This work is creative, and the commons are open to the public.",
    "The source code of this software is available in the library.",
]
