"""Reference templates and training examples for common licence notices."""

import random
from functools import partial
from itertools import product
from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Names used in notices for each licence family.
NAMES = {
    "MIT": ["MIT License", "MIT licensed", "MIT-style license", "Expat License"],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD License",
    ],
    "ISC": ["ISC License", "ISC licensed"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL license",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
        "LGPL-2.1",
        "LGPLv3",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "Affero GPL",
        "AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "MPL": ["Mozilla Public License", "MPL license", "MPL-1.1", "MPL-2.0"],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "CC-BY": [
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0 International",
        "CC BY",
        "CC BY 4.0",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike",
        "Attribution-Share Alike",
        "CC BY-SA",
        "CC BY-SA 4.0",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives",
        "Attribution-NoDerivs",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
    ],
    "public-domain": [
        "CC0",
        "CC0 1.0 Universal",
        "Creative Commons Zero",
        "Unlicense",
        "Public Domain Dedication",
    ],
}

# Families that are also cited by their short name, which can be ambiguous out of context.
SHORT_NAMES = ("MIT", "Apache", "BSD", "ISC", "GPL", "MPL", "EPL")
# Licences outside the supported families.
OTHER_NAMES = [
    "Boost Software License",
    "zlib License",
    "SIL Open Font License",
    "European Union Public License",
]

# Templates for notices that grant a single licence.
GRANT_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Published under {}, version 3.",
    "Distributed under the terms of the {}, version 2 or later.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} license.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "You can use, copy and share it under the {}.",
    "We make the data available under the {}, without any warranty.",
    "The package is provided under the conditions of the {}.",
    "Unless stated otherwise, content on this site is subject to the {}.",
    "{} Version 2, January 2004",
    "{} terms and conditions",
    "Image by the author ({})",
    "Photo credit: the artist, {}",
    "Free and open source software, {}",
    'license = "{}"',
]
# Templates for notices that grant two licences.
DUAL_LICENSE_TEMPLATES = [
    "{} OR {}",
    "SPDX-License-Identifier: {} AND {}",
    "Dual-licensed under the {} and the {}.",
    "Licensed under either the {} or the {}, at your option.",
    "The code is released under the {}, and the documentation under the {}.",
]
# Synthetic sentences that mention a licence without granting it.
MENTION_TEMPLATES = [
    "Our terms are compatible with the {}.",
    "Many projects choose a license such as the {}.",
    "The court discussed whether the {} is enforceable.",
    "What is the difference between the {} and other licenses?",
    "If that is what you want, consider the {} instead.",
    "Read our article about the history of the {}.",
    "The {} was written by lawyers and is popular among developers.",
    "The {} requires that changes be documented.",
    "Critics of the {} say that it is too long.",
    "This talk explains how the {} works.",
    'The term "Other License" means the {}.',
    "They compared the {} with similar agreements.",
    "A short guide to the {}.",
    "Why we left the {}.",
    "The company was accused of violating the {}.",
    "Students often confuse the {} with a contract.",
    "Does anyone understand the {}?",
    "The foundation announced a revision of the {}.",
    "A survey found that the {} is gaining ground.",
    "Some people prefer the {}.",
    "Frequently asked questions on the {}",
    "The committee approved the {} last year.",
]

# Verbs and sentence endings combined to generate additional grant and mention examples.
_GRANT_PHRASES = [
    f"{verb} under"
    for verb in "licensed released distributed published available offered shared".split()
]
_MENTION_VERBS = "discussed explained criticised quoted ignored predates resembles describes replaced studied".split()
_ENDINGS = ["the {}.", "{}.", "a {} license.", "the {} terms."]

# Phrases that precede a licence name in a grant, and filler words allowed between and after the names.
GRANT_CUES = [
    *(
        "under",
        "licensed",
        "governed by",
        "covered by",
        "subject to",
        "license is",
        "in compliance with",
    ),
    *(
        "shared as",
        "released as",
        "published as",
        "available as",
        "offered with",
        "released with",
    ),
]
CITATION_WORDS = """or and either the a gnu license licenses licensed version v only later clause style international
unported generic universal""".split()
# Phrases that negate the rest of their clause.
NEGATION_CUES = [
    "not",
    "never",
    "cannot",
    "neither",
    "nor",
    "no longer",
    "formerly",
    "previously",
    "unlike",
    "instead of",
]

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
    " any later version."
)

# Distinctive passages from each family's licence text and standard headers.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ],
    "GPL": [_GNU_GRANT.format("General")],
    "LGPL": [_GNU_GRANT.format("Lesser General")],
    "AGPL": [_GNU_GRANT.format("Affero General")],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "released into the public domain",
        "This work is in the public domain.",
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}

# Synthetic sentences that share vocabulary with notices but do not grant or reserve any rights.
HARD_NEGATIVES = [
    "A driving license is required, and the license must be shown on request.",
    "The restaurant is licensed under the rules of the city.",
    "They studied at MIT and work for a software foundation.",
    "Er kommt mit dem Zug und mit allen Rechten.",
    "The Apache helicopter was released for general use in version 2.",
    "The Apache server reads this file when the program starts.",
    "The gnu is one of the animals that the general public may see for free.",
    "Human rights are for all, and seats are reserved for the public.",
    "The House of Commons debated creative work and its attribution.",
    "Send a copy by mail with the team in cc by Friday.",
    "Mozilla published a new version, and the eclipse was visible from the public library.",
    "The prisoner was released under the terms of the agreement.",
    "This work is licensed under the terms agreed with the publisher.",
    "Licensed under a custom license; see the LICENSE file for details.",
    "Permission is granted to any person to use the hall, provided that the conditions are met.",
    "The domain is public, but the source code is not available.",
    "Copyright law differs from country to country.",
    "The BSD family of systems is distributed in source and binary forms.",
]

_COPYRIGHT_LINES = [
    "",
    "",
    "Copyright (c) 2020 The authors. ",
    "Copyright 2015. All rights reserved. ",
]


class Example(NamedTuple):
    """A training paragraph labelled with its licence `families` and whether it `grants` them.

    `wording` is a grouping key shared by examples generated from the same template or phrase.
    """

    text: str
    families: tuple[str, ...] = ()
    grants: bool = False
    wording: str = ""


def names() -> list[tuple[str, str]]:
    """Return all full licence names as `(text, family)` pairs."""
    return [(name, family) for family, aliases in NAMES.items() for name in aliases]


def passages() -> list[tuple[str, str]]:
    """Return all reference passages as `(text, family)` pairs."""
    return [(text, family) for family, texts in PASSAGES.items() for text in texts]


def labelled_notices() -> list[Example]:
    """Generate labelled examples of titles, grants, mentions, dual licences, passages and hard negatives."""
    rng = random.Random(0)
    known = [
        (name, (family,)) for name, family in [*names(), *zip(SHORT_NAMES, SHORT_NAMES)]
    ]
    sample_names = partial(rng.sample, known, len(known) // 4)
    unknown = [(name, ()) for name in ("", "License", *OTHER_NAMES)]
    examples = [
        Example(template.format(name), labels, bool(labels), template)
        for name, labels in known + unknown
        for template in GRANT_TEMPLATES
    ]
    examples += [Example(name, (family,), True) for name, family in names()] * len(
        GRANT_TEMPLATES
    )
    examples += [
        Example(template.format(name), labels, False, template)
        for template in MENTION_TEMPLATES
        for name, labels in sample_names()
    ]
    for verb, ending in product(_GRANT_PHRASES + GRANT_CUES + _MENTION_VERBS, _ENDINGS):
        template = f"It {verb} {ending}"
        examples += [
            Example(template.format(name), labels, verb not in _MENTION_VERBS, verb)
            for name, labels in sample_names()
        ]
    for template in DUAL_LICENSE_TEMPLATES * 3:
        pairs = zip(known, rng.sample(known, len(known)))
        examples += [
            Example(
                template.format(name_a, name_b), labels_a + labels_b, True, template
            )
            for (name_a, labels_a), (name_b, labels_b) in pairs
        ]
    examples += [Example(text, (family,), True) for text, family in passages()] * len(
        GRANT_TEMPLATES
    )
    # A reference passage is a positive example regardless of the surrounding text.
    distractors = [template.format("matter") for template in MENTION_TEMPLATES]
    examples += [
        Example(f"{prefix} {text}", (family,), True)
        for text, family in passages()
        for prefix in distractors
    ]
    examples += [Example(text, wording=text) for text in HARD_NEGATIVES] * 4
    copyright_lines = (
        rng.choice(_COPYRIGHT_LINES if example.grants else _COPYRIGHT_LINES[:-1])
        for example in examples
    )
    return [
        example._replace(
            text=line + example.text,
            families=example.families + (PROPRIETARY,) * ("reserved" in line),
        )
        for line, example in zip(copyright_lines, examples)
    ]
