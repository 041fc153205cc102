"""Test license family classification on synthetic notices held out from training."""

import re
from pathlib import Path

import numpy as np
import pytest

from matchmart.llm.license_notices import labelled_notices, names, passages
from matchmart.llm.license_scan import (
    LicenseThresholds,
    sample_background_paragraphs,
    grams_of,
    license_paragraphs,
    scan_licenses,
    train_license_model,
)
from matchmart.llm.queries import declared_licenses, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

HELD_OUT = [
    ("You may reuse our code under the MIT licence", "MIT"),
    (
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy\n# of this software and associated"
        " documentation files, to deal in the\n# Software without restriction",
        "MIT",
    ),
    ("The toolkit is open source (APACHE LICENSE 2.0).", "Apache"),
    (
        "Copyright 1999 Someone. All rights reserved. Governed by a BSD-style license.",
        "BSD",
    ),
    ("It may be modified under version 2 of the GNU General Public License.", "GPL"),
    ("The library falls under the GNU Lesser General Public License 2.1", "LGPL"),
    ("Our server is offered under the GNU Affero General Public License.", "AGPL"),
    ("Files here are covered by the Mozilla Public License 2.0", "MPL"),
    ("Photo: Someone, CC BY 2.0", "CC-BY"),
    ("Map data shared as CC BY-SA 3.0.", "CC-BY-SA"),
    (
        "Music offered with a Creative Commons Attribution-NonCommercial 3.0 licence",
        "CC-BY-NC",
    ),
    (
        "The authors have dedicated to the public domain everything here.",
        "public-domain",
    ),
    ("© 2031 Someone Ltd. ALL RIGHTS RESERVED", "proprietary"),
    ("Her pilot license was renewed last week.", "unknown"),
    ("Researchers at MIT released a new robot.", "unknown"),
    ("Wir fahren mit dem Rad.", "unknown"),
    ("Restart Apache after the change.", "unknown"),
    ("The general public has rights.", "unknown"),
    ("Licensed under the Made-Up Community License.", "unknown"),
    ("// SPDX-License-Identifier: ISC", "ISC"),
    ('"license": "MIT",', "MIT"),
    ("This file is not released under the MIT License.", "unknown"),
    ("It isn't GPL-3.0 but is licensed under the BSD License.", "BSD"),
    (
        "Copies are allowed under the terms of the GNU Free Documentation License, Version 1.3.",
        "unknown",
    ),
    ("Yesterday I printed the Apache License for my neighbour.", "unknown"),
]
DUAL_LICENSE_CASES = {
    "MIT OR Apache-2.0": ["MIT", "Apache"],
    "/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */": ["GPL", "BSD"],
    "This crate is dual licensed under the Apache License, Version 2.0, and the MIT license.": [
        "Apache",
        "MIT",
    ],
    "Available under the GNU Lesser General Public License or the GNU General Public License.": [
        "LGPL",
        "GPL",
    ],
}
# Full license texts shipped with Debian, and their expected families.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
LICENSE_FILE_FAMILIES = {
    **{
        "Apache-2.0": "Apache",
        "BSD": "BSD",
        "CC0-1.0": "public-domain",
        "MPL-1.1": "MPL",
        "MPL-2.0": "MPL",
    },
    **{
        name: name.split("-")[0]
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-2.1", "LGPL-3")
    },
    **dict.fromkeys(("Artistic", "GFDL-1.2", "GFDL-1.3"), "unknown"),
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    assert not dict(HELD_OUT).keys() & {example.text for example in labelled_notices()}
    cases = HELD_OUT + names() + passages()
    texts = [
        f"{random_text(seed, 30)}.\n{text}\n\n{random_text(-seed, 30)}"
        for seed, (text, _) in enumerate(cases)
    ]
    actual = index_by_id(scan_licenses(documents(spark, texts), model))
    assert [
        (text, actual[doc_id].family) for doc_id, (text, _) in enumerate(cases)
    ] == cases


def test_dual_license_lists_both_families_with_first_as_primary(spark, model):
    actual = sorted(
        scan_licenses(documents(spark, DUAL_LICENSE_CASES), model).collect()
    )
    assert [(row.family, row.families) for row in actual] == [
        (families[0], sorted(families)) for families in DUAL_LICENSE_CASES.values()
    ]


@pytest.mark.skipif(
    not all((SYSTEM_LICENSE_DIR / name).exists() for name in LICENSE_FILE_FAMILIES),
    reason="no licence texts here",
)
def test_classifies_full_license_texts_ignoring_cross_references(spark, model):
    texts = [(SYSTEM_LICENSE_DIR / name).read_text() for name in LICENSE_FILE_FAMILIES]
    actual = sorted(scan_licenses(documents(spark, texts), model).collect())
    assert {
        name: row.family for name, row in zip(LICENSE_FILE_FAMILIES, actual)
    } == LICENSE_FILE_FAMILIES
    assert [set(row.families) - {row.family, "proprietary"} for row in actual] == [
        set()
    ] * len(actual)


def test_primary_family_depends_on_whole_document(spark, model):
    mit = "Released under the MIT License."
    bsd = "Released under the BSD License."
    texts = [
        f"{mit}\n{bsd}\n{bsd}",
        f"{mit}\n{mit}\nApache License",
        f"Read this License.\n{mit}\nKeep this License.",
    ]
    actual = sorted(scan_licenses(documents(spark, texts), model).collect())
    assert [row.family for row in actual] == ["BSD", "Apache", "unknown"]


def reference_probabilities(model, text: str) -> dict[str, float]:
    features = np.isin(model.grams, list(grams_of(text)))
    *family_probs, grant_prob = 1 / (1 + np.exp(-model.weights @ features - model.bias))
    unknown_prob = 1 - grant_prob * (1 - np.prod(1 - np.array(family_probs)))
    return {
        "unknown": unknown_prob,
        **{
            family: prob * grant_prob
            for family, prob in zip(model.families, family_probs)
        },
    }


def test_probabilities_match_reference(spark, model):
    texts = [*dict(HELD_OUT), *DUAL_LICENSE_CASES]
    actual = license_paragraphs(
        documents(spark, texts), model, LicenseThresholds(min_probability=0)
    ).collect()
    expected = [reference_probabilities(model, text) for text in texts]
    assert len(actual) == len(texts) * len(model.families)
    for row in actual:
        expected_probs = expected[row.document.doc_id]
        assert row.probability == pytest.approx(expected_probs[row.family])
        assert row.unknown_probability == pytest.approx(expected_probs["unknown"])


def test_probabilities_are_calibrated_on_unseen_templates(model):
    grants = [
        "Feel free to reuse this under the {}.",
        "All tutorials come under the {}",
        "Code: {}",
    ]
    grants += [
        "The maps are covered by the {}.",
        "Our fonts are offered under the {}.",
        "Relicensed to {} in 2030.",
    ]
    mentions = [
        "A blog post about the {}.",
        "Is the {} right for my startup?",
        "Lawyers dislike the {}.",
    ]
    mentions += [
        "The seminar compared the {} with its rivals.",
        "We never used the {}.",
        "He misread the {}.",
    ]
    cases = [
        (template.format(name), family, template in grants)
        for template in grants + mentions
        for name, family in names()
    ]
    probs = np.array(
        [reference_probabilities(model, text)[family] for text, family, _ in cases]
    )
    labels = np.array([is_grant for *_, is_grant in cases])
    bins = np.digitize(probs, [0.2, 0.5, 0.8])
    assert np.abs(np.bincount(bins, probs - labels)).sum() / len(cases) < 0.12
    assert np.mean((probs - labels) ** 2) < 0.15


def test_prediction_requires_template_confirmation(spark, model):
    docs_df = documents(spark, ["GNU Affero General terms"])
    (paragraph,) = license_paragraphs(docs_df, model).collect()
    assert (paragraph.family, paragraph.confirmed) == ("AGPL", False)
    assert scan_licenses(docs_df, model).select("family", "n_unconfirmed").first() == (
        "unknown",
        1,
    )


def test_handles_edge_case_rows(spark, model):
    mit = "Released under the MIT License."
    rows = [(1, text) for text in EDGE_CASE_TEXTS] + [
        (1, mit),
        (None, mit),
        (None, mit),
    ]
    rows += [
        (2, f"All rights reserved.\n{mit}\n{mit}"),
        (3, f"{random_text(1, 200_000)} {mit}"),
    ]
    actual = scan_licenses(
        with_conflicting_columns(table(spark, rows, "doc_id bigint, text string")),
        model,
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.family, row.paragraph_no, row.families) for row in actual
    ) == [
        *[(0, "MIT", 0, ["MIT"])] * 2,
        (1, "MIT", 0, ["MIT"]),
        *[(1, "unknown", None, [])] * len(EDGE_CASE_TEXTS),
        (2, "MIT", 1, ["MIT", "proprietary"]),
        (3, "MIT", 0, ["MIT"]),
    ]
    assert scan_licenses(documents(spark, []), model).isEmpty()


def test_scans_paragraph_with_many_license_names_in_one_pass(spark, model):
    text = (
        "See " + "MIT License, " * 50_000 + "and so on; released under the BSD License"
    )
    assert scan_licenses(documents(spark, [text]), model).first().families == ["BSD"]


def test_background_sample_is_bounded_and_excludes_notices(spark):
    docs_df = documents(
        spark, [f"{random_text(seed, 9)}.\nAll rights reserved." for seed in range(200)]
    )
    background = sample_background_paragraphs(docs_df, 20)
    assert 0 < len(background) <= 20 and not any(
        "rights" in text for text, *_ in background
    )
    assert [
        example.text
        for example in sample_background_paragraphs(
            documents(spark, [random_text(1, 5000)])
        )
    ] == [random_text(1, 5000)]
    assert sample_background_paragraphs(documents(spark, [])) == []


def test_scans_sample_without_python_udfs(spark, sample, capsys):
    result_df = declared_licenses(spark, sample)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    family_by_keyword = {
        "Apache L": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU G": "GPL",
        "MIT L": "MIT",
        "rights res": "proprietary",
    }
    actual = index_by_id(result_df)
    for row in read_corpus_table(spark, sample, "documents").collect():
        assert actual[row.doc_id].families == ",".join(
            family
            for keyword, family in family_by_keyword.items()
            if keyword in (row.text or "")
        )
