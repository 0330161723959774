"""The license notices and their copyright holders are fictional."""

import numpy as np
import pytest

from quayside.llm.licenses import fit_license_model, generate_examples, scan_licenses
from tests.tables import assert_rows

NOTICES = {
    "Copyright 2020 Example Ltd. All rights reserved. Licensed under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    "Offered under the MIT License or, if you prefer, under the Apache License 2.0.": [
        "Apache",
        "MIT",
    ],
    "# You can modify\n# it under the terms of the GNU Lesser\n# General Public License, version 3": [
        "LGPL"
    ],
    "Photos by our readers appear under CC BY-NC-SA 3.0.": ["CC-BY-NC"],
    "Photos by our readers appear under CC BY 3.0.": ["CC-BY"],
    "// SPDX-License-Identifier: MPL-2.0\n\nint main();": ["MPL"],
    "Version 2.0, January 2004\n\n  TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": [
        "Apache"
    ],
    "See our terms and conditions for use of the car park.": [],
    "Licensed under the Frobnicate Public License.": [],
    "He left MIT without a license to practise.": [],
    "The rights of all tenants are reserved for the general public meeting.": [],
}


@pytest.fixture(scope="module")
def model():
    return fit_license_model()


def test_classifier_is_sparse_accurate_and_calibrated_on_held_out_paragraphs(model):
    held_out = sorted(set(generate_examples(seed=1)) - set(generate_examples()))
    predictions = [
        max(model.classify(paragraph).items(), key=lambda item: item[1])
        for paragraph, _ in held_out
    ]
    accuracy = np.mean(
        [
            predicted == family
            for (predicted, _), (_, family) in zip(predictions, held_out)
        ]
    )
    assert (
        accuracy > 0.98
        and abs(np.mean([confidence for _, confidence in predictions]) - accuracy)
        < 0.03
    )
    assert (
        model.classify("The weather is fine and the roads are dry.")["unknown"] > 0.95
    )
    assert (model.weights != 0).mean() < 0.1


def test_detects_reworded_notices_without_false_positives(table, model):
    result_df = scan_licenses(table(enumerate(NOTICES)), model)
    assert_rows(result_df.select("doc_id", "families"), enumerate(NOTICES.values()))


def test_main_family_is_most_frequent_license_grant(table, model):
    reserved = "All rights reserved."
    mit = "Released under the MIT License."
    gpl = "Released under the GNU GPL."
    cases = {
        "proprietary": [reserved],
        "MIT": [reserved, reserved, mit, gpl],
        "GPL": [mit, gpl, gpl],
        None: ["Hello."],
    }
    result_df = scan_licenses(table(enumerate(map("\n".join, cases.values()))), model)
    assert_rows(result_df.select("doc_id", "main_family"), enumerate(cases))


def test_handles_edge_case_rows_and_reports_paragraph_byte_offsets(table, model):
    notice = "Released under the MIT License."
    long_text = "Érase una vez.\n" * 50_000 + notice
    result_df = scan_licenses(
        table(
            [
                (1, None),
                (2, ""),
                (3, "\n \n"),
                (None, notice),
                (4, long_text),
                (4, long_text),
            ]
        ),
        model,
    )
    expected = [
        (1, 0, []),
        (2, 0, []),
        (3, 0, []),
        (None, 1, ["MIT"]),
        (4, 50_001, ["MIT"]),
        (4, 50_001, ["MIT"]),
    ]
    assert_rows(
        result_df.drop("findings"),
        [(*row, "MIT" if row[2] else None) for row in expected],
    )
    (finding,) = result_df.filter("doc_id = 4").first().findings
    assert (
        long_text.encode()[finding.start : finding.end] == notice.encode()
        and finding.probability > 0.9
    )
    assert_rows(scan_licenses(table([]), model), [])


def test_family_learned_from_labeled_rows_is_predicted_but_not_confirmed(table):
    rows = [
        (f"Part {n} falls under the Harbour Licence", "harbour") for n in range(80)
    ] + [(None, "MIT"), ("x", None)]
    model = fit_license_model(
        table(rows, "text string, family string"), max_examples=60
    )
    result = scan_licenses(
        table([(1, "It falls under the Harbour Licence.")]), model
    ).first()
    assert result.families == [] and [
        finding.family for finding in result.findings
    ] == ["harbour"]
