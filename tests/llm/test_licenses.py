import textwrap

from rollbook.llm import queries
from rollbook.llm.license_templates import TEMPLATES, LicenseTemplate
from rollbook.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

MIT = max(
    (template.wording for template in TEMPLATES if template.license == "MIT"), key=len
)


def run_license_scan(spark, texts, **options):
    return scan_licenses(documents(spark, enumerate(texts)), **options).collect()


def test_each_template_matches_only_its_own_license_in_any_context(spark):
    def build_variants(wording):
        comment = textwrap.indent(textwrap.fill(wording.upper(), 30), " * ")
        return [
            wording,
            f"{generate_text(1, 200)}\n{wording}\n{generate_text(2, 200, 'ру')}",
            f"/*\n{comment}\n */ int x;",
        ]

    rows = run_license_scan(
        spark,
        [text for template in TEMPLATES for text in build_variants(template.wording)],
    )
    actual = [
        [(notice.license, notice.missing, notice.added) for notice in row.notices]
        for row in rows
    ]
    assert actual == [
        [(template.license, [], [])] for template in TEMPLATES for _ in range(3)
    ]


def test_reports_minor_differences_and_rejects_significant_ones(spark):
    # The license text is altered on purpose.
    reworded = MIT.replace("free of charge, ", "").replace(
        "this software", "this fine software"
    )
    negated = MIT.replace("hereby granted", "hereby not granted")
    truncated = MIT[: len(MIT) // 2]
    unrelated = ["a gnu has no driving license", "under the Apache License 1.1"]
    matched, *rejected = run_license_scan(
        spark, [reworded, negated, truncated, *unrelated]
    )
    assert [(notice.missing, notice.added) for notice in matched.notices] == [
        (["free", "of", "charge"], ["fine"])
    ]
    assert [(row.license, row.notices) for row in rejected] == [(None, [])] * 4


def test_ignores_negated_license_mentions(spark):
    # The notices are synthetic test data.
    expected = {
        "This file is NOT licensed under the MIT License.": [],
        "It isn't covered by the\n * GNU General Public License, version 3.": [],
        "No longer available under the terms of the ISC License, but under the MIT License.": [
            "MIT"
        ],
        "Neither under CC BY 4.0 nor under the MIT License.": [],
        "Tested it is not. Licensed under the MIT License.": ["MIT"],
        "ready or not\nLicensed under the MIT License.": ["MIT"],
        "Do not use it except under the MIT License.": ["MIT"],
        "A knot released under the MIT License.": ["MIT"],
    }
    assert {
        row.text: [notice.license for notice in row.notices]
        for row in run_license_scan(spark, expected)
    } == expected


def test_matching_ignores_articles_and_version_prefixes(spark):
    # The notices are synthetic test data.
    accepted = {
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "under Apache License v2.0. The version is 7.": "Apache-2.0",
        "under the Apache License, Ver-\nsion 2.0": "Apache-2.0",
        "under an MIT license": "MIT",
        "under the terms of a BSD 3-Clause License": "BSD-3-Clause",
        "GNU General Public License v3.0": "GPL-3.0",
        "GNU General Public License V2 or later": "GPL-2.0-or-later",
        "GNU Lesser General Public License v2.1": "LGPL-2.1",
        "under the Mozilla Public License Version 2.0": "MPL-2.0",
        "under a CC BY-SA 4.0 license": "CC-BY-SA-4.0",
        "Creative Commons Attribution-Non Commercial-Share Alike version 4.0": "CC-BY-NC-SA-4.0",
    }
    rejected = [
        "under the Apache License v1.1",
        "under the Apache License",
        "GNU General Public License v3.1",
        "GNU Library General Public License v2.0",
        "under an MTI license",
        "under the terms of a Public License v2.0",
        "not licensed under an MIT license",
        "under no MIT license",
        "1. Read the GNU General Public License.\n2. Sign here.",
        "all the rights reserved to the states",
    ]
    rows = run_license_scan(spark, [*accepted, *rejected])
    actual = {
        row.text: [
            (notice.license, notice.missing, notice.added) for notice in row.notices
        ]
        for row in rows
    }
    assert actual == {
        text: [(license, [], [])] for text, license in accepted.items()
    } | dict.fromkeys(rejected, [])


def test_spdx_tags_resolve_to_exact_license_variant(spark):
    # The notices are synthetic test data.
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
        "// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0"],
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": ["CC-BY-NC-SA-4.0"],
    }
    assert {
        row.text: [notice.license for notice in row.notices]
        for row in run_license_scan(spark, expected)
    } == expected


def test_locates_every_license_in_spdx_expression(spark):
    # The notices are synthetic test data.
    expected = {
        "MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "(GPL-2.0-or-later OR BSD-3-Clause) AND (ISC or MIT) */": [
            "GPL-2.0-or-later",
            "BSD-3-Clause",
            "ISC",
            "MIT",
        ],
        "Apache-2.0 WITH LLVM-exception OR CC0-1.0": ["Apache-2.0", "CC0-1.0"],
        "LicenseRef-House OR MPL-2.0": ["MPL-2.0"],
        "MIT\nOR ISC": ["MIT"],
        "MIT-0 OR BSD-3-Clause-Clear": [],
        "ISC-->": ["ISC"],
    }
    rows = run_license_scan(
        spark,
        [f"é /* SPDX-License-Identifier: {expression}" for expression in expected],
    )
    assert [[notice.license for notice in row.notices] for row in rows] == list(
        expected.values()
    )
    for row in rows:
        assert all(
            row.text[notice.start : notice.end] == notice.license
            for notice in row.notices[1:]
        )


def test_detects_license_urls(spark):
    # The notices are synthetic test data.
    expected = {
        '<a rel="license" href="https://creativecommons.org/licenses/by-nc-sa/4.0/deed.de">': [
            "CC-BY-NC-SA-4.0"
        ],
        "http://creativecommons.org/licenses/by/3.0/": ["CC-BY-3.0"],
        "A copy is at http://www.apache.org/licenses/LICENSE-2.0.txt": ["Apache-2.0"],
        "https://www.gnu.org/licenses/old-licenses/lgpl-2.1.en.html": ["LGPL-2.1"],
        "[license](https://opensource.org/license/mit)": ["MIT"],
        "https://opensource.org/license/mit-0": [],
        "This is not covered by https://www.gnu.org/licenses/gpl-3.0.html": [],
        "See https://www.gnu.org/licenses/ and https://creativecommons.org/licenses/by/2.5/": [],
    }
    assert {
        row.text: [notice.license for notice in row.notices]
        for row in run_license_scan(spark, expected)
    } == expected


def test_split_words_are_not_reported_as_differences(spark):
    # The notices are synthetic test data, with words split on purpose.
    texts = [
        "Creative Commons Attribution-Non Commercial-Share Alike 4.0",
        MIT.replace("furnished", "fur-\nnished"),
    ]
    actual = [
        (notice.license, notice.missing, notice.added)
        for row in run_license_scan(spark, texts)
        for notice in row.notices
    ]
    assert actual == [("CC-BY-NC-SA-4.0", [], []), ("MIT", [], [])]


def test_locates_all_notices_in_long_text_and_selects_most_complete_match(spark):
    text = f"© Ünal. All rights reserved. All rights reserved. {generate_text(1, 50_000, 'ol')} Under the ISC licence. {MIT}"
    (row,) = run_license_scan(spark, [text])
    matched_texts = [text[notice.start : notice.end] for notice in row.notices]
    assert matched_texts == [
        "All rights reserved",
        "All rights reserved",
        "Under the ISC licence",
        MIT.rstrip(":"),
    ]
    assert row.license == "MIT"


def test_custom_templates_replace_built_in_templates(spark):
    custom_templates = [
        LicenseTemplate(
            "LicenseRef-House", ("staff",), "For use by staff of the house only"
        )
    ]
    rows = run_license_scan(
        spark, ["FOR USE BY STAFF OF THE HOUSE ONLY!", MIT], templates=custom_templates
    )
    assert [row.license for row in rows] == ["LicenseRef-House", None]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumnsRenamed(
        {"size": "license", "spans": "notices"}
    )
    assert [(row.license, row.notices) for row in scan_licenses(docs).collect()] == [
        (None, [])
    ] * len(EDGE_CASE_ROWS)
    assert run_license_scan(spark, []) == []


def test_license_notices_query_on_sample_corpus(spark, corpus_dir, corpus):
    phrases = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: " AND ".join(
            license
            for license, phrase in phrases.items()
            if phrase in row["text"].lower()
        )
        for doc_id, row in corpus.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses
        for row in queries.license_notices(spark, corpus_dir).collect()
    } == expected
