import math
import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from txnlake.llm.license_templates import TEMPLATES
from txnlake.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id long, path string, text string"
# The copyright holder is fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Widgets Ltd"


def test_detects_every_template_in_mid_file_comment(spark):
    body = generate_text(random.Random(10), 3000)
    notices = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    notices += [(name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES]
    comments = [
        "\n".join(f"# {line}" for line in [COPYRIGHT_NOTICE, *text.splitlines()])
        for _, text in notices
    ]
    rows = [
        (n, f"{n}.py", f"{body}\n\n{comment}\n\n{body}")
        for n, comment in enumerate(comments)
    ]
    result = scan_licenses(table(spark, rows, FILES_SCHEMA))
    assert dict(collect_sorted_rows(result, "doc_id", "license")) == {
        n: name for n, (name, _) in enumerate(notices)
    }


def test_full_license_overrides_all_rights_reserved_and_unrelated_prose_is_ignored(
    spark,
):
    rows = [
        (
            1,
            "a.c",
            f"{COPYRIGHT_NOTICE}. All rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][0]}",
        ),
        (
            2,
            "b.txt",
            "My driving license was renewed under the new rules, with permission of the town.",
        ),
    ]
    assert collect_sorted_rows(
        scan_licenses(table(spark, rows, FILES_SCHEMA)), "doc_id", "license"
    ) == [(1, "BSD-3-Clause"), (2, None)]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["open license"], "B": ["closed license"]}
    shared_idf = 1
    unique_idf = math.log(3 / 2) + 1
    unseen_idf = math.log(3) + 1
    repeated_weight = (1 + math.log(2)) * unique_idf
    norm_product = math.hypot(unique_idf, shared_idf, unique_idf) * math.hypot(
        repeated_weight, shared_idf, unique_idf, unseen_idf
    )
    expected = (
        repeated_weight * unique_idf + shared_idf**2 + unique_idf**2
    ) / norm_product
    row = scan_licenses(
        table(spark, [(1, "f", "Open, open license")], FILES_SCHEMA), templates
    ).first()
    assert (row.license, row.similarity) == ("A", pytest.approx(expected, abs=1e-6))


def test_notice_detection_does_not_require_license_keywords(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a.txt", "A photo of a heron\nCC BY-NC 4.0"),
    ]
    assert collect_sorted_rows(
        scan_licenses(table(spark, rows, FILES_SCHEMA)), "doc_id", "license"
    ) == [(1, "MIT"), (2, "CC-BY-NC-4.0")]


def test_supports_custom_templates_and_similarity_threshold(spark):
    files = table(
        spark,
        [(1, "a", "For internal eyes only"), (2, "b", "for"), (3, "c", "other")],
        FILES_SCHEMA,
    )
    result = scan_licenses(
        files, {"House": ["For internal eyes only"]}, min_similarity=0.3
    )
    assert collect_sorted_rows(result, "doc_id", "license") == [
        (1, "House"),
        (2, "House"),
        (3, None),
    ]


def test_files_inherit_from_nearest_directory_with_license_file(spark, either_join):
    files = {
        "p/LICENSE": f"MIT License\n\n{COPYRIGHT_NOTICE}\n\n{TEMPLATES['MIT'][0]}",
        "p/src/deep/a.py": "code",
        "p/src/b.py": "# Licensed under CC BY-NC 4.0.",
        "p/src/license.py": "code",
        "p/vendor/COPYING.txt": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nAnd so on.",
        "/p//vendor/x/c.py": None,
        "p/vendor2/d.py": "",
        "p/secret/LICENSE.md": "Ask us first.",
        "p/secret/e.py": "code",
        "q/f.py": "code",
    }
    result = scan_licenses(
        table(spark, [(n, *file) for n, file in enumerate(files.items())], FILES_SCHEMA)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "doc_id", "license", "origin", "license_path"
        )
    ] == [
        ("MIT", "license_file", "p/LICENSE"),
        ("MIT", "inherited", "p/LICENSE"),
        ("CC-BY-NC-4.0", "header", "p/src/b.py"),
        ("MIT", "inherited", "p/LICENSE"),
        ("GPL-2.0", "license_file", "p/vendor/COPYING.txt"),
        ("GPL-2.0", "inherited", "p/vendor/COPYING.txt"),
        ("MIT", "inherited", "p/LICENSE"),
        ("NOASSERTION", "license_file", "p/secret/LICENSE.md"),
        ("NOASSERTION", "inherited", "p/secret/LICENSE.md"),
        (None, None, None),
    ]


def test_edge_case_rows_inherit_root_license_unless_path_is_null(spark):
    rows = [
        (doc_id, path, text)
        for doc_id, text in EDGE_CASE_ROWS
        for path in ("", "a/b", None)
    ]
    files = table(
        spark, [*rows, (0, "LICENSE", "Released under the MIT License.")], FILES_SCHEMA
    )
    expected = [
        (doc_id, path, None if path is None else "MIT")
        for doc_id, path, _ in [*rows, (0, "LICENSE", "")]
    ]
    result = scan_licenses(with_conflicting_columns(files))
    assert collect_sorted_rows(result, "doc_id", "path", "license") == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).collect() == []
