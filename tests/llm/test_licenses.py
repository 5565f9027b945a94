import textwrap
from itertools import pairwise
from random import Random

import pytest

from dimloom.llm import plans
from dimloom.llm.license_texts import TEMPLATES, load_full_texts
from dimloom.llm.licenses import read_templates, scan_licenses
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


def dice(left, right):
    a = set(pairwise(left.split()))
    b = set(pairwise(right.split()))
    return 2 * len(a & b) / (len(a) + len(b))


def test_scan_with_size_pruning_matches_brute_force(spark, tmp_path, as_if_large):
    random = Random(1)
    templates = {f"L{size}": prose(random, size) for size in (4, 7, 12, 30, 200)}
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(textwrap.fill(text))
    texts = [
        apply_random_edits(random, text, num_edits)
        for text in templates.values()
        for num_edits in (0, 1, 2, 4, 8, 30, 50)
    ]
    texts += [
        f"{templates['L7']} {prose(random, extra_words)}" for extra_words in range(1, 8)
    ]
    rows = scan_licenses(
        make_documents(spark, list(enumerate(texts))),
        read_templates(spark, str(tmp_path)),
    ).collect()
    best_matches = [
        max((dice(text, template), name) for name, template in templates.items())
        for text in texts
    ]
    expected = {
        doc_id: (pytest.approx(score), name)
        for doc_id, (score, name) in enumerate(best_matches)
        if score >= 0.8
    }
    assert {
        row.doc_id: (row.dice, row.license) for row in rows if row.license
    } == expected
    assert 10 < len(expected) < len(texts) and (0.8, "L7") in best_matches


def test_detects_notices_in_sentences_lines_and_wrapped_paragraphs(spark):
    filler = prose(Random(2), 150)
    grant = textwrap.indent(textwrap.fill(dict(TEMPLATES)["MIT"], 50), " * ")
    texts = {
        1: f"{filler}. RELEASED under the MIT Licence. {filler}",
        2: f"{filler}\nThis work is licensed under the GNU General Public License, version 3.\n{filler}",
        3: f"/* Copyright (c) 2001 Some One\r\n *\r\n{grant}\n */\n\n{filler}",
        4: f"Licensed under CC BY-NC 4.0.\n{filler}\nCopyright 2020 Some One. All rights reserved.",
        5: f"{filler} is not licensed under the Apache License, Version 2.0, {filler}",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*texts.items(), *texts.items(), *edge_case_rows()])
    )
    rows = scan_licenses(docs).collect()
    assert len(rows) == 10 + len(edge_case_rows())
    assert {row.doc_id: (row.dice, row.licenses) for row in rows if row.licenses} == {
        1: (1, ["MIT"]),
        2: (1, ["GPL-3.0"]),
        3: (1, ["MIT"]),
        4: (1, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
    }


def test_identifies_standalone_and_embedded_full_license_texts(spark):
    filler = prose(Random(3), 6000)
    cases = [
        (name, variant)
        for name, text in load_full_texts()
        for variant in (
            text,
            " ".join(text.split()),
            f"{filler}\n{textwrap.indent(text, '# ')}\n{filler}",
        )
    ]
    rows = scan_licenses(
        make_documents(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
        )
    ).collect()
    assert {row.doc_id: row.licenses for row in rows} == {
        doc_id: [name] for doc_id, (name, _) in enumerate(cases)
    }
    assert {
        "Apache-2.0",
        "BSD-3-Clause",
        "CC0-1.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MIT",
    } <= dict(cases).keys()


def test_detects_headers_titles_common_notices_and_multiple_licenses(spark):
    full_texts = dict(load_full_texts())
    apache_header = " ".join(
        full_texts["Apache-2.0"][
            full_texts["Apache-2.0"].index("Licensed under the Apache") :
        ].split()
    )
    gpl_header = " ".join(
        full_texts["GPL-3.0"][
            full_texts["GPL-3.0"].index("This program is free software") :
        ].split()[:95]
    )
    cases = [
        (apache_header, ["Apache-2.0"]),
        (gpl_header, ["GPL-3.0"]),
        (gpl_header.replace("GNU", "GNU Lesser"), ["LGPL-3.0"]),
        (gpl_header.replace("GNU", "GNU Affero"), ["AGPL-3.0"]),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International Public\nLicense",
            ["CC-BY-NC-4.0"],
        ),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("Distributed under the terms of the 3-clause BSD license.", ["BSD-3-Clause"]),
        ("This project is licensed under the terms of the zlib License.", []),
        (f"{full_texts['MIT']}\n{full_texts['Apache-2.0']}", ["Apache-2.0", "MIT"]),
        (f"{full_texts['LGPL-3.0']}\n{full_texts['GPL-3.0']}", ["GPL-3.0", "LGPL-3.0"]),
        (
            f"Released under the BSD 2-Clause License.\n\n{full_texts['BSD-3-Clause']}",
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
    ]
    rows = scan_licenses(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    ).collect()
    assert {row.doc_id: row.licenses for row in rows} == {
        doc_id: names for doc_id, (_, names) in enumerate(cases)
    }


def test_ties_nulls_and_empty_tables(spark):
    schema = "license string, text string"
    docs = make_documents(spark, [(None, "a b c")])
    templates = make_df(
        spark,
        schema,
        [("Z", "a b c"), ("Y", "a b c"), ("Y", "A b c"), (None, "a b c"), ("X", None)],
    )
    assert scan_licenses(docs, templates).collect() == [(None, "Y", 1, ["Y"])]
    assert scan_licenses(docs, make_df(spark, schema, [])).collect() == [
        (None, None, None, [])
    ]
    assert scan_licenses(make_documents(spark, []), templates).collect() == []


def test_report_detects_license_notices_in_corpus(spark, corpus_dir):
    rows = (
        plans.document_licenses(spark, corpus_dir)
        .join(plans.read_table(spark, corpus_dir), "doc_id")
        .collect()
    )
    mit_rows = [
        row for row in rows if "Released under the MIT License." in row.text.split("\n")
    ]
    assert mit_rows and all("MIT" in row.licenses for row in mit_rows)
    assert all(
        "licen" in row.text.lower() or "rights" in row.text.lower()
        for row in rows
        if row.license
    )
