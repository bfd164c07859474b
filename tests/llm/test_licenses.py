"""Licence notices are found in lines and paragraphs, also slightly changed."""

from __future__ import annotations

from cardiowatch.llm.licenses import BSD_OPENING, BSD_THIRD, BSD_TWO, TEMPLATES, document_licenses, license_scan


def test_notices(spark):
    cases = [(notice, [name]) for name, texts in TEMPLATES.items() for notice in texts]
    wrapped = TEMPLATES["GPL-3.0"][1].replace(" and/or ", "\nand/or ").replace(" as published", "\nas published")
    cases += [
        (None, []), ("", []), ("no notice here\nat all", []), ("license", []),
        ("Intro.\nRELEASED under the MIT  license\nEnd.", ["MIT"]),
        (f"Some prose.\n\n{wrapped}\n\nMore prose.", ["GPL-3.0"]),
        ("Released under the MIT License.\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        ("He was released under the old bridge, not the MIT License.", []),
        ("word " * 100000 + "\nReleased under the MIT License.", ["MIT"]),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id int, text string").selectExpr("*", "1 as licenses")
    for row in license_scan(df).collect():
        assert row.licenses == cases[row.id][1], cases[row.id][0]
    assert license_scan(df.limit(0)).count() == 0


def test_licences_with_similar_texts(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {2} of the License, or (at your option) any later version.")
    two = BSD_TWO.replace(" 2. ", "\n\n2. ")
    cases = [
        (gnu.format("program", "", "2"), ["GPL-2.0"]), (gnu.format("program", "", "3"), ["GPL-3.0"]),
        (gnu.format("library", "Lesser ", "2.1"), ["LGPL-2.1"]), (gnu.format("program", "Lesser ", "3"), ["LGPL-3.0"]),
        (f"{BSD_OPENING}\n\n{two}", ["BSD-2-Clause"]), (f"{BSD_OPENING}\n\n{two}\n\n{BSD_THIRD}", ["BSD-3-Clause"]),
        (f"{BSD_OPENING}\n{BSD_TWO}", ["BSD-2-Clause"]), (f"{BSD_OPENING}\n{BSD_TWO}\n{BSD_THIRD}", ["BSD-3-Clause"]),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id int, text string")
    for row in license_scan(df).collect():
        assert row.licenses == cases[row.id][1], cases[row.id][0]


def test_documents_table(spark, odd_dir):
    rows = {r.doc_id: r for r in document_licenses(spark, odd_dir).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    notices = {t: name for name, texts_ in TEMPLATES.items() for t in texts_}
    for doc, text in texts.items():
        assert {notices[line] for line in text.split("\n") if line in notices} <= set(rows[doc].licenses.split(","))
