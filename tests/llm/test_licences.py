"""Licence statements on odd rows and on the licence lines of a table."""

import re

from fretewise.llm.licences import document_licences, learn_licences, with_licences

LINES = {"MIT License": "mit", "Apache License": "apache", "GNU General": "gpl", "CC BY": "creative_commons",
         "All rights reserved.": "proprietary"}


def test_odd_rows(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = [None, "", "\n\n", "The general public likes a license plate.", "a b\nReleased under the MIT License.\nc",
             "licensed under the apache license version 2.0", "x " * 50_000 + "\nReleased under the BSD 3-Clause License.",
             "Licensed under the MIT license.\nLicensed under the MIT license.", "a b\nAll rights reserved.", "We respect all rights of our readers."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, licences int")
    model = learn_licences(corpus)
    got = {r.doc_id: [(x.family, x.paragraph) for x in r.licences] for r in with_licences(docs, model).collect()}
    assert [got[i] for i in range(4)] == [[]] * 4
    assert got[4] == [("mit", 1)] and got[5] == [("apache", 0)] and got[6] == [("bsd", 1)] and len(got[7]) == 2
    assert got[8] == [("proprietary", 1)] and got[9] == []
    assert with_licences(docs.limit(0), learn_licences(corpus.limit(0))).count() == 0


def test_unlisted_licences_are_unknown(spark, sf001, scratch_dir):
    texts = ["a b\nLicensed under the Eclipse Public License 2.0", "Distributed under the terms of the Artistic License 2.0.",
             "Licensed under the Eclipse Public License 2.0\nReleased under the MIT License.", "He lost his driving license last year.",
             "Under the terms of the contract he was free to leave."]
    corpus = spark.read.parquet(f"{sf001}/documents.parquet")
    corpus.unionByName(spark.createDataFrame([(9000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), True).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id - 9000: (r.family, r.families, r.n_statements, r.paragraph) for r in document_licences(spark, scratch_dir).where("doc_id >= 9000").collect()}
    assert got == {0: ("unknown", "unknown", 1, 1), 1: ("unknown", "unknown", 1, 0), 2: ("mit", "mit,unknown", 2, 1),
                   3: ("none", "", 0, None), 4: ("none", "", 0, None)}


def test_close_names_are_told_apart(spark, sf01):
    """Statements made up for the test, of listed families and of licences that share most words with one."""
    texts = {
        "Licensed under the Artistic License, Version 2.0.": "unknown",
        "Licensed under the Educational Community License, Version 2.0.": "unknown",
        "This work is licensed under the Eclipse Public License, version 2.": "unknown",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "You should have received a copy of the GNU Lesser General Public License along with this program.": "lgpl",
        "This software is licensed under the GNU Affero General Public License, version 3.": "agpl",
        "This software is licensed under the GNU General Public License, version 2.": "gpl",
        "This file is licensed under the Apache License, Version 2.0 (the License).": "apache",
        "Our code is released under the Mozilla Public License, version 2.0.": "mpl",
        "The package is licensed under the MIT license.": "mit",
    }
    model = learn_licences(spark.read.parquet(f"{sf01}/documents.parquet"))
    assert {text: [x["family"] for x in model.find(text)] for text in texts} == {text: [family] for text, family in texts.items()}


def test_lines_of_a_table(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    right = stated = wrong = 0
    for r in document_licences(spark, sf01).collect():
        expected = {v for k, v in LINES.items() if k in texts[r.doc_id]}
        stated += bool(expected)
        right += bool(expected) and set(r.families.split(",")) == expected
        wrong += not expected and not re.search("(?i)licen[sc]e", texts[r.doc_id]) and r.family != "none"
    assert stated > 10 and right / stated > 0.95 and wrong == 0
