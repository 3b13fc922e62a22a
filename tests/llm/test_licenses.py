"""Licence scans match entire wordings only."""

from pyspark.sql import functions as F

from ledgerscope.llm import licenses
from ledgerscope.llm.common import read_table

MIT = licenses.KNOWN["MIT"][0]


def test_wordings_match_across_case_punctuation_and_spelling(spark):
    # made-up holders and years
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + MIT), (2, "/* " + MIT.upper().replace("\n", "\r\n * ") + " */"),
            (3, MIT.replace("License", "Licence").replace("sublicense", "sub-license")), (4, MIT + " And more."),
            (5, "Some words.\n  released under the MIT licence\nLicensed under CC BY-NC 4.0.\nreleased under the mit license"),
            (6, "Released under the MIT License. Or not."), (7, None), (8, ""), (9, "!!\n\n??"), (None, MIT), (1, MIT), (1, MIT),
            (10, "x" * 500_000)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, license string")
    known = licenses.known_digests(spark)
    found = licenses.scan(docs, known).collect()
    got = {r.doc_id: (r.license, r.notices) for r in found}
    assert len(found) == len(rows)
    assert {d for d, (name, _) in got.items() if name} == {1, 2, 3, None}
    assert got[5] == (None, ["CC-BY-NC-4.0", "MIT"])
    assert all(got[d] == (None, []) for d in (4, 6, 7, 8, 9, 10))
    assert licenses.scan(docs.limit(0), known).count() == 0


def test_every_notice_line_of_the_corpus_is_found(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    lines = {text: name for name, wordings in licenses.KNOWN.items() for text in wordings}
    expected = {d: sorted({lines[x] for x in t.split("\n") if x in lines}) for d, t in texts.items()}
    got = {r.doc_id: r.notices for r in licenses.run_license_scan(spark, sf001).collect()}
    assert got == expected and any(got.values())


def test_whole_licence_texts_are_recognised(spark):
    texts = {f"{file.parent.name} {file.stem}": file.read_text(encoding="utf-8") for file in licenses.WORDINGS.glob("*/*.txt")}
    assert {"Apache-2.0 1", "GPL-2.0 1", "GPL-3.0 1", "LGPL-2.1 1", "LGPL-3.0 1", "MPL-2.0 1", "CC0-1.0 1", "CC-BY-SA-4.0 1"} <= texts.keys()
    apache = texts["Apache-2.0 1"]
    # made-up holder and year
    texts["Apache-2.0 filled"] = apache.replace("[yyyy] [name of copyright owner]", "2020 Some One")
    texts["Apache-2.0 terms"] = apache.split("APPENDIX")[0]
    texts["GPL-3.0 wrapped"] = texts["GPL-3.0 1"].replace("http:", "https:").replace("; ", ";\n")
    texts["MIT untitled"] = MIT.removeprefix("MIT License\n")
    texts["none"] = apache.replace("perpetual", "revocable")
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: r.license for r in licenses.scan(docs, licenses.known_digests(spark)).collect()}
    assert got == {name: None if name == "none" else name.split(" ")[0] for name in texts}


def test_wordings_name_one_licence_each(spark):
    rows = [(name, text) for name, texts in licenses.KNOWN.items() for text in texts]
    wordings = spark.createDataFrame(rows, "license string, text string").withColumn("text", licenses.canonical(F.col("text")))
    shared = wordings.groupBy(F.regexp_replace("text", "\n", "")).agg(F.count_distinct("license").alias("n"))
    assert shared.where("n > 1").count() == 0
