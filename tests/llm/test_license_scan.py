import re

from pyspark.sql import functions as F

from ratingflow.llm.license_scan import NOTICES, PHRASES, scan_licenses

WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((t.label, i) for t in PHRASES
                              for i in range(len(words))
                              if words[i:i + len(t.words.split())] == t.words.split())


def test_phrases_and_notices(documents):
    far = "filler " * 70
    texts = ["CC BY", "cc, (by)\nCC-BY", "by cc",
             "General\nPublic License " + far + "all rights reserved. All Rights  Reserved",
             "cc " + far + "by",
             "This work is licensed under the GNU General Public License, version 3.",
             "Licensed under the Apache License, Version 2.0",
             far + "Permission is hereby granted, at no cost, to any person obtaining a copy of this software and associated documentation files",
             "Licensed under CC BY 4.0", "the license of the apache"]
    got = {r.doc_id: r for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, sorted((p.label, p.start) for p in got[i].phrases)) == plain(text)
    assert [got[i].labels for i in range(5, 10)] == [["gpl", "gpl-3.0"], ["apache-2.0"], ["mit"], ["cc-by"],
                                                     []]
    assert got[7].score < 1 == got[6].score and got[9].score == 0


def test_blocks_hold_every_template_in_any_place(documents):
    text = NOTICES[4].words
    rows = [(i, "x " * i + text) for i in range(0, 90, 7)]
    assert all(r.labels == ["mit"] and r.score == 1 for r in scan_licenses(documents(rows)).collect())


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    got = scan_licenses(documents(odd_rows).withColumn("row", F.lit(1))).collect()
    assert sorted(r.n_words for r in got) == sorted(plain(t)[0] for _, t in odd_rows)
    assert scan_licenses(documents([])).count() == 0
