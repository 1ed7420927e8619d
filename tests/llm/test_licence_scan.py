"""Licence texts in changed spelling, and notices within documents."""

from __future__ import annotations

from revscope.llm import corpus_jobs, licence_scan
from revscope.llm.licence_texts import ISC, KNOWN_TEXTS, MIT


def test_known_and_changed_texts(spark):
    changed = MIT.replace("sublicense", "sub-licence").replace("<year> <copyright holders>", "2019 A Person").replace(". ", ".\n  ").upper()
    docs = [(i, text) for i, (_, text) in enumerate(KNOWN_TEXTS)]
    docs += [(100, changed), (101, ISC.replace("without fee", "with a fee")), (102, "some prose\n* Licenced under CC BY-NC 4.0\nmore"), (103, None), (104, ""), (105, "the MIT License")]
    docs += [(None, MIT), (106, "Released under the MIT License"), (106, "Licensed under CC BY 4.0")]
    got = {r.doc_id: r.licences for r in licence_scan.scan_licences(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    for i, (licence, _) in enumerate(KNOWN_TEXTS):
        assert got[i] == [licence]
    assert got[100] == ["MIT"] and got[102] == ["CC-BY-NC-4.0"] and got[106] == ["CC-BY-4.0", "MIT"]
    assert got[101] == got[103] == got[104] == got[105] == []


def test_published_forms_of_whole_texts(spark):
    body = MIT.split("\n", 2)[2]
    bsd = dict(KNOWN_TEXTS)["BSD-3-Clause"]
    gpl = dict(KNOWN_TEXTS[::-1])["GPL-2.0"]
    docs = {
        "MIT": [body, "The MIT License (MIT)\n\n" + body, "# MIT Licence\n" + body],
        "ISC": [ISC.split("\n", 2)[2]],
        "BSD-3-Clause": [bsd.replace("holders>\n", "holders>\nAll rights reserved.\n", 1), "BSD 3-Clause License\n\n" + bsd],
        "GPL-2.0": [gpl, gpl.upper()],
    }
    for name in ("GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Apache-2.0"):
        docs[name] = [text for licence, text in KNOWN_TEXTS if licence == name and len(text) > 1000]
        assert docs[name]
    rows = [(f"{licence} {i}", text) for licence, texts in docs.items() for i, text in enumerate(texts)]
    for row in licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        assert row.licences == [row.doc_id.split()[0]]


def test_job_finds_every_notice_line(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = corpus_jobs.document_licences(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert ("MIT" in row.licences.split(",")) == ("Released under the MIT License." in texts[row.doc_id].split("\n"))
