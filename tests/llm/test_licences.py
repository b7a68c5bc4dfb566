"""Phrases are found wherever they stand, notices only where their words line up."""

from __future__ import annotations

import re

from tests.llm.conftest import SCHEMA, rows_of
from usagelens.llm.licences import PHRASES, scan_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def places(text: str | None) -> dict[str, list[int]]:
    words = WORD.findall(low(text))
    return {
        label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for p, label in PHRASES.items()
    }


def test_phrases_equal_a_plain_search(spark, documents):
    extra = [
        (2001, "All rights reserved. CC BY-NC 4.0 and cc-by, ALL RIGHTS\nRESERVED", None, None, 0),
        (2002, "all all rights reserved cc cc by by the GNU general public license license", None, None, 0),
        (2003, "all rights reserved generalpublic license K ccİby", None, None, 0),
    ]
    docs = documents.unionByName(spark.createDataFrame(extra, SCHEMA))
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = rows_of(scan_licences(spark, docs))
    assert len(got) == len(texts)
    for row in got:
        found = places(texts[row["doc_id"]])
        assert row["n_words"] == len(WORD.findall(low(texts[row["doc_id"]])))
        assert row["starts"] == sorted(sum(found.values(), []))
        assert row["phrase_labels"] == sorted(label for label, at in found.items() if at)
        assert set(row["phrase_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1


def test_notices(spark):
    texts = {
        1: "some words first. Licensed under the Apache License, Version 2.0. and then more",
        2: "apache wrote version 2 of the license and was licensed under 0 terms",
        3: "Released under the MIT License.",
        4: "This work is licensed under the GNU General Public License, version 3.",
        5: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        6: "nothing here",
    }
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    labels = {r["doc_id"]: r["labels"] for r in rows_of(scan_licences(spark, docs))}
    assert labels == {1: ["apache-2.0"], 2: [], 3: ["mit"], 4: ["gpl", "gpl-3.0"], 5: ["mit"], 6: []}


def test_several_full_notices_in_one_document(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    mpl = "subject to the terms of the Mozilla Public License, v. 2.0"
    texts = {1: f"{mit}. {bsd}.", 2: f"{mpl}\n{bsd}\n{mit}", 3: "binary forms, permission and a copy"}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    for rarest in (8, 3):
        got = {r["doc_id"]: (r["labels"], r["score"]) for r in rows_of(scan_licences(spark, docs, rarest=rarest))}
        assert got == {1: (["bsd", "mit"], 1.0), 2: (["bsd", "mit", "mpl-2.0"], 1.0), 3: ([], 0.0)}


def test_empty_table(spark, no_documents):
    assert scan_licences(spark, no_documents).count() == 0
