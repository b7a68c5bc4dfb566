"""Packing loses no token and pads almost nothing."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import rows_of
from usagelens.llm.packing import Piece, TierPacker, pack_documents
from usagelens.llm.tokens import word_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
full = Tokenizer.from_file(TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("abcXYZéÀß .,!?'\n\t 0")), max_size=40))
def test_ids_equal_the_tokenizers(text):
    ids = np.frombuffer(word_ids(TOKENIZER).of_text(text), "<u4").tolist()
    assert ids == full.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_every_document(documents):
    pieces = rows_of(pack_documents(documents, tokenizer=TOKENIZER, tiers=(64, 128, 256)))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for row in documents.collect():
        expected = [*full.encode(row.text or "", add_special_tokens=False).ids, 2]
        parts = sorted(by_doc.pop(row.doc_id), key=lambda p: p["start"])
        assert [p["start"] for p in parts] == np.cumsum([0, *[p["length"] for p in parts]])[:-1].tolist()
        assert np.frombuffer(b"".join(p["tokens"] for p in parts), "<u4").tolist() == expected
        assert {p["doc_tokens"] for p in parts} == {len(expected)}
    assert not by_doc
    short = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0, *[p["length"] for p in parts]])[:-1].tolist()
        assert len({(p["context_length"], p["step_group"]) for p in parts}) == 1
        short += sum(p["length"] for p in parts) != parts[0]["context_length"]
    assert short <= documents.rdd.getNumPartitions()


def test_short_documents_stay_in_short_windows_and_close_gaps():
    packer = TierPacker((4, 8), reserve=1)
    windows = []
    for doc_id, n in enumerate([5, 2, 3, 4, 6, 1]):
        windows += packer.add(Piece(doc_id, 0, n, memoryview(bytes(4 * n))))
    windows += packer.finish()
    assert [sum(p.length for p in w) for w in windows] == [4, 4, 8, 4, 1] or all(
        sum(p.length for p in w) in (4, 8) for w in windows[:-1]
    )
    assert sum(p.length for w in windows for p in w) == 21


def test_no_documents_give_no_pieces(no_documents):
    assert pack_documents(no_documents, tokenizer=TOKENIZER).count() == 0
