"""Packing: every id of every text in one place, sequences without gaps and nearly full."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cinesim.llm.packing import pack_documents, packed, packing_plan, token_pieces, tokenizer_text
from tests.conftest import data_dir


def test_pieces_hold_the_ids_of_the_tokenizer_library(spark, odd_documents, no_documents):
    spaces = ["a  b   c \n d  e", " lead", "trail ", "tab\t x", "it's <|endoftext|> we'll<|endoftext|>x", "a  b \x1c c", "東京 都 "]
    texts = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(spaces, 200)), "doc_id long, text string"))
    library, found = Tokenizer.from_str(tokenizer_text()), defaultdict(list)
    for r in token_pieces(texts.distinct(), tokenizer_text(), length=100).collect():
        assert r.length == len(r.ids) // 4 <= 100
        found[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, text in texts.distinct().collect():
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(found[doc_id])
        assert [start for start, _, _ in pieces] == list(range(0, len(expected), 100)) and {n for _, n, _ in pieces} == {len(expected)}
        assert [i for _, _, ids in pieces for i in ids] == expected
    assert token_pieces(no_documents, tokenizer_text()).collect() == []


def test_plans_place_every_piece():
    rng = random.Random(4)
    for n in (1, 2, 50, 5000):
        histogram = Counter(min(256, 1 + int(rng.expovariate(1 / 90))) for _ in range(n))
        plan = packing_plan(histogram, 256)
        assert sum((Counter({s: k * times for s, k in pattern.items()}) for pattern, times in plan), Counter()) == histogram
        assert all(sum(s * k for s, k in pattern.items()) <= 256 for pattern, _ in plan)
        fewest = sum(s * k for s, k in histogram.items()) / 256
        assert sum(times for _, times in plan) <= 1.01 * fewest + 1
    assert packing_plan({}, 256) == []
    assert packing_plan({129: 10**12}, 256) == [({129: 1}, 10**12)]


def test_sequences_have_no_gaps_and_little_padding(spark):
    rows = pack_documents(spark, data_dir("sf0.01")).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(r.length for r in rows) >= 0.99 * 1024 * len(sequences)


def test_repeated_pieces_and_clashing_columns(spark):
    rows = [(7, 300, "x", 1.5)] * 10 + [(None, 1024, None, None), (8, 1, "y", 0.0)]
    made = packed(spark.createDataFrame(rows, "doc_id long, length long, size string, bucket double")).collect()
    assert sorted(map(str, [r[:4] for r in made])) == sorted(map(str, rows))
    assert len({(r.sequence_id, r.offset) for r in made}) == 12 and max(r.sequence_id for r in made) == 4
    assert packed(spark.createDataFrame([], "length long")).collect() == []
