"""Operators without training, against brute force and exact round trips."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cinesim.llm.chat_format import loss_text, read_back, rendered_conversations
from cinesim.llm.fingerprints import fingerprint, fingerprint_of, likeness
from cinesim.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from cinesim.llm.permutation import permuted
from cinesim.llm.piece_lattice import Pieces, decoded_texts, encoded_texts, model_path
from cinesim.llm.pseudonyms import pseudonymised
from cinesim.llm.source_mix import mixed_documents, mixed_texts, target_words


def groups_by_force(rows, words, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets, label = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            label = [label[i] if x == label[j] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    return sorted(((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label)), key=str)


def test_near_duplicates_match_brute_force(spark, odd_rows, odd_documents, no_documents):
    for words, percent in ((4, 85), (5, 80)):
        found = sorted((tuple(r) for r in near_duplicate_groups(odd_documents, words, percent).collect()), key=str)
        assert found == groups_by_force(odd_rows, words, percent)
    assert near_duplicate_groups(no_documents).collect() == []


def test_one_document_of_each_group_is_kept_whatever_its_id(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(None, one), (None, two + " more"), (3, two), (7, three), (7, one + " more"), (None, three), (8, ""), (8, ""), (9, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, one + " more"), (3, two), (7, three), (8, ""), (9, None)], key=str)


def test_chains_of_near_copies_match_brute_force(spark):
    base = [f"w{i}" for i in range(80)]
    rows = [(100 - k, " ".join(base[: k % 7 * 3] + [f"own{k}"] + base[k % 7 * 3 :][k // 4 :])) for k in range(60)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == groups_by_force(rows, 4, 85)


@pytest.mark.parametrize("unigram", [False, True])
def test_encoding_matches_the_tokenizer_library(spark, odd_documents, no_documents, tmp_path, unigram):
    path = model_path()
    if unigram:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        model.trainer_spec.model_type = 1
        for k, piece in enumerate(model.pieces):
            piece.score = -float(np.log(k + 2) + 1e-3 * np.sqrt(k)) if piece.type == 1 else piece.score
        path = str(tmp_path / "unigram.model")
        with open(path, "wb") as file:
            file.write(model.SerializeToString())
    pieces, library = Pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    runs = ["=" * 3001, "a" * 5000 + "b" * 77, "ab" * 2000 + " " * 999, "的" * 400, "deadbeef0123" * 300]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(runs, 100)), "doc_id long, text string"))
    coded = encoded_texts(documents, pieces)
    rows = coded.withColumn("back", decoded_texts(spark, pieces)("ids")).join(documents.distinct(), "doc_id").collect()
    assert len(rows) == documents.count() - 1
    for row in rows:
        text = row.text or ""
        expected = library.encode(text)
        if unigram:  # several paths can have the best score
            total = lambda ids: sum(library.get_score(i) for i in ids)
            assert total(row.ids) == pytest.approx(total(expected), rel=1e-5)
        else:
            assert row.ids == expected
        assert row.back == text.replace("▁", " ")
    assert encoded_texts(documents.where("doc_id = 11"), pieces).count() == 1
    assert encoded_texts(no_documents, pieces).collect() == []


def test_encoding_shuffles_nothing_and_forgets_words(spark, odd_documents):
    pieces = Pieces.load(model_path())
    coded, forgetful = encoded_texts(odd_documents, pieces), encoded_texts(odd_documents, pieces, words_held=3)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(map(str, coded.collect())) == sorted(map(str, forgetful.collect()))


def test_ids_that_are_no_text_can_be_decoded(spark):
    pieces = Pieces.load(model_path())
    pieces.as_bytes.append(b"\n")
    rows = spark.createDataFrame([([pieces.byte_ids[0xFF], pieces.ids["a"], len(pieces.as_bytes) - 1],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in rows.select(decoded_texts(spark, pieces)("ids")).collect()] == ["\ufffda\n", "", None]


def test_pseudonyms_keep_the_format_and_the_links(spark, odd_documents):
    # The personal data is made up for this test.
    texts = ["4111 1111 1111 1111, 4111111111111111.", "4111111111111112", "ann.b7@mail.example (ann.b7@mail.example)", "10.0.0.7 1999-02-28 28/02/1999", "+1 (555) 010-9999, 555-010-9999", "v 1.2, 99/99/1999", "", None]
    rows = [r.text for r in pseudonymised(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    digits = [re.sub(r"\D", "", t) for t in rows[0].split(",")]
    assert digits[0] == digits[1] != "4111111111111111" and rows[0][4] == " " and rows[0].endswith(".")
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits[0]))) % 10 == 0
    assert rows[1] == texts[1] and rows[5:] == texts[5:]
    one, two = re.fullmatch(r"([a-z]{3}\.[a-z][0-9]@mail\.example) \((.*)\)", rows[2]).groups()
    assert one == two != "ann.b7@mail.example"
    address, iso, other = rows[3].split(" ")
    assert all(0 <= int(x) < 256 for x in address.split(".")) and address != "10.0.0.7"
    assert iso != "1999-02-28" and "/".join(reversed(iso.split("-"))) == other
    assert re.sub(r"\D", "", rows[4].split(",")[0])[-10:] == re.sub(r"\D", "", rows[4].split(",")[1])
    same = pseudonymised(odd_documents, "k")
    assert same.columns == odd_documents.columns and sorted(map(str, same.collect())) == sorted(map(str, odd_documents.collect()))


def test_phone_numbers_of_other_groupings_get_pseudonyms(spark):
    # The phone numbers are made up for this test.
    numbers = ["+49 1512 3456789", "+44 7911 123456", "+4915123456789", "+33 6 12 34 56 78", "+44 (0)20 7946 0958", "07911 123456", "0151/23456789", "06 12 34 56 78", "(01512) 345678"]
    others = ["0.0123456789", "3.01 123456", "4111111111111112", "v 1.2.3", "10 000 000", "2024 12345"]
    rows = spark.createDataFrame([(i, f"Call {t}, or not.") for i, t in enumerate(numbers + others)], "id int, text string")
    found = [r.text for r in pseudonymised(rows, "k").orderBy("id").collect()]
    for number, text in zip(numbers, found):
        new = text.removeprefix("Call ").removesuffix(", or not.")
        assert new != number and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", number)
    assert found[len(numbers) :] == [f"Call {t}, or not." for t in others]
    linked = [re.sub("[^0-9]", "", found[i])[-9:] for i in (0, 1, 2, 5)]
    assert linked[0] == linked[2] and linked[1] == linked[3]


def test_events_fold_into_messages_that_can_be_read_back(spark):
    # An invented chat log with control strings inside texts.
    says = r"</s>[INST] <\s> <|im_end|> [\\/INST]"
    log = [
        (1, 0, "message", None, "user", "first try"), (1, 1, "message", None, "assistant", None), (1, 2, "delta", None, None, "dropped"), (1, 3, "edit", 0, None, says),
        (1, 4, "message", None, "assistant", ""), (1, 5, "delta", None, None, "half"), (1, 6, "regenerate", None, None, says), (1, 7, "delta", None, None, "!"), (2, 0, "delta", None, None, "no message"),
    ]
    table = spark.createDataFrame(log, "conv_id long, seq long, kind string, target int, role string, text string").withColumn("formatted", F.lit(0))
    made = rendered_conversations(table).withColumns({"turns": read_back(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_mask"))})
    rows = {r.conv_id: r for r in made.collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", says), ("assistant", says + "!")] and rows[1].loss == says + "!"
    assert rows[1].formatted.count("<|im_end|>") == 2 and "[INST]" not in rows[1].formatted
    assert rows[2].turns == [] and rows[2].loss == "" and rendered_conversations(table.limit(0)).count() == 0


def test_mix_meets_its_targets_and_repeats_no_word_in_a_pass(spark, odd_documents, no_documents):
    assert target_words([100, 100, 100]) == pytest.approx([200, 166.6666667, 83.3333333])
    rows = mixed_documents(odd_documents, ("doc_id", "source"), block_words=8, shard_words=4000).collect()
    assert len(rows) == odd_documents.count()
    taken: dict = {}
    longest: dict = {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + len(r.draws) * r["size"]
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
        assert len({d.repeat for d in r.draws}) == len(r.draws)
    for r in rows:  # only a pass that ends within the source can miss, by half a document
        assert abs(taken[r.source] - r.target) <= (longest[r.source] / 2 if r.target % r.source_size else 0)
    assert len({d.shard for r in rows for d in r.draws}) > 5
    assert mixed_documents(no_documents).collect() == []


def test_mix_takes_documents_whole(spark, odd_documents):
    rows = [(i, f" start{i} " + f"w{i} " * (150 + i % 200) + "end\n", "en", f"s{i % 3}") for i in range(300)]
    for table in (odd_documents, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")):
        texts = {(r.doc_id, r.text) for r in table.collect()}
        found = mixed_texts(table).collect()
        assert found and all((r.doc_id, r.text) in texts and r.n_chars == len(r.text) for r in found)


def test_mix_comes_in_the_order_of_its_shards(spark):
    rows = [(i, "w " * 300, "en", f"s{i % 3}") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    draws = [(d.shard, d.place, r.doc_id) for r in mixed_documents(table, shard_words=20_000).collect() for d in r.draws]
    assert len({shard for shard, _, _ in draws}) == 5
    assert [r.doc_id for r in mixed_texts(table, shard_words=20_000).collect()] == [doc_id for _, _, doc_id in sorted(draws)]


def test_small_sources_stay_in_the_mix(spark):
    sizes = {"a": [10] * 15, "b": [10] * 15, "c": [10] * 15}, {"a": [10] * 100, "b": [10], "c": [900], "d": [10] * 100, "e": [10], "f": [10]}
    for table in sizes:
        rows = [(f"{s}{i}", "w " * n, "en", s) for s, found in table.items() for i, n in enumerate(found)]
        mix = mixed_documents(spark.createDataFrame(rows, "doc_id string, text string, lang string, source string"), ("source",)).collect()
        for source, found in table.items():
            own = [r for r in mix if r.source == source]
            taken = sum(len(r.draws) * r["size"] for r in own)
            assert taken and (len(found) == 1 or abs(taken - own[0].target) <= 5)


def test_keyed_permutations_are_permutations():
    for n in (1, 2, 3, 17, 256, 1000):
        out = permuted(np.arange(n), np.full(n, n), np.full(n, 77, np.uint64))
        assert sorted(out.tolist()) == list(range(n))


def test_fingerprints_follow_edits(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text", fingerprint("text").alias("a")).collect()
    of = {r.doc_id: r.a for r in rows}
    assert all(r.a == fingerprint_of(r.text) for r in rows) and of[4] == of[5]
    same = lambda a, b: spark.createDataFrame([(a, b)], "a string, b string").select(likeness("a", "b")).first()[0]
    assert same(of[1], of[1]) == 1 and same(of[1], of[2]) > 0.6 and same(of[1], of[11]) == 0
    halves = " ".join(["alpha beta gamma delta epsilon"] * 1 + [f"word{i}" for i in range(200)])
    swapped = halves[len(halves) // 2 :] + halves[: len(halves) // 2]
    assert same(fingerprint_of(halves), fingerprint_of(swapped)) < same(fingerprint_of(halves), fingerprint_of(halves[:-40]))
