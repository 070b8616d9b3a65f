"""Hand-worked cases for the column functions and the stemmer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesim.functions import nested, text
from cinesim.functions.porter import stem, stem_text
from cinesim.functions.precision import to_half

PORTER_CASES = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "motoring": "motor", "hopping": "hop",
    "happy": "happi", "generalizations": "gener", "ties": "tie", "died": "die", "dying": "die",
    "skies": "sky", "news": "news", "enjoy": "enjoy", "is": "is", "lying": "lie", "tying": "tie",
    "innings": "inning", "outings": "outing", "cannings": "canning", "proceed": "proceed",
    "exceed": "exceed", "succeed": "succeed", "sky": "sky", "this": "thi", "was": "wa",
    "robots": "robot", "running": "run", "running,": "running,", "sciencefiction": "sciencefict",
    "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
    "digitizer": "digit", "conformabli": "conform", "radicalli": "radic", "differentli": "differ",
    "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
    "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
    "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl",
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
    "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
    "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "agreed": "agre", "feed": "feed", "plastered": "plaster", "bled": "bled", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file",
    "geology": "geolog", "fully": "fulli", "a": "a", "at": "at",
}


@pytest.mark.parametrize("word,expected", sorted(PORTER_CASES.items()))
def test_stem(word, expected):
    assert stem(word) == expected


def test_stem_text_keeps_order_and_punctuation():
    assert stem_text("sciencefiction robots running, robots running annholt") == (
        "sciencefict robot running, robot run annholt"
    )
    assert stem_text("  a b\tc ") == "a b c"
    assert stem_text("") == ""


def test_split_words_python_whitespace(spark):
    # Space, a, no-break space, b, tab, c, space; then U+001C and U+2028 separators; then empty.
    df = spark.createDataFrame([(" a b\tc ",), ("x\u001cy z　w",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(text.split_words(F.col("s"))).collect()]
    assert got == [["a", "b", "c"], ["x", "y", "z", "w"], [], None]
    for s in [" a b\tc ", "x\u001cy z　w", ""]:
        assert s.split() in got


def test_extract_terms(spark):
    df = spark.createDataFrame([("zoë's sci-fi a_b x 3d café",), ("",)], "s string")
    got = [r[0] for r in df.select(text.extract_terms(F.col("s"))).collect()]
    assert got == [["zoë", "sci", "fi", "a_b", "3d", "café"], []]


def test_nested_names(spark):
    df = spark.createDataFrame(
        [('[{"name": "Ann Holt"}, {"name": "Bo Kim-Park"}, {"name": "C. J. Fox"}, {"name": "Di Wu"}]',
          '[{"name": "Ed Lang", "job": "Director"}, {"name": "Flo Orr", "job": "Assistant Director"},'
          ' {"name": "Gil Park", "job": "Director"}, {"name": "Hu", "job": "director"}]')],
        "cast string, crew string",
    )
    row = df.select(
        text.squash_spaces(nested.first_names(nested.decode_records(F.col("cast")))).alias("c"),
        nested.names_with_job(nested.decode_records(F.col("crew"))).alias("d"),
    ).first()
    assert row["c"] == ["AnnHolt", "BoKim-Park", "C.J.Fox"]
    assert row["d"] == ["Ed Lang", "Gil Park"]


def test_first_names_short_lists(spark):
    cells = ["[]", '[{"name": "a"}, {"name": "b"}]', '[{"name": "a"}, {"name": "b"}, {"name": "c"}]',
             '[{"name": "a"}, {"name": "b"}, {"name": "c"}, {"name": "d"}]']
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(nested.first_names(nested.decode_records(F.col("c")))).collect()]
    assert got == [[], ["a", "b"], ["a", "b", "c"], ["a", "b", "c"]]


def test_malformed_cell_raises(spark):
    df = spark.createDataFrame([("oops",)], "c string")
    with pytest.raises(Exception):
        df.select(nested.record_names(nested.decode_records(F.col("c")))).collect()
    missing = spark.createDataFrame([('[{"id": 1}]',)], "c string")
    with pytest.raises(Exception):
        missing.select(nested.record_names(nested.decode_records(F.col("c")))).collect()


def test_invalid_cell_detection(spark):
    cells = [
        ("[]", False), ('[{"name": "a", "id": 3}]', False), ("oops", True), ('{"name": "a"}', True),
        ("[1]", True), ('[{"name": 5}]', True), ('[{"x": 1}]', True), ("[{'name': 'a'}]", True),
        ('[{"name": "a"},]', True), (None, False), ('[{"name": "a\\"b"}]', False),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cells], "c string")
    got = [r[0] for r in df.select(nested.invalid_cell(F.col("c"))).collect()]
    assert got == [bad for _, bad in cells]
    crew = spark.createDataFrame([('[{"name": "a"}]',), ('[{"name": "a", "job": "Director"}]',)], "c string")
    assert [r[0] for r in crew.select(nested.invalid_cell(F.col("c"), need_job=True)).collect()] == [True, False]


def test_to_half_matches_ieee(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([
        rng.random(20000), rng.random(2000) * 1e-4, [0.0, 0.1, 1 / 3, 0.5001, 0.5002, 0.5003, 0.9998, 1e-8, 1.0],
        # Every binary16 midpoint in [0, 1]: exact ties that must round to even.
        (np.arange(0, 15360, dtype=np.uint16).view(np.float16).astype(np.float64)
         + np.arange(1, 15361, dtype=np.uint16).view(np.float16).astype(np.float64)) / 2,
    ])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = np.array([r[0] for r in df.select(to_half(F.col("x"))).collect()], dtype=np.float64)
    want = values.astype(np.float16).astype(np.float64)
    assert np.array_equal(got, want)
    cases = {0.1: 0.0999755859375, 1 / 3: 0.333251953125, 0.5001: 0.5, 0.5002: 0.5, 0.5003: 0.50048828125,
             0.9998: 1.0, 1e-8: 0.0, 0.0: 0.0}
    small = spark.createDataFrame([(k,) for k in cases], "x double")
    assert {r[0]: r[1] for r in small.select("x", to_half(F.col("x"))).collect()} == cases


def test_decoded_invalid_agrees_with_exact_check(spark):
    cells = [
        "[]", '[{"name": "a", "id": 3}]', "oops", '{"name": "a"}', "[1]", '[{"name": 5}]', '[{"x": 1}]',
        "[{'name': 'a'}]", '[{"name": "a"},]', None, '[{"name": "a\\\\"b"}]', ' [{"name" : true}]',
        '[{"name": "x", "other": {"name": 1}}]', '[{"name": null}]',
    ]
    df = spark.createDataFrame([(c,) for c in cells], "c string").withColumn(
        "r", nested.decode_records(F.col("c"), strict=False)
    )
    for need_job in (False, True):
        rows = df.select(
            nested.invalid_cell(F.col("c"), need_job).alias("exact"),
            nested.decoded_invalid(F.col("c"), F.col("r"), need_job).alias("fast"),
        ).collect()
        assert [r["exact"] for r in rows] == [r["fast"] for r in rows]


def test_text_around_the_array_of_a_cell(spark):
    # Made-up cells: text after the array and elements that are no records are invalid, white space around it is not.
    cells = {
        '[{"name":"A"}] junk': True, '[{"name":"A"}]]': True, '[{"name":"A"}],"mark":1}': True, '[{"name":"A"}],"x":1': True, '[],"records":[{"name":"Z"}]': True, "[]],[[]": True, '[{"name":"A"}],[]': True,
        '["{\\"name\\":\\"A\\"}"]': True, '{"name":"A"}': True, "": True, "[null]": True, "[1]": True,
        '\n[{"name":"A"}]': False, '\t [{"name":"A"}] \n': False, " []": False, '[{"name":"A","x":[{"y":1}]}]': False,
    }
    df = spark.createDataFrame([(c,) for c in cells], "c string").withColumn("r", nested.decode_records(F.col("c"), strict=False))
    got = df.select("c", nested.invalid_cell(F.col("c")), nested.decoded_invalid(F.col("c"), F.col("r"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {c: (bad, bad) for c, bad in cells.items()}
    for cell in ('[{"name":"A"}] junk', '[{"name":"A"}]]'):
        with pytest.raises(Exception):
            spark.createDataFrame([(cell,)], "c string").select(nested.decode_records(F.col("c"))).collect()
