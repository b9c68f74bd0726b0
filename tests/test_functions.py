"""Laws of the column functions, checked on generated values."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillbill.functions.address import normalized_key, service_address
from rillbill.functions.classify import unit_type
from rillbill.functions.keys import account_number

numbers = st.integers(min_value=0, max_value=9_999_999)
sequences = st.integers(min_value=0, max_value=9_999)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(numbers, sequences), min_size=1, max_size=50))
def test_account_number_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "cust_no long, cust_sequence int")
    for r in df.select("cust_no", "cust_sequence", account_number(F.col("cust_no"), F.col("cust_sequence")).alias("n")).collect():
        if r.cust_no > 999_999 or r.cust_sequence > 999:
            assert r.n is None
        else:
            assert len(r.n) == 10
            assert (int(r.n[:6]), int(r.n[7:])) == (r.cust_no, r.cust_sequence)


def test_account_number_examples(spark):
    row = spark.sql("SELECT 56L AS a, 17 AS b, CAST(NULL AS INT) AS c").select(
        account_number(F.col("a"), F.col("b")).alias("x"), account_number(F.col("a"), F.col("c")).alias("y")).first()
    assert row.x == "000056-017" and row.y is None


words = st.lists(st.sampled_from(["Oak", "Cedar", "Peñol", "Quarry", "Bend", "Hill"]), min_size=1, max_size=3)
suffixes = st.sampled_from([("St", "Street"), ("Blvd", "Boulevard"), ("Rd", "ROAD"), ("Ave", "avenue.")])


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=1, max_value=99999), st.sampled_from(["", "N", "North", "w", "WEST"]), words, suffixes,
       st.integers(min_value=1, max_value=3))
def test_normalized_key_ignores_spelling(spark, number, directional, name, suffix, spaces):
    plain = f"{' '.join(name)} {suffix[0]}"
    variant = (" " * spaces).join(w.upper() if i % 2 else w.lower() for i, w in enumerate(name)) + f" , {suffix[1]}"
    variant = unicodedata.normalize("NFD", variant)
    df = spark.createDataFrame([(str(number), directional, plain), (f" {number} ", directional.lower(), variant)],
                               "n string, d string, s string")
    keys = [r.k for r in df.select(normalized_key(F.col("n"), F.col("d"), F.col("s")).alias("k")).collect()]
    assert keys[0] == keys[1] and keys[0] is not None


def test_normalized_key_nulls_and_blanks(spark):
    df = spark.createDataFrame([("10", None, "Elm St"), (None, "", "Elm St"), ("", "", ""), ("10", "", None)],
                               "n string, d string, s string")
    got = [r.k for r in df.select(normalized_key(F.col("n"), F.col("d"), F.col("s")).alias("k")).collect()]
    assert got == ["10 ELM ST", None, None, None]


def test_service_address_and_unit_type(spark):
    df = spark.createDataFrame([(" 10 ", "", " Alder St ", " SINGLE FAMILY"), ("20", "N", "Birch", " COMMERCIAL"),
                                ("30", None, "Dune Rd", "Industrial Park")], "n string, d string, s string, c string")
    rows = df.select(service_address(F.col("n"), F.col("d"), F.col("s")).alias("a"), unit_type(F.col("c")).alias("u")).collect()
    assert [(r.a, r.u) for r in rows] == [("10  Alder St", "RESIDENTIAL"), ("20 N Birch", None), (None, "NON-RESIDENTIAL")]


def expected_unit_type(category):
    if category is None:
        return None
    text = category.upper()
    if text.startswith(("COM", "IND", "INS")):
        return "NON-RESIDENTIAL"
    return "RESIDENTIAL" if "FAM" in text else None


categories = st.one_of(st.none(), st.builds(
    lambda pad, word, tail: pad + word + tail,
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["Commercial", "ind park", "INSTITUTIONAL", "single family", "Multi-Family", "vacant", "condo",
                     "family com", "Ñame"]),
    st.sampled_from(["", " FAM", "ily", "  "])))


@settings(max_examples=10, deadline=None)
@given(st.lists(categories, min_size=1, max_size=40))
def test_unit_type_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.u for r in df.select(unit_type(F.col("c")).alias("u")).collect()]
    assert got == [expected_unit_type(v) for v in values]
