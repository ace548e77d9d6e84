import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tillflow.functions.csv_codec import decode_csv, encode_csv
from tillflow.functions.json_codec import bad_payload_reason, decode_json, encode_json, is_json_object
from tillflow.functions.loyalty import earned_points, line_points
from tillflow.functions.text import piece_count, split_words
from tillflow.schemas import INVOICE, line_item_record_type

from tests.brute import decode_invoice, line_points as brute_points


def test_split_words_keeps_empty_pieces(spark):
    lines = [" a  B", "", "tab\there", "no break", "end ", "Café café"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r[0] for r in df.select(split_words(F.col("value"))).collect()]
    assert got == [s.split(" ") for s in lines]
    counts = [r[0] for r in df.select(piece_count(F.col("value"))).collect()]
    assert counts == [len(s.split(" ")) for s in lines]


@pytest.mark.parametrize(
    "value, expected",
    [(11114.0, 2222), (-9.9, -1), (4.0, 0), (-1.98 / 0.2, -1), (float("nan"), None), (1e12, None), (3.0e11, None), (None, None), (5.0, 1)],
)
def test_line_points_truncates_and_rejects_overflow(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    got = df.select(line_points(F.col("v"))).first()[0]
    assert got == expected == brute_points(value)


def test_two_lines_of_four_grant_nothing(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    assert df.agg(F.sum(line_points(F.col("v")))).first()[0] == 0


def test_earned_points_are_unrounded(spark):
    df = spark.createDataFrame([(11114.0,), (None,)], "v double")
    got = [r[0] for r in df.select(earned_points(F.col("v"))).collect()]
    assert math.isclose(got[0], 2222.8) and got[1] is None


# Made-up payloads covering every way an invoice record can be broken.
PAYLOADS = [
    b'{"InvoiceNumber":"1","CreatedTime":1772436756449,"CustomerType":"PRIME","TotalAmount":5.0}',
    b'{"InvoiceNumber":"2","CreatedTime":"1772436756449","TaxableAmount":1.0,"LoyaltyTier":"GOLD"}',
    b'{"InvoiceNumber":"3","customerType":"PRIME","InvoiceLineItems":[{"ItemCode":"a","ItemQty":2.5,"TotalValue":1.5}]}',
    b'{"InvoiceNumber":"4","CreatedTime":17724',
    b'{"InvoiceNumber"="5"}',
    b"PING {}",
    b"",
    None,
    b"[1, 2]",
    b"{'InvoiceNumber': '6'}",
]


def test_bad_payload_reasons(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "value binary")
    got = [r[0] for r in df.select(bad_payload_reason(F.col("value"))).collect()]
    assert got == [None, None, None, "malformed", "malformed", "malformed", "empty", "null", "malformed", "malformed"]


def test_decode_json_is_permissive_like_the_rules(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "value binary")
    decoded = df.select(decode_json(F.col("value").cast("string"), INVOICE).alias("i")).select("i.*")
    got = [r.asDict(recursive=True) for r in decoded.collect()]
    for row, payload in zip(got, PAYLOADS):
        assert row == decode_invoice(payload)


def test_is_json_object_accepts_any_field_types(spark):
    df = spark.createDataFrame([('{"a": [1, {"b": null}], "c": 1.5}',), ("{}",), ("nope",)], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True, True, False]


def test_encode_json_leaves_nulls_out_and_uses_java_doubles(spark):
    df = spark.createDataFrame([("c1", 12345678.0), (None, 6114.6), (None, None)], "card string, amount double")
    got = [r[0] for r in df.select(encode_json(F.col("card"), F.col("amount"))).collect()]
    assert got == ['{"card":"c1","amount":1.2345678E7}', '{"amount":6114.6}', "{}"]


# Made-up line items with awkward text and numbers.
ITEM_ROWS = [
    ("1", 1, "STR1", "POS1", "PRIME", "4000000001", "HOME-DELIVERY", "Pune, West", 'S "q"', "411001", "I1", "Steel, 2\" mug", 10.5, 2, 21.0),
    ("2", None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ("3", -5, "STR2", "POS2", "NONPRIME", "5000000002", "TAKEAWAY", None, None, None, "I2", "Kōri ☕ मग", -3.0, -1, float("nan")),
]


def _items(spark):
    return spark.createDataFrame(ITEM_ROWS, line_item_record_type())


def test_csv_round_trip(spark):
    items = _items(spark)
    schema = line_item_record_type()
    encoded = items.select(encode_csv(*[F.col(c) for c in items.columns]).alias("line"))
    back = encoded.select(decode_csv(F.col("line"), schema).alias("r")).select("r.*").collect()
    for got, want in zip(back, ITEM_ROWS):
        for g, w in zip(got, want):
            if isinstance(w, float) and math.isnan(w):
                assert math.isnan(g)
            elif isinstance(w, str) or w is None:
                assert (g or None) == (w.strip() if w else None) or g == w
            else:
                assert g == w


def test_csv_rejects_nested_schemas():
    with pytest.raises(ValueError):
        decode_csv("x", T.StructType([T.StructField("a", T.ArrayType(T.StringType()))]))
