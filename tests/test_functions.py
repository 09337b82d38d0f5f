"""Column expressions on made-up values: stripping, keys, masks, previews, parsing."""

from pyspark.sql import functions as F

from shoplake.functions.fold import fold, fold_text
from shoplake.functions.parse import parse_decimal, parse_integer, text_sign
from shoplake.functions.text import ci_ai, mask_card, preview, remove_whitespace, ustrip


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_unicode_strip(spark):
    assert _one(spark, ustrip, "\t  Zoë　\n") == "Zoë"
    assert _one(spark, ustrip, " a b ") == "a b"
    assert _one(spark, ustrip, None) is None
    assert _one(spark, remove_whitespace, " 4111 1111\t1111 ") == "411111111111"


def test_case_accent_blind_key(spark):
    df = spark.createDataFrame([("Zoë",), ("ZOE",), ("zoé",), ("Zoe ",)], "v string")
    groups = df.groupBy(ci_ai("v").alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sorted(r["n"] for r in groups) == [1, 3]


def test_mask_and_preview(spark):
    assert _one(spark, mask_card, "4111111111111234") == "****1234"
    assert _one(spark, mask_card, "123") == "****123"
    assert _one(spark, preview, "🙂" * 21) == "🙂" * 20 + "..."
    assert _one(spark, preview, "") == "N/A"
    assert _one(spark, preview, None) == "N/A"


def test_fold_matches_python(spark):
    for text in ("Crème Brûlée", "ÖSTBERG", "Ñandú", "Łódź"):
        assert _one(spark, fold, text) == fold_text(text)
    assert fold_text("Crème") == "creme"


def test_parsing_is_strict(spark):
    assert str(_one(spark, parse_decimal, "1e2")) == "100.0000000000"
    assert _one(spark, parse_decimal, "1_0") is None
    assert _one(spark, parse_decimal, "$9.99") is None
    assert _one(spark, parse_decimal, "nan") is None
    assert str(_one(spark, parse_integer, "+4")) == "4"
    assert _one(spark, parse_integer, "3.0") is None
    assert _one(spark, parse_integer, " 12") is None  # strip first


def test_local_timestamp_ignores_time_zones(spark):
    import datetime as dt

    from shoplake.functions.text import local_timestamp

    value = dt.datetime(2025, 12, 31, 23, 30, 0)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(local_timestamp(value).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == value


def test_folding_ignores_stored_form_of_accents(spark):
    from shoplake.functions.fold import fold, fold_text

    rows = spark.createDataFrame([("Café",), ("Café",), ("Καφέ",), ("ΚΑΦΕ",)], "t string")
    assert [r[0] for r in rows.select(fold(rows["t"])).collect()] == ["cafe", "cafe", "καφε", "καφε"]
    assert fold_text("CAFÉ") == "cafe"


def test_the_sign_of_numbers_too_small_for_a_double(spark):
    signs = {"-1e-400": -1, "-0": 0, "-0.00e9": 0, "1e-400": 1, "+.5": 1, "-.5": -1, "0e5": 0, None: None}
    rows = spark.createDataFrame([(text,) for text in signs], "text string")
    assert {r["text"]: r["sign"] for r in rows.withColumn("sign", text_sign(F.col("text"))).collect()} == signs
