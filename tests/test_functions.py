"""Column functions on odd values, made up for the tests."""

from pyspark.sql import functions as F

from starmart.functions import integer_id, is_missing


def test_integer_id(spark):
    cases = [
        ("123", 123), ("0123", 123), ("-5", -5), ("-0", 0), (" 12", None), ("12 ", None),
        ("+5", None), ("1.0", None), ("", None), ("abc", None), ("99999999999999999999", None),
        ("9223372036854775807", 9223372036854775807), (None, None), ("١٢", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(integer_id("s")).collect()]
    assert got == [e for _, e in cases]


def test_is_missing_trims_spaces_only(spark):
    cases = [(None, True), ("", True), ("   ", True), ("\t", False), (" x ", False), ("India\t", False)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(is_missing("s")).collect()]
    assert got == [e for _, e in cases]
    assert df.where(is_missing("s")).count() + df.where(~is_missing("s")).count() == df.count()


def test_day_names(spark):
    from starmart.functions import day_of_week_name, weekday_number

    df = spark.sql("SELECT TIMESTAMP_NTZ'2021-01-04 00:00:00' AS d")
    row = df.select(day_of_week_name("d"), weekday_number(F.col("d") + F.expr("INTERVAL 6 DAYS"))).first()
    assert tuple(row) == ("Monday", 7)
