"""Column functions: cell types, text folds, time zone, run slots, formats."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tessera.functions import text, time
from tessera.sinks import xlsx

NUMBERS = ["42", "007", "+521", "-3.5", ".5", "5.", "1e5", "1,234.5", " 12 ", "NaN", "-Infinity",
           "nan", "\t7\n", "1E-3"]
STRINGS = ["", "1d", "0x1F", "$5", "12%", "2024-01-05", "1_Age", "1.234,5", ",5", "1e", "e5",
           "inf", "1 000", "٣"]


def test_cell_types(spark):
    df = spark.createDataFrame([(s,) for s in NUMBERS + STRINGS], "t string")
    got = {r.t: r.k for r in df.select("t", text.cell_type("t").alias("k")).collect()}
    assert {s for s, k in got.items() if k == "Number"} == set(NUMBERS)


def test_alias_and_key(spark):
    long_name = "x" * 120
    df = spark.createDataFrame([(3, long_name), (10, "a.b `c`")], "n long, v string")
    rows = df.select(text.column_key("n", text.alias_of("v")).alias("k")).collect()
    assert [r.k for r in rows] == ["3_" + "x" * 100, "10_a.b `c`"]


def test_folds(spark):
    df = spark.createDataFrame([("Ciudad  ", "  NT-1 ")], "a string, b string")
    row = df.select(text.fold_name("a").alias("a"), text.fold_code("b").alias("b")).first()
    assert (row.a, row.b) == ("ciudad", "nt-1")


def test_report_zone_follows_history(spark):
    stamps = [datetime(2022, 7, 1, 12, tzinfo=timezone.utc),
              datetime(2024, 7, 1, 12, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "w timestamp")
    got = [r.l for r in df.select(time.to_report_timezone("w").alias("l")).collect()]
    assert got == [datetime(2022, 7, 1, 7), datetime(2024, 7, 1, 6)]


def test_zone_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(datetime(2024, 7, 1, 12, tzinfo=timezone.utc),)], "w timestamp")
        assert df.select(time.to_report_timezone("w")).first()[0] == datetime(2024, 7, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _slot(spark, local):
    df = spark.createDataFrame([(local,)], "t timestamp_ntz")
    row = df.select(time.run_slot("t").alias("s")).select("s", time.edition("s").alias("e")).first()
    return row.s, row.e


def test_run_slots(spark):
    d = datetime(2024, 3, 10)
    cases = {
        d: (d + timedelta(hours=6), "morning"),
        d + timedelta(hours=6): (d + timedelta(hours=6), "morning"),
        d + timedelta(hours=6, microseconds=1): (d + timedelta(hours=11), "afternoon"),
        d + timedelta(hours=11): (d + timedelta(hours=11), "afternoon"),
        d + timedelta(hours=13, minutes=59): (d + timedelta(hours=14), "afternoon"),
        d + timedelta(hours=17): (d + timedelta(hours=17), "afternoon"),
        d + timedelta(hours=17, seconds=1): (d + timedelta(days=1, hours=6), "morning"),
        d + timedelta(hours=23, minutes=59): (d + timedelta(days=1, hours=6), "morning"),
    }
    for local, expected in cases.items():
        assert _slot(spark, local) == expected, local


def test_run_slot_of_an_instant_is_that_of_its_local_time(spark):
    start = datetime(1969, 12, 30, tzinfo=timezone.utc)
    stamps = [start + timedelta(days=day, hours=hour, microseconds=extra)
              for day in (0, 9_000, 19_905) for hour in range(30) for extra in (0, 1)] + [None]
    df = spark.createDataFrame([(stamp,) for stamp in stamps], "w timestamp")
    got = time.with_run_slot(df, "w", "slot").select("slot", time.run_slot(time.to_report_timezone("w")).alias("expected"))
    assert all(r.slot == r.expected for r in got.collect())


def test_slots_in_any_order(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 12),)], "t timestamp_ntz")
    slots = [timedelta(hours=h) for h in (17, 6, 14, 11)]
    assert df.select(time.run_slot("t", slots)).first()[0] == datetime(2024, 1, 1, 14)


def test_creation_date_format_truncates(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 5, 14, 3, 9, 999000),),
                                (datetime(1900, 1, 1),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(time.format_creation_date("t")).collect()]
    assert got == ["01/05/2024 14:03:09", "01/01/1900 00:00:00"]


def test_file_name(spark):
    df = spark.createDataFrame([("Norte", datetime(2027, 1, 8, 6))], "t string, s timestamp_ntz")
    assert df.select(time.report_file_name("t", "s")).first()[0] == "Reporte Norte 01-08-2027.xlsx"


def test_xml_text_round_trip():
    # made-up texts with XML specials, control characters and escape look-alikes
    samples = ["<a & b>", "line\nbreak\r\n", "tab\tx", "bell\x07", "nul\x00", "_x0041_",
               "_x005F_", "emoji 😀", "￾", ""]
    for s in samples:
        encoded = xlsx.encode_text(s)
        import xml.etree.ElementTree as ET
        parsed = ET.fromstring(f"<t>{encoded}</t>").text or ""
        assert xlsx.decode_text(parsed) == s


def test_numeric_storage():
    assert xlsx.numeric_value("1,234.5") == "1234.5"
    assert xlsx.numeric_value(" 12 ") == "12"
    assert xlsx.numeric_value("NaN") is None
    assert xlsx.numeric_value("-Infinity") is None


def test_column_letters():
    assert [xlsx.column_letters(i) for i in (1, 26, 27, 52, 703, 16384)] == \
        ["A", "Z", "AA", "AZ", "AAA", "XFD"]


def test_zone_column(spark):
    df = spark.createDataFrame([(datetime(2021, 1, 1, 6, tzinfo=timezone.utc),)], "w timestamp")
    assert df.select(F.to_date(time.to_report_timezone("w"))).first()[0].isoformat() == "2021-01-01"


def test_slots_before_and_between(spark):
    df = spark.sql("""SELECT timestamp_ntz'2024-03-01 06:00:00' AS morning, timestamp_ntz'2024-03-01 14:00:00' AS later,
                             CAST(NULL AS timestamp_ntz) AS none""")
    row = df.select(time.previous_slot("morning").alias("a"), time.previous_slot("later").alias("b"), time.previous_slot("none").alias("c"),
                    time.slots_between(time.previous_slot("morning"), "later").alias("d"),
                    time.slots_between("later", "later").alias("e")).first()
    evening, morning, noon = datetime(2024, 2, 29, 17), datetime(2024, 3, 1, 6), datetime(2024, 3, 1, 11)
    assert (row.a, row.b, row.c) == (evening, noon, None)
    assert row.d == [evening, morning, noon] and row.e == []
