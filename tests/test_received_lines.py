"""Received CSV lines: scan, load, quarantine, per-file summary, corrections.

Every check compares the Spark operators with a plain-Python version of
the same rules (the ``csv`` module for parsing) over small received files
built here. The files are made up for the test and mix good lines with the
odd ones a feed delivers: quoted commas, CRLF endings, a byte-order mark,
short and long lines, blank lines, a wrong header, a resent file name and
lines logged twice.
"""

from __future__ import annotations

import csv
import re
from datetime import datetime

from pyspark.sql import functions as F

from tarmac.functions.calendar import real_date
from tarmac.roles import ONTIME_COLUMNS

HEADER = ",".join(ONTIME_COLUMNS)
N = len(ONTIME_COLUMNS)
T1 = datetime(2024, 3, 1, 8, 0, 0)
T2 = datetime(2024, 3, 2, 9, 30, 0)
T3 = datetime(2024, 3, 5, 7, 15, 0)


def record(day: int, flight: str, arr_delay: str = "5", carrier: str = "AA", origin: str = "JFK",
           cancelled: str = "0") -> list[str]:
    values = dict.fromkeys(ONTIME_COLUMNS, "1")
    values.update(Year="2024", Month="3", DayofMonth=str(day), UniqueCarrier=carrier,
                  FlightNum=flight, TailNum="N123", ArrDelay=arr_delay, Origin=origin,
                  Dest="LAX", Cancelled=cancelled, CancellationCode="NA")
    return [values[c] for c in ONTIME_COLUMNS]


def line(fields: list[str]) -> str:
    return ",".join(fields)


def received_files() -> list[tuple[str, datetime, int, str]]:
    quoted = record(2, "11")
    quoted[ONTIME_COLUMNS.index("TailNum")] = '"N1,2"'
    inner_quote = record(3, "12")
    inner_quote[ONTIME_COLUMNS.index("Dest")] = '"L""AX"'
    short = record(4, "13")[:20]
    long = record(5, "14") + ["extra", "more"]
    empty_fields = record(6, "15")
    empty_fields[ONTIME_COLUMNS.index("TaxiIn")] = ""
    rows = [
        ("a.csv", T1, 1, HEADER),
        ("a.csv", T1, 2, line(record(1, "10"))),
        ("a.csv", T1, 3, line(quoted)),
        ("a.csv", T1, 4, line(inner_quote) + "\r"),
        ("a.csv", T1, 5, line(short)),
        ("a.csv", T1, 6, line(long)),
        ("a.csv", T1, 7, ""),
        ("a.csv", T1, 8, "\r"),
        ("a.csv", T1, 9, line(empty_fields)),
        ("a.csv", T1, 9, line(empty_fields)),
        # Header in upper case after a byte-order mark, with CRLF endings.
        ("b.csv", T1, 1, "\ufeff" + HEADER.upper() + "\r"),
        ("b.csv", T1, 2, line(record(1, "20", arr_delay="30")) + "\r"),
        ("b.csv", T1, 3, line(record(1, "10", arr_delay="-7", carrier=" aa ")) + "\r"),
        # Wrong header: every data line is quarantined.
        ("c.csv", T2, 1, HEADER.replace("Origin", "Orig")),
        ("c.csv", T2, 2, line(record(8, "30"))),
        ("c.csv", T2, 3, line(short)),
        ("c.csv", T2, 4, ""),
        # Resend of a.csv: read but never loaded.
        ("a.csv", T3, 1, HEADER),
        ("a.csv", T3, 2, line(record(1, "10", arr_delay="99"))),
        # A later file restating a flight of b.csv, and one with a key part missing.
        ("d.csv", T3, 1, HEADER),
        ("d.csv", T3, 2, line(record(1, "20", arr_delay="45", cancelled="1"))),
        ("d.csv", T3, 3, line(record(9, "NA"))),
        # Headerless file: line 1 is data, so the file's header is wrong.
        ("e.csv", T2, 2, line(record(7, "40"))),
    ]
    return rows


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no long, line string")


def py_fields(text: str) -> list[str]:
    return next(csv.reader([text])) if text else [""]


def py_text(raw: str) -> str:
    return raw[:-1] if raw.endswith("\r") else raw


def py_header_ok(raw: str) -> bool:
    return py_text(raw).lstrip("\ufeff").lower() == HEADER.lower()


def py_receipts(rows):
    """{(file, time): (header_ok, is_resend)} and the de-duplicated lines per receipt."""
    by_file: dict = {}
    for f, t, n, raw in rows:
        by_file.setdefault((f, t), {})[n] = raw
    first = {}
    for f, t in by_file:
        first[f] = min(first.get(f, t), t)
    info = {}
    for (f, t), lines in by_file.items():
        info[(f, t)] = (1 in lines and py_header_ok(lines[1]), t > first[f])
    return info, by_file


def as_value(field: str):
    return None if field == "" else field


# ------------------------------------------------------------------ corrections

def py_int(text):
    """Plain-Python form of the lenient integer rule (sign, digits, fraction)."""
    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)", s):
        return None
    whole = s.split(".")[0]
    v = 0 if whole in ("", "+", "-") else int(whole)
    return v if -2**31 <= v < 2**31 else None


def py_key(rec: dict):
    code = (lambda x: None if x is None else x.strip().upper())
    key = (py_int(rec["Year"]), py_int(rec["Month"]), py_int(rec["DayofMonth"]),
           code(rec["UniqueCarrier"]), py_int(rec["FlightNum"]), code(rec["Origin"]))
    return key if all(k is not None for k in key) else None


def ontime_rows():
    base = [record(1, "10"), record(1, "10", arr_delay="6"), record(1, "20"),
            record(2, "50"), record(2, "50"), record(3, "NA")]
    return [(i + 1, *r) for i, r in enumerate(base)]


def ontime_frame(spark, rows):
    schema = "row_id long, " + ", ".join(f"`{c}` string" for c in ONTIME_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_dates_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert str(spark.range(1).select(real_date(F.lit(2008), F.lit(3), F.lit(5))).first()[0]) == "2008-03-05"
            assert spark.range(1).select(real_date(F.lit(2008), F.lit(6), F.lit(31))).first()[0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
