"""A hand-worked day on one line: six requests, four cycles, every edge the cycle rules have.

C1 automatic flip (a scan at the request time and a later scan are ignored); C2 manual flip
(the reading at the next request's time belongs to it); 08:20 has no scan; 08:25 has no
readings; C3 is overlong and incomplete; C4 is the open cycle, with two readings in one second
and one reading past its tail. The feed values are made up for the test.
"""

import datetime as dt

from cyclewise.sources.feeds import CATALOG_SCHEMA, EQUIPMENT_SCHEMA, MARKS_SCHEMA, REQUESTS_SCHEMA, SCANS_SCHEMA, Feeds

DAY = dt.date(2024, 1, 1)
LINE = "L1"


def at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s)


REQUESTS = ["08:00:00", "08:10:00", "08:20:00", "08:25:00", "08:30:00", "09:10:00"]
SCANS = [
    ("08:00:00", "P9", "OP9", "W9"),
    ("08:00:20", "P1", "OP1", "W1"),
    ("08:00:40", "P9", "OP9", "W9"),
    ("08:10:30", "P1", "OP1", "W1"),
    ("08:25:10", "P2", "OP2", "W2"),
    ("08:30:15", "P2", "OP2", "W2"),
    ("09:10:10", "PX", "OP2", "W3"),
]
READINGS = [
    ("08:00:30", 1), ("08:02:30", 3), ("08:02:45", 7), ("08:03:00", 15), ("08:05:00", 31),
    ("08:05:30", 63), ("08:06:00", 63),
    ("08:11:00", 1), ("08:13:00", 3), ("08:14:00", 11), ("08:17:00", 27), ("08:20:00", 59),
    ("08:21:00", 1),
    ("08:31:00", 1), ("08:33:00", 3), ("09:05:00", 3),
    ("09:11:00", 1), ("09:11:00", 3), ("09:20:00", 3), ("09:20:01", 63),
]
CATALOG = [("P1", "Part one"), ("P2", "Part two")]


def feeds(spark, line: str = LINE, seq_base: int = 0) -> Feeds:
    ingest = dt.datetime(2024, 1, 2)
    req = spark.createDataFrame(
        [(seq_base + i, line, at(t), ingest) for i, t in enumerate(REQUESTS)], REQUESTS_SCHEMA
    )
    scans = spark.createDataFrame(
        [(seq_base + 100 + i, line, at(t), p, o, w, ingest) for i, (t, p, o, w) in enumerate(SCANS)],
        SCANS_SCHEMA,
    )
    eq = spark.createDataFrame(
        [(seq_base + 200 + i, line, DAY, t, float(v), ingest) for i, (t, v) in enumerate(READINGS)],
        EQUIPMENT_SCHEMA,
    )
    cat = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    marks = spark.createDataFrame([], MARKS_SCHEMA)
    return Feeds(requests=req, scans=scans, equipment=eq, catalog=cat, marks=marks)


# Expected process rows, per cycle start time.
PROCESS = {
    "C1": dict(start_time="08:00:30", equipment_records_count=7, total=5.00, production=4.50, wait=0.00,
               c2c=0.33, c2e=0.50, code_start=0.17, side_a=2.00, auto=0.50, manual=0.00, side_b=2.00,
               final=0.50, pre=0.50, post=0.50, incomplete=0, discarded=0),
    "C2": dict(start_time="08:11:00", equipment_records_count=5, total=9.00, production=6.00, wait=4.50,
               c2c=0.50, c2e=1.00, code_start=0.50, side_a=2.00, auto=0.00, manual=1.00, side_b=3.00,
               final=3.00, pre=1.00, post=0.00, incomplete=0, discarded=0),
    "C3": dict(start_time="08:31:00", equipment_records_count=3, total=34.00, production=34.00, wait=10.00,
               c2c=0.25, c2e=1.00, code_start=0.75, side_a=2.00, auto=0.00, manual=0.00, side_b=0.00,
               final=0.00, pre=1.00, post=0.00, incomplete=1, discarded=1),
    "C4": dict(start_time="09:11:00", equipment_records_count=2, total=9.00, production=9.00, wait=0.00,
               c2c=0.17, c2e=1.00, code_start=0.83, side_a=9.00, auto=0.00, manual=0.00, side_b=0.00,
               final=0.00, pre=1.00, post=0.00, incomplete=1, discarded=0),
}
