import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.functions.status import current_state, has_mask, is_complete_status, state_count, state_history, status_int

# (input, current state, state history); a number n stands for the label start_phase_n.
CASES = [
    (0.0, "no_status", "no_states"),
    (1.0, "1", "1"),
    (2.0, "2", "2"),
    (3.0, "2", "1 2"),
    (4.0, "3", "3"),
    (7.0, "3", "1 2 3"),
    (15.0, "4", "1 2 3 4"),
    (31.0, "5", "1 2 3 4 5"),
    (63.0, "6", "1 2 3 4 5 6"),
    (59.0, "6", "1 2 4 5 6"),
    (None, "no_status", "no_states"),
    (64.0, "no_status", "no_states"),
    (-1.0, "6", "1 2 3 4 5 6"),
    (3.7, "2", "1 2"),
    (0.9, "no_status", "no_states"),
    (191.0, "6", "1 2 3 4 5 6"),
    (float("nan"), "invalid_value", "invalid_value"),
]


def _label(text):
    if text in ("no_status", "no_states", "invalid_value"):
        return text
    return " ".join(f"start_phase_{k}" for k in text.split())


def test_decoder_table(spark):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("raw", T.DoubleType())])
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], schema)
    got = df.select(
        "i", current_state("raw").alias("cur"), state_history("raw").alias("hist"),
        state_count("raw").alias("n"), status_int("raw").alias("v"),
    ).orderBy("i").collect()
    for row, (raw, cur, hist) in zip(got, CASES):
        assert row.cur == _label(cur), (raw, row.cur)
        assert row.hist == _label(hist), (raw, row.hist)
        expected_n = 0 if hist in ("no_states", "invalid_value") else len(hist.split())
        assert row.n == expected_n
        if raw is None or (isinstance(raw, float) and math.isnan(raw)):
            assert row.v is None
        else:
            assert row.v == int(raw)


def test_completion_and_masks(spark):
    df = spark.createDataFrame([(59,), (63,), (127,), (191,), (None,), (-1,), (64,)], "v long")
    rows = df.select(
        "v", is_complete_status("v").alias("c"), has_mask("v", 32).alias("ep"), has_mask("v", 1).alias("sa")
    ).collect()
    got = {r.v: (r.c, r.ep, r.sa) for r in rows}
    assert got[59] == (1, True, True)
    assert got[63] == (1, True, True)
    assert got[127] == (0, True, True)
    assert got[191] == (0, True, True)
    assert got[None] == (0, False, False)
    assert got[-1] == (0, True, True)
    assert got[64] == (0, False, False)


def test_time_of_day_parsing(spark):
    from cyclewise.functions.timefmt import with_event_time

    rows = [
        ("2025-09-01", "08:00:00", "2025-09-01 08:00:00", None),
        ("2025-09-01", " 7:5:3 ", "2025-09-01 07:05:03", None),
        ("2025-09-01", "23:59:59.500000", "2025-09-01 23:59:59", None),
        ("2025-09-01", "24:00:00", None, "bad_time"),
        ("2025-09-01", "12.30.00", None, "bad_time"),
        ("2025-09-01", "", None, "bad_time"),
        ("2025-09-01", "--:--:--", None, "bad_time"),
        (None, "08:00:00", None, "null_date"),
        ("2025-09-01", None, None, "null_time"),
    ]
    df = spark.createDataFrame(rows, "d string, t string, want string, reason string").withColumn(
        "d", F.to_date("d")
    )
    timed = with_event_time(df, "d", "t", "ts", "why")
    out = timed.select(F.col("ts").cast("string").alias("got"), "why", "want", "reason").collect()
    for r in out:
        assert r.got == r.want
        assert r.why == r.reason
