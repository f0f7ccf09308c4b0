"""Display formats and slugs against plain Python models."""

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from resinbook.functions.display import age_label, compact_count
from resinbook.functions.text import product_slug, project_slug


def to_fixed_1(x: float) -> str:
    """A model of rounding a binary double to one decimal with exact halves up,
    decided on the double's exact value."""
    from decimal import ROUND_HALF_UP, Decimal
    return str(Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def compact_model(n: int) -> str:
    return str(n) if n < 1000 else to_fixed_1(n / 1000) + "K"


def test_compact_count_matches_model(spark):
    values = list(range(0, 3000)) + list(range(3000, 200000, 7)) + [10**6, -5, 999, 1150, 1250]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = {r.n: r.c for r in df.select("n", compact_count(F.col("n")).alias("c")).collect()}
    bad = [(n, got[n], compact_model(n)) for n in values if got[n] != compact_model(n)]
    assert not bad, bad[:10]
    assert got[1150] == "1.1K" and got[1250] == "1.3K" and got[10**6] == "1000.0K"


def age_model(created: datetime, as_of: datetime) -> str:
    s = math.floor((as_of - created).total_seconds())
    days = s // 86400
    for value, unit in ((days // 365, "year"), (days // 30, "month"), (days // 7, "week"), (days, "day"),
                        (s // 3600, "hour"), (s // 60, "minute")):
        if value > 0:
            return f"{value} {unit}{'s' if value > 1 else ''} ago"
    return "Just now"


def test_age_label_matches_model(spark):
    as_of = datetime(2025, 1, 1, tzinfo=timezone.utc)
    offsets = [0, 30, 59, 60, 61, 3599, 3600, 7200, 86399, 86400, 2 * 86400, 7 * 86400, 29 * 86400,
               30 * 86400, 59 * 86400, 364 * 86400, 365 * 86400, 800 * 86400, -100]
    rows = [(as_of - timedelta(seconds=o),) for o in offsets]
    df = spark.createDataFrame(rows, "created_at timestamp")
    got = [r.a for r in df.select(age_label(F.col("created_at"), as_of).alias("a")).collect()]
    want = [age_model(r[0], as_of) for r in rows]
    assert got == want


def test_slugs(spark):
    # Names made up for the test, with accents, '&', punctuation and odd spacing.
    names = ["Über & Surface Amber Pigment Thin: 4.5mm! 2-Pack", "  Marble River Sealed Pour   1L",
             "Ñandú — Glossy Marble Deep?", "Crème brûlée -- table", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select(product_slug(F.col("name")).alias("p"), project_slug(F.col("name")).alias("j")).collect()
    assert got[0].p == "uber-and-surface-amber-pigment-thin-45mm-2-pack"
    assert got[1].p == "marble-river-sealed-pour-1l"
    assert got[2].p == "nandu-glossy-marble-deep"
    assert got[3].p == "creme-brulee-table"
    assert got[4].p is None
    assert got[0].j == "ber-surface-amber-pigment-thin-4-5mm-2-pack"
    assert got[1].j == "marble-river-sealed-pour-1l"


def test_global_rank_does_not_depend_on_partitioning(spark):
    from resinbook.functions.ids import global_rank, with_new_ids
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS seq")
    ranks = {}
    for n in (1000, 30000, 16):
        ranks[n] = {r.seq: r.rank for r in global_rank(df, ["seq"], span=n).collect()}
    assert ranks[16] == ranks[1000] == ranks[30000]
    assert sorted(ranks[16].values()) == list(range(1, 5001))
    assert all(ranks[16][a] < ranks[16][b] for a, b in zip(sorted(ranks[16]), sorted(ranks[16])[1:]))
    ids = {r.seq: r.id for r in with_new_ids(df, ["seq"], 100).collect()}
    assert min(ids.values()) == 101 and max(ids.values()) == 5100


def test_global_rank_with_payload_columns_over_many_rows(spark):
    from resinbook.functions.ids import global_rank
    df = spark.range(0, 200_000, 1, 7).selectExpr("id * 7919 % 200003 AS seq", "concat('row ', id) AS payload")
    ranked = global_rank(df.repartition(5), ["seq"])
    wrong = ranked.selectExpr("count(DISTINCT rank) AS n", "min(rank) AS low", "max(rank) AS high").first()
    assert (wrong.n, wrong.low, wrong.high) == (200_000, 1, 200_000)
    # Dense ranks that rise with seq are the ranks by seq.
    rows = sorted((r.seq, r.rank) for r in ranked.select("seq", "rank").collect())
    assert [rank for _, rank in rows] == list(range(1, 200_001))


def test_valid_json_is_one_whole_value(spark):
    import json

    from resinbook.functions.json_cols import decode_map, valid_json
    # Bodies made up for the test: cut off, followed by more text, or closing what they did not open.
    texts = ['{"a":1}', ' {"a": 1.50}\n', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1,"a":2}', '[1,2]', '1,2', '1],[2', '1}', '{"v":1},"w":{"z":1}',
             '"x"', "", " ", "null", "nul", '{"a":', "[]", "{}", "-1.5e3"]

    def whole(text):
        try:
            json.loads(text)
            return True
        except ValueError:
            return False

    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    found = {r.t: r.ok for r in df.select("t", valid_json(df.t).alias("ok")).collect()}
    assert found == {**{t: whole(t) for t in texts}, None: False}
    maps = {r.t: r.m for r in df.select("t", decode_map(df.t).alias("m")).collect()}
    assert maps['{"a":1,"a":2}'] == {"a": "2"} and maps['{"a":1} junk'] is None


def test_decoded_numbers_keep_their_text(spark):
    from resinbook.functions.json_cols import decode_list, decode_map
    # Values made up for the test: numbers beside strings that look like them, with escaped quotes, and nested values.
    items = {'1.50': "1.50", '-0.10': "-0.10", '1E+2': "1E+2", '12345678901234567890123': "12345678901234567890123", 'true': "true", 'null': None,
             r'"a \"2.50\" b"': 'a "2.50" b', '"[3.50"': "[3.50", r'"\\"': "\\", '"4-5"': "4-5", '{"x":"y","n":7}': '{"x":"y","n":7}', '[1,"2"]': '[1,"2"]'}
    long = "x 1.50 " * 50_000
    rows = [("[ " + " , ".join(items) + " ]", "{" + ", ".join(f'"k 1.{i}": {v}' for i, v in enumerate(items)) + "}"), (f'["{long}", 2.0]', f'{{"a": "{long}", "b": 2.0}}')]
    got = spark.createDataFrame(rows, "l string, m string").select(decode_list(F.col("l")).alias("l"), decode_map(F.col("m")).alias("m")).collect()
    assert got[0].l == list(items.values()) and got[0].m == {f"k 1.{i}": v for i, v in enumerate(items.values())}
    assert got[1].l == [long, "2.0"] and got[1].m == {"a": long, "b": "2.0"}
