"""Column functions against plain Python models on many generated inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from shopstream.functions.text import (
    camel_case,
    mask_name,
    mask_phone,
    plain_double,
    search_tokens,
    share_text,
    truncated_int,
)
from shopstream.functions.times import is_local_datetime

RNG = random.Random(20251210)


def py_share_text(count: int, total: int) -> str | None:
    if total <= 0:
        return None
    x = Fraction(count * 100, total)
    q, rest = divmod(x.numerator, x.denominator)
    if 2 * rest > x.denominator or (2 * rest == x.denominator and q % 2 == 1):
        q += 1
    whole, cents = divmod(q, 100)
    return f"{whole if whole else ''}.{cents:02d}"


def test_share_text_matches_exact_rounding(spark):
    pairs = [(c, t) for t in [1, 2, 3, 7, 8, 200, 400, 999, 10_000, 123_456] for c in RNG.sample(range(t + 1), min(t + 1, 25))]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = [r[0] for r in df.select(share_text(F.col("c"), F.col("t"))).collect()]
    assert got == [py_share_text(c, t) for c, t in pairs]


def py_camel(name: str) -> str:
    parts = name.split("_")
    return parts[0].lower() + "".join(p[:1].upper() + p[1:].lower() for p in parts[1:] if p)


def random_name() -> str:
    return "".join(RNG.choice("ab_CD_x1_") for _ in range(RNG.randint(0, 12)))


def test_camel_case_matches_model(spark):
    names = [random_name() for _ in range(300)]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(camel_case(F.col("n"))).collect()]
    assert got == [py_camel(n) for n in names]


HAN = "手机小米电视背包"
OTHERS = "abcXYZ019éÜ"
SEPARATORS = " -+_/!.,"


def py_tokens(text: str) -> list[str]:
    out, run = [], ""
    for ch in text.lower():
        if ch in HAN:
            if run:
                out.append(run)
                run = ""
            out.append(ch)
        elif ch.isalnum():
            run += ch
        else:
            if run:
                out.append(run)
            run = ""
    if run:
        out.append(run)
    return out


def test_tokens_match_model(spark):
    alphabet = HAN + OTHERS + SEPARATORS
    texts = ["".join(RNG.choice(alphabet) for _ in range(RNG.randint(0, 20))) for _ in range(300)]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(search_tokens(F.col("s"))).collect()]
    assert got == [py_tokens(t) for t in texts]


def py_mask_phone(p):
    if p is None:
        return None
    return "****" if len(p) < 11 else p[:3] + "****" + p[7:11]


def test_masks_match_model(spark):
    values = [None, ""] + ["".join(RNG.choice("0123456789+- 林A") for _ in range(RNG.randint(0, 15))) for _ in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        mask_name(F.col("v")).alias("n"), mask_phone(F.col("v")).alias("p")
    ).collect()
    assert [r.n for r in rows] == [None if v is None else v[:1] + "**" for v in values]
    assert [r.p for r in rows] == [py_mask_phone(v) for v in values]


PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def py_truncated(text):
    if text is None:
        return None
    t = text.strip()
    if not PLAIN.fullmatch(t):
        return None
    value = int(t.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


def py_double(text):
    if text is None or not PLAIN.fullmatch(text.strip()):
        return None
    return float(text.strip())


def test_number_text_matches_model(spark):
    pieces = ["", "-", "+", "1", "27", "27.5", "0.0", " 42 ", "1,299.00 CNY", "unknown", ".5", "5.", "99999999999", "-3.9", "\t7\n"]
    values = [None] + pieces + [RNG.choice(pieces) + RNG.choice(pieces) for _ in range(100)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        truncated_int(F.col("v"), "int").alias("i"), plain_double(F.col("v")).alias("d")
    ).collect()
    assert [r.i for r in rows] == [py_truncated(v) for v in values]
    assert [r.d for r in rows] == [py_double(v) for v in values]


def py_valid_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def test_local_datetime_matches_model(spark):
    values = [None, "2025-12-01T01:00:00", "2025-12-01 01:00:00 "]
    for _ in range(300):
        y, m, d = RNG.choice([2024, 2025, 1900, 2000]), RNG.randint(0, 13), RNG.randint(0, 32)
        h, mi, s = RNG.randint(0, 25), RNG.randint(0, 60), RNG.randint(0, 60)
        values.append(f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(is_local_datetime(F.col("v"))).collect()]
    assert got == [py_valid_time(v) for v in values]


def test_plain_number_text(spark):
    from shopstream.functions.text import plain_number_text

    values = [370.31, 12345678.9, 5.0, 0.5, -2.25, 1e7, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_number_text(F.col("v"))).collect()]
    assert got == ["370.31", "12345678.9", "5", "0.5", "-2.25", "10000000", None]
