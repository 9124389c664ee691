"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD code prefixes of the high-risk condition families (heart failure, COPD,
# chronic kidney disease, sepsis, acute myocardial infarction), ICD-10 and
# ICD-9 forms, matched case-sensitively whatever the ICD version.
HIGH_RISK_PREFIXES = ["I50", "428", "J44", "491", "492", "496", "N18", "585", "A41", "038", "I21", "410"]

# Condition name of each three-character family prefix.
FAMILY_CONDITIONS = {
    "I50": "heart failure", "428": "heart failure",
    "J44": "COPD", "491": "COPD", "492": "COPD", "496": "COPD",
    "N18": "chronic kidney disease", "585": "chronic kidney disease",
    "A41": "sepsis", "038": "sepsis",
    "I21": "acute myocardial infarction", "410": "acute myocardial infarction",
}

MICROS_PER_DAY = 86400.0 * 1e6


def stack_columns(df, cols, name: str = "predictor", value: str = "x"):
    """Long form ``(name, value)`` of the numeric columns ``cols``: one row
    per input row and column, values cast to double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(F.explode(pairs).alias("_s")).select(f"_s.{name}", f"_s.{value}")


def column_aggregates(df, cols, measures: dict, at_once: int = 12) -> dict:
    """``{column: row}`` of the aggregates that ``measures`` names, for every column.

    One aggregate over very many columns becomes code too long for the JVM to
    compile. A few columns at a time are several times faster, and all in one job."""
    cols = list(cols)
    parts = [df.agg(F.array(*[F.struct(F.lit(c).alias("column"), *[f(F.col(c)).alias(name) for name, f in measures.items()])
                              for c in cols[at:at + at_once]]).alias("found")) for at in range(0, len(cols), at_once)]
    return {r["column"]: r for r in reduce(lambda a, b: a.unionByName(b), parts).select(F.inline("found")).collect()} if parts else {}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_kind(code="code") -> Column:
    """Text before the first '/' when the code contains '//', else the whole code."""
    c = col(code)
    return F.when(c.contains("//"), F.substring_index(c, "/", 1)).otherwise(c)


def code_part(code, index: int, limit: int) -> Column:
    """Part ``index`` (1-based) of ``code`` split on '//' into at most ``limit``
    parts; extra parts stay in the last one and missing parts are null.

    It searches for the parts before and after alone, since ``split`` runs a pattern over
    every code and builds all parts."""
    rest = col(code)
    for _ in range(index - 1):
        rest = F.when(rest.contains("//"), F.substring(rest, F.instr(rest, "//") + 2, F.length(rest)))
    return rest if index == limit else F.substring_index(rest, "//", 1)


def days_between(start, end) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / F.lit(MICROS_PER_DAY)


def round_half_up(c, places: int) -> Column:
    """``floor(x * 10^k + 0.5) / 10^k``: the same result in every engine."""
    scale = 10.0 ** places
    x = col(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale))


def safe_div(num, den) -> Column:
    """Null when the denominator is 0 or null."""
    n, d = col(num), col(den)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n.cast("double") / d)


def starts_with_any(c, prefixes) -> Column:
    """Case-sensitive prefix match against a list; null input is no match."""
    x = col(c)
    cond = reduce(lambda a, b: a | b, [x.startswith(p) for p in prefixes])
    return F.coalesce(cond, F.lit(False))


def is_high_risk(c="icd_code", prefixes=None) -> Column:
    return starts_with_any(c, prefixes or HIGH_RISK_PREFIXES)


def risk_tier(score, high: float = 0.58, medium: float = 0.30) -> Column:
    s = col(score)
    return (F.when(s >= F.lit(high), F.lit("high"))
            .when(s >= F.lit(medium), F.lit("medium"))
            .otherwise(F.lit("low")))


def keyed_uniform(seed, purpose: str, key) -> Column:
    """Repeatable uniform draw in [0, 1) from a key.

    First 13 hex digits of ``md5('<seed>:<purpose>:<key>')`` read as an
    integer, divided by 2^52. It depends only on the key, never on
    partitioning or task order, so reruns and lost executors give the same
    draws.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long").cast("double") / F.lit(float(2 ** 52))


def keyed_normal(seed, purpose: str, key) -> Column:
    """Repeatable standard normal draw (Box-Muller on two keyed uniforms)."""
    u1 = keyed_uniform(seed, purpose + ":a", key)
    u2 = keyed_uniform(seed, purpose + ":b", key)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def null_safe_text(*cols) -> Column:
    """Text encoding of a row in which null and empty string differ.

    Each value becomes ``<length>:<text>`` and null becomes ``~``, so
    ``(1, null)`` and ``(null, 1)`` encode differently.
    """
    parts = []
    for c in cols:
        s = col(c).cast("string")
        parts.append(F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat_ws("|", *parts)


def sha256_text(*cols, salt: str | None = None) -> Column:
    payload = null_safe_text(*cols)
    if salt is not None:
        payload = F.concat(F.lit(salt), F.lit("|"), payload)
    return F.sha2(payload, 256)
