"""Pseudonyms for ids and shifted times, decided by a secret."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
HALF = 31


def pseudonymise(df: DataFrame, column: str, secret: str) -> DataFrame:
    """Replace the whole numbers of ``column`` one to one; null stays null.

    A Feistel network: each round mixes a keyed hash of one half of the bits into
    the other. Every round can be undone, so different ids never meet, however many
    there are, and no table of ids is needed. The two highest bits stay, so positive
    ids below 2^62 remain positive.
    """
    bits = F.lit((1 << HALF) - 1).cast("long")
    order = df.columns
    df = df.withColumn("_a", F.shiftright(column, HALF).bitwiseAND(bits)).withColumn("_b", F.col(column).bitwiseAND(bits))
    for i in range(ROUNDS):
        keyed = F.sha2(F.concat_ws(":", F.lit(secret), F.lit(column), F.lit(i), F.col("_b")), 256)
        mixed = F.conv(F.substring(keyed, 1, 8), 16, 10).cast("long").bitwiseAND(bits)
        df = df.withColumn("_c", F.col("_a").bitwiseXOR(mixed)).withColumn("_a", F.col("_b")).withColumn("_b", F.col("_c"))
    top = F.shiftleft(F.shiftright(column, 2 * HALF), 2 * HALF)
    joined = top.bitwiseOR(F.shiftleft("_a", HALF)).bitwiseOR(F.col("_b"))
    return df.withColumn(column, joined).select(order)


def shift_times(df: DataFrame, time_col: str, key: str, secret: str, most_days: int = 3650) -> DataFrame:
    """Move all times of a ``key`` back by the same 1 to ``most_days`` whole days."""
    keyed = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(secret), F.lit("days"), F.col(key)), 256), 1, 12), 16, 10)
    days = (F.lit(-1) - F.pmod(keyed.cast("long"), F.lit(most_days))).cast("int")
    return df.withColumn(time_col, F.col(time_col) + F.make_dt_interval(days))


def deidentify_events(events: DataFrame, secret: str) -> DataFrame:
    """An event log that may leave production: pseudonyms for patients and visits,
    times shifted per patient, no free text. Everything else stays, row by row."""
    shifted = shift_times(events, "time", "subject_id", secret)
    hidden = pseudonymise(pseudonymise(shifted, "subject_id", secret), "hadm_id", secret)
    return hidden.withColumn("text_value", F.lit(None).cast("string"))
