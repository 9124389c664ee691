"""Feature table, patient-grouped split and the fitted preprocessing.

Fitting reads only training rows and produces a handful of statistics per
predictor (median, mean, standard deviation, level lists); only those reach
the driver. Applying them is one ``select`` over any feature table.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import column_aggregates, keyed_uniform
from ..functions.hashing import md5_starts
from ..functions.quantiles import column_medians
from . import events as ev
from . import features as ft

ID_COLUMNS = ["subject_id", "hadm_id"]
LABEL = "readmit_30d"
EXCLUDED = ["subject_id", "hadm_id", "admit_time", "discharge_time", "is_deceased", "readmit_30d"]
CATEGORICALS = ["gender", "admission_type", "insurance", "language", "marital_status", "race"]
LEAKAGE_COLUMNS = ["next_admit_time", "days_to_next"]
SPLIT_NUMERICS = ["los_days", "age_at_first_admit", "n_prior_admissions", "n_diagnoses", "pct_high_risk_dx",
                  "total_lab_count"]


def build_feature_table(cohort, item_ids: list) -> DataFrame:
    """Per-visit feature table: visit columns, three person columns, prior
    visits, four diagnosis and two lab-count columns, and
    ``lab_<item>_{mean,min,max}`` for the chosen items.

    ``cohort`` supplies visits, persons, conditions and measurements. Every
    input is first reduced to one row per visit (or patient) and then joined
    on its key.
    """
    visits = cohort.visits
    conditions = cohort.conditions
    per = cohort.lab_aggregates
    persons = cohort.persons
    prior = ft.count_prior_visits(visits).drop("subject_id")
    dx = ft.diagnosis_features(visits, conditions)
    counts = ft.lab_counts_from_aggregates(visits, per)
    wide = ft.lab_features_from_aggregates(per, item_ids)
    lab_cols = [c for c in wide.columns if c != "hadm_id"]
    table = (visits.join(persons.select("subject_id", "gender", "age_at_first_admit", "is_deceased"),
                         on="subject_id", how="left")
             .join(prior, on="hadm_id", how="left")
             .join(dx, on="hadm_id", how="left")
             .join(counts, on="hadm_id", how="left")
             .join(wide, on="hadm_id", how="left"))
    cols = (ev.VISIT_COLUMNS + ["gender", "age_at_first_admit", "is_deceased", "n_prior_admissions",
                                "n_diagnoses", "n_distinct_diagnoses", "pct_high_risk_dx", "high_risk_dx_flag",
                                "total_lab_count", "distinct_lab_types"] + lab_cols)
    out = table.select(*cols)
    check_no_leakage(out)
    return out


def check_no_leakage(df: DataFrame) -> None:
    """Fail if a column that looks past discharge reached the feature table."""
    bad = [c for c in df.columns if c in LEAKAGE_COLUMNS]
    if bad:
        raise ValueError(f"leakage columns in feature table: {bad}")


def group_split(df: DataFrame, seed: int = 42, prop: float = 0.8, group: str = "subject_id") -> DataFrame:
    """``split`` = 'train' when the patient's keyed uniform is below ``prop``.

    The draw depends only on seed and patient, so every visit of a patient
    lands in the same split on every run and every partitioning.
    """
    u = keyed_uniform(seed, "split", group)
    return df.withColumn("split", F.when(u < F.lit(prop), F.lit("train")).otherwise(F.lit("test")))


def numeric_fit_statistics(train: DataFrame, cols) -> DataFrame:
    """Per predictor: nulls, exact median, and mean and sample SD after the
    median imputation; ``constant`` when min equals max.

    The table is read a few times as it is, all predictors at once; only one row
    of statistics per predictor is kept."""
    cols = list(cols)
    x = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    first = column_aggregates(x, x.columns, {"n": lambda c: F.count(F.lit(1)), "k": F.count, "mn": F.min, "mx": F.max})
    medians = column_medians(x, x.columns, [first[c]["k"] for c in x.columns])
    imputed = x.select(*[F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c) for c in x.columns])
    second = column_aggregates(imputed, x.columns, {"mean": F.avg, "sd": F.stddev_samp})
    rows = [(name, first[c]["n"] - first[c]["k"], medians[c], second[c]["mean"], second[c]["sd"],
             first[c]["k"] == 0 or first[c]["mn"] == first[c]["mx"]) for name, c in zip(cols, x.columns) if first[c]["n"]]
    return train.sparkSession.createDataFrame(
        rows, "predictor string, n_missing long, median double, mean double, sd double, constant boolean")


def categorical_levels(train: DataFrame, cols, threshold: float = 0.01) -> DataFrame:
    """Training levels per categorical after null → 'unknown' and pooling of
    levels under ``threshold`` of training rows into 'other'."""
    n = train.count()
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("predictor"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias("level"))
        for c in cols])).alias("s")).select("s.predictor", "s.level")
    counts = stacked.groupBy("predictor", "level").agg(F.count(F.lit(1)).alias("n"))
    pooled = counts.withColumn("level", F.when(F.col("n") < F.lit(threshold * n), F.lit("other")).otherwise(F.col("level")))
    levels = pooled.groupBy("predictor", "level").agg(F.sum("n").cast("long").alias("n_train"))
    w = Window.partitionBy("predictor")
    is_ref = F.col("level") == F.min("level").over(w)
    return levels.select("predictor", "level", "n_train", is_ref.alias("is_reference"),
                         F.when(is_ref, F.lit(None).cast("string"))
                         .otherwise(F.concat(F.col("predictor"), F.lit("_"), F.col("level"))).alias("indicator"))


@dataclass
class FittedPreprocessor:
    """Fitted statistics: medians, kept levels, indicator names, means, SDs."""
    numeric: list = field(default_factory=list)
    categorical: list = field(default_factory=list)
    medians: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)       # predictor -> kept levels (sorted, first is reference)
    seen: dict = field(default_factory=dict)         # predictor -> all training levels before pooling
    columns: list = field(default_factory=list)      # output predictor names, in order
    means: dict = field(default_factory=dict)
    sds: dict = field(default_factory=dict)

    def _expressions(self):
        exprs = {}
        for c in self.numeric:
            exprs[c] = F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)))
        for c in self.categorical:
            raw = F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
            seen = self.seen.get(c, [])
            norm = F.when(raw.isin(seen), raw).otherwise(F.lit("new")) if seen else F.lit("new")
            kept = self.levels.get(c, [])
            pooled = F.when(norm.isin(kept), norm).otherwise(F.lit("other")) if kept else F.lit("other")
            for lvl, name in indicator_names(c, kept[1:]).items():
                exprs[name] = (pooled == F.lit(lvl)).cast("double")
        return exprs

    def encode(self, df: DataFrame, standardize: bool = True, keep=()) -> DataFrame:
        """Encoded predictors as named double columns plus ``keep`` columns."""
        exprs = self._expressions()
        out = []
        for name in self.columns:
            e = exprs[name]
            if standardize:
                sd = self.sds.get(name) or 1.0
                e = (e - F.lit(self.means.get(name, 0.0))) / F.lit(sd)
            out.append(e.alias(name))
        return df.select(*[F.col(k) for k in keep], *out)

    def transform(self, df: DataFrame, keep=(), output_col: str = "features") -> DataFrame:
        enc = self.encode(df, True, keep)
        return VectorAssembler(inputCols=self.columns, outputCol=output_col, handleInvalid="keep").transform(enc).select(
            *keep, output_col)

    def encoded_medians(self) -> dict:
        """Training median of every encoded predictor.

        Imputing by the median keeps it, and encoding keeps the order of values, so
        it is the encoded median. An indicator's is known from its share of ones."""
        found = {}
        for c in self.columns:
            share = self.means[c]
            raw = self.medians[c] if c in self.medians else (share > 0.5) + 0.5 * (share == 0.5)
            found[c] = (raw - self.means[c]) / (self.sds[c] or 1.0)
        return found

    def readable_names(self) -> dict:
        """Encoded column → readable name: an indicator reads
        ``<predictor>_<level>`` with the level as it is in the data."""
        names = {c: c for c in self.numeric}
        for c in self.categorical:
            for lvl, name in indicator_names(c, self.levels.get(c, [])[1:]).items():
                names[name] = f"{c}_{lvl}"
        return {c: names.get(c, c) for c in self.columns}

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FittedPreprocessor":
        return FittedPreprocessor(**json.loads(text))


def indicator_name(col_name: str, level: str) -> str:
    """Indicator column name; characters Spark would reject become '_', and a
    suffix keeps 'Unknown' and 'unknown' apart in a case-insensitive plan."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in level)
    if safe != safe.lower():
        safe = safe + "_" + "".join("u" if ch.isupper() else "l" for ch in level if ch.isalpha())
    return f"{col_name}_{safe}"


def indicator_names(col_name: str, levels: list[str]) -> dict[str, str]:
    """Indicator column of each level. Levels that differ only in replaced characters,
    such as 'A/B' and 'A B', are numbered from the second on."""
    names, taken = {}, set()
    for level in levels:
        name = base = indicator_name(col_name, level)
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        names[level] = name
        taken.add(name.lower())
    return names


def fit_preprocessor(train: DataFrame, numeric, categorical, rare: float = 0.01) -> FittedPreprocessor:
    """Fit imputation, level handling, pooling, dummy coding, constant removal
    and standardisation on training rows. Four small aggregates are
    collected; the training table itself never leaves the executors."""
    numeric, categorical = list(numeric), list(categorical)
    stats = {r["predictor"]: r for r in numeric_fit_statistics(train, numeric).collect()}
    lv = categorical_levels(train, categorical, rare).collect()
    seen_rows = (train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("p"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias("l"))
                                               for c in categorical])).alias("s"))
                 .select("s.p", "s.l").distinct().collect()) if categorical else []
    fp = FittedPreprocessor(numeric=numeric, categorical=categorical)
    fp.medians = {c: stats[c]["median"] for c in numeric}
    for c in categorical:
        fp.levels[c] = sorted([r["level"] for r in lv if r["predictor"] == c])
        fp.seen[c] = sorted([r["l"] for r in seen_rows if r["p"] == c])
    # Candidate columns, then drop those constant on training rows.
    candidates = [c for c in numeric if not stats[c]["constant"]]
    for c in categorical:
        candidates += indicator_names(c, fp.levels[c][1:]).values()
    fp.columns = candidates
    ind_cols = [x for x in candidates if x not in numeric]
    if ind_cols:
        enc = fp.encode(train, standardize=False)
        row = enc.agg(*[F.avg(c).alias(f"m__{i}") for i, c in enumerate(ind_cols)],
                      *[F.stddev_samp(c).alias(f"s__{i}") for i, c in enumerate(ind_cols)]).collect()[0]
        for i, c in enumerate(ind_cols):
            fp.means[c], fp.sds[c] = row[f"m__{i}"], row[f"s__{i}"]
    for c in numeric:
        fp.means[c], fp.sds[c] = stats[c]["mean"], stats[c]["sd"]
    fp.columns = [c for c in candidates if fp.sds.get(c) not in (None, 0.0)]
    return fp


#: Rows that one task numbers, about.
ROWS_PER_BUCKET = 1_000_000


def assign_row_ids(df: DataFrame, group_cols, order_col: str, n_buckets: int | None = None, weight: str | None = None) -> DataFrame:
    """Consecutive ids 0..n-1 per group without one global window: rows are
    hashed into buckets, bucket sizes give offsets (a bounded table) and the
    place within each bucket completes the id. The number of buckets grows with
    the table. With ``weight``, a row takes as many ids as it says, from ``row_id`` on."""
    group_cols = list(group_cols)
    n_buckets = n_buckets or max(64, -(-df.count() // ROWS_PER_BUCKET))
    n = F.col(weight) if weight else F.lit(1)
    b = df.withColumn("_b", F.pmod(F.xxhash64(F.col(order_col)), F.lit(n_buckets)))
    sizes = b.groupBy(*group_cols, "_b").agg(F.sum(n).alias("_n"))
    wo = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(*group_cols, "_b", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    wi = Window.partitionBy(*group_cols, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    side = F.broadcast(offs) if not group_cols else offs  # n_buckets rows per group
    return (b.join(side, on=[*group_cols, "_b"])
            .withColumn("row_id", (F.col("_off") + F.sum(n).over(wi) - n).cast("long"))
            .drop("_b", "_off"))


def smoothed_oversample(encoded: DataFrame, columns, label: str = LABEL, key: str = "hadm_id",
                        seed: int = 42, p: float = 0.5) -> DataFrame:
    """Class-balanced smoothed bootstrap (as many rows as the input).

    Each input row, by its key, draws a class with probability ``p`` and a
    row of that class with replacement, then adds Gaussian noise of SD
    ``h * class SD`` to every column with ``h = (4 / ((d + 2) n_c))^(1/(d+4))``.
    Draws are keyed hashes, so the drawn classes and rows do not depend on
    partitioning; the noise scale follows the class SD, whose floating-point
    sum may differ in the last bits between partitionings.
    """
    rows = encoded.select(key, label, F.array(*[F.col(c).cast("double") for c in columns]).alias("x"))
    out = smoothed_oversample_arrays(rows, len(columns), label, key, seed, p)
    return out.select(key, label, *[F.col("x")[i].alias(c) for i, c in enumerate(columns)])


def smoothed_oversample_arrays(encoded: DataFrame, d: int, label: str = LABEL, key: str = "hadm_id",
                               seed: int = 42, p: float = 0.5) -> DataFrame:
    """``smoothed_oversample`` of rows whose ``d`` predictors are one array ``x``."""
    spread = Summarizer.std(array_to_vector("x"))
    stats = (encoded.groupBy(F.col(label).alias("_cls")).agg(F.count(F.lit(1)).alias("n_c"), vector_to_array(spread).alias("_sds"))
             .withColumn("_h", F.pow(F.lit(4.0) / ((F.lit(d) + 2) * F.col("n_c")), F.lit(1.0 / (d + 4)))))
    pool = assign_row_ids(encoded, [label], key).withColumnRenamed(label, "_cls")
    targets = encoded.select(F.col(key).alias("_target"))
    cls = F.when(keyed_uniform(seed, "rose:class", "_target") < F.lit(p), F.lit(1)).otherwise(F.lit(0))
    t = targets.withColumn("_cls", cls)
    # Class statistics: one row per class.
    t = t.join(F.broadcast(stats), on="_cls", how="inner")
    t = t.withColumn("row_id", F.floor(keyed_uniform(seed, "rose:row", "_target") * F.col("n_c")).cast("long"))
    drawn = t.join(pool, on=["_cls", "row_id"], how="inner")
    # value + normal(key, i) * h * sd_i
    noisy = _with_noise(f"{seed}:rose:noise")(F.col("_target").cast("string"), "x", "_h", "_sds")
    return drawn.select(F.col("_target").alias(key), F.col("_cls").alias(label), noisy.alias("x"))


def _with_noise(purpose: str):
    """Adds a repeatable standard normal draw per key and place, times ``h`` and the
    place's SD, to every value of an array (Box-Muller on two keyed uniforms)."""
    @F.pandas_udf("array<double>")
    def add(keys: pd.Series, values: pd.Series, h: pd.Series, sds: pd.Series) -> pd.Series:
        if keys.empty:
            return pd.Series([], dtype=object)
        x = np.stack(values.to_numpy())
        # the first 52 bits of each hash
        hashes = md5_starts([f"{purpose}:{k}".encode() for k in keys], [f":{i}:{part}".encode() for part in "ab" for i in range(x.shape[1])])
        u1, u2 = np.hsplit((hashes >> np.uint64(12)) / 2.0 ** 52, 2)
        normal = np.sqrt(-2.0 * np.log(1.0 - u1)) * np.cos(2.0 * 3.141592653589793 * u2)
        return pd.Series(list(x + normal * h.to_numpy()[:, None] * np.stack(sds.to_numpy())))
    return add
