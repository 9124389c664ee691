"""Batch answers to service requests.

Requests arrive with retries (same id, later arrival) and exact repeats.
They are collapsed to the first arrival per request id, then answered as
table joins: the feature lookup is an equi-join on ``hadm_id``, scoring is a
model transform, and one audit row is derived per answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["request_id", "hadm_id", "endpoint", "icd_families", "requested_by", "requested_at",
                   "received_at"]


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request id: the row with the earliest ``received_at``.

    Partial aggregation keeps only one candidate per id per task before the
    shuffle, so a request retried many times does not pile up in one task.
    """
    payload = F.struct(*[F.col(c) for c in REQUEST_COLUMNS if c != "request_id"])
    order = F.struct("received_at", *[F.col(c) for c in REQUEST_COLUMNS if c not in ("request_id", "received_at")])
    picked = requests.groupBy("request_id").agg(F.min_by(payload, order).alias("r"))
    return picked.select("request_id", *[F.col(f"r.{c}").alias(c) for c in REQUEST_COLUMNS if c != "request_id"])


def lookup_visits(features: DataFrame, requests: DataFrame):
    """Split requests into those with a feature row and those to reject.

    Returns ``(found, unknown)``: ``found`` carries the feature columns,
    ``unknown`` lists requests whose visit id is null or absent.
    """
    found = requests.join(features, on="hadm_id", how="inner")
    unknown = requests.join(features.select("hadm_id"), on="hadm_id", how="left_anti")
    return found, unknown
