"""wardflow: readmission analytics on Spark.

Turns a clinical event log (MEDS style) into canonical patient, visit,
diagnosis and lab tables, builds per-visit features and 30-day readmission
labels, evaluates and explains risk models, retrieves guideline passages and
keeps audit and monitoring tables. Every step is a DataFrame transformation
that Spark plans, partitions and shuffles; nothing whole passes through the
driver.
"""

__version__ = "0.1.0"
