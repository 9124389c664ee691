"""Reading and writing tables: SQL views, several files as one table, CSV and JSON."""

import csv
import json

from wardflow.plans import governance
from wardflow.sources import sinks, tables


def test_tables_become_views_and_missing_ones_are_reported(spark, sf0001):
    assert tables.register_tables(spark, sf0001, ["event_log", "no_such_table"]) == {"event_log": True, "no_such_table": False}
    n = spark.sql("select count(distinct subject_id) n from event_log").first()["n"]
    assert n == tables.read_table(spark, sf0001, "event_log").select("subject_id").distinct().count() > 0


def test_shards_are_read_as_one_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "a"))
    spark.range(3, 5).write.parquet(str(tmp_path / "b"))
    read = tables.scan_parquet(spark, str(tmp_path / "a"), str(tmp_path / "b"), schema="id long")
    assert sorted(r["id"] for r in read.collect()) == [0, 1, 2, 3, 4]


def test_csv_export_can_be_read_by_other_programs(spark, tmp_path):
    rows = [(1, 'a "b", c'), (2, None), (3, "")]
    sinks.export_csv(spark.createDataFrame(rows, "id long, note string").coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert list(csv.reader(file.open())) == [["id", "note"], ["1", 'a "b", c'], ["2", ""], ["3", ""]]
    assert file.read_text().splitlines()[2:] == ["2,", '3,""']


def test_json_records_come_back_with_their_nested_values(spark, tmp_path):
    schema = "version string, metrics struct<recall: double, f1: double>"
    rows = [("a", (0.5, None)), ("b", None)]
    sinks.write_json_records(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    again = sinks.read_json_records(spark, str(tmp_path / "out"), schema)
    assert sorted(((r["version"], r["metrics"] and tuple(r["metrics"])) for r in again.collect())) == rows


def test_saved_model_metadata_is_checked_as_it_is_on_disk(spark, sf0001, tmp_path):
    from pathlib import Path
    check = lambda: {r["source"]: r for r in governance.validate_model_metadata_json(spark, sf0001).collect()}
    first = check()
    registered = tables.read_table(spark, sf0001, "model_registry").select("model_version", "created_at").distinct().count()
    assert len(first) == registered and all(r["passed"] for r in first.values())
    folders = sorted(p for p in Path(governance.model_metadata_files(spark, sf0001)).iterdir() if p.is_dir())
    saved = [next(p.glob("part-*")) for p in folders[:3]]
    before = [p.read_bytes() for p in saved]
    try:
        # deliberately damaged for this test: cut off, without one key
        for p, text in zip(saved, [before[0][:20], json.dumps({k: v for k, v in json.loads(before[1].splitlines()[0]).items() if k != "approved"}).encode()]):
            p.with_name(f".{p.name}.crc").unlink(missing_ok=True)
            p.write_bytes(text)
        after = check()
        failed = [r for r in after.values() if not r["passed"]]
        assert sorted((r["valid_json"], len(r["missing_keys"])) for r in failed) == [(False, 6), (True, 1)]
        assert [r["missing_keys"] for r in failed if r["valid_json"]] == [["approved"]]
    finally:
        for p, text in zip(saved, before):
            p.write_bytes(text)
