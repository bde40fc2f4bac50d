"""Restart and rerun behaviour of the streaming and loading jobs."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from inputs import data_dir
from cyclescope.plans import loads, observations, tables
from cyclescope.streaming import jobs


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _split_table(src_dir, name, parts, out_dir):
    """Copy a table as ``parts`` files in row order, so a stream sees several batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(out_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step),
                       os.path.join(out_dir, f"{name}.parquet", f"part-{i:03d}.parquet"))


def _copy_tables(src_dir, names, out_dir):
    for n in names:
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{n}.parquet")),
                       os.path.join(out_dir, f"{n}.parquet"))


def test_stream_resumes_without_skipping_or_repeating(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    staged, live = os.path.join(work, "staged"), os.path.join(work, "live")
    os.makedirs(staged), os.makedirs(live)
    _split_table(src, "observations", 3, staged)
    _copy_tables(src, ["series_catalog"], live)
    os.makedirs(os.path.join(live, "observations.parquet"))
    target = os.path.join(work, "out", "current")
    parts = sorted(os.listdir(os.path.join(staged, "observations.parquet")))
    # Files land one at a time; each run processes what is new, then stops.
    for part in parts:
        os.rename(os.path.join(staged, "observations.parquet", part),
                  os.path.join(live, "observations.parquet", part))
        result = jobs.observations_stream_current(spark, live, target=target)
    expected = observations.observations_ingest(spark, src)
    order = ["series_id", "date"]
    assert _rows(result, order) == _rows(expected, order)
    # A restart with nothing new changes nothing.
    again = jobs.observations_stream_current(spark, live, target=target)
    assert _rows(again, order) == _rows(expected, order)


def test_quarterly_stream_replaces_revised_values(spark):
    src = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-q-")
    _split_table(src, "observations", 4, work)
    _copy_tables(src, ["series_catalog"], work)
    got = jobs.observations_stream_quarterly_mean(spark, work, target=os.path.join(work, "q"))
    expected = observations.series_quarterly_mean(spark, src)
    order = ["series_id", "quarter"]
    assert len(_rows(got, order)) == len(_rows(expected, order))
    for g, e in zip(_rows(got, order), _rows(expected, order)):
        assert g[:2] == e[:2] and g[3] == e[3]
        assert (g[2] is None and e[2] is None) or abs(g[2] - e[2]) < 1e-9


def test_quarterly_stream_computes_each_batch_once(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="stream-r-")
    landed = "series_id string, date string, value string, realtime_start date, landed_at timestamp_ntz"
    spark.createDataFrame([("a",), ("b",), (None,)], "series_id string").write.parquet(f"{work}/series_catalog.parquet")
    kept = []

    def noted(step):
        def run(session, path, rows, *args, **options):
            kept.append((step.__name__, rows.storageLevel.useMemory))
            return step(session, path, rows, *args, **options)
        return run

    for step in (jobs.upsert_latest, jobs.replace_keys):
        monkeypatch.setattr(jobs, step.__name__, noted(step))

    def land(*rows):
        rows = [(*r[:3], datetime.date(2020, 1, r[3]), datetime.datetime(2020, 1, r[3])) for r in rows]
        spark.createDataFrame(rows, landed).coalesce(1).write.mode("append").parquet(f"{work}/observations.parquet")
        got = jobs.observations_stream_quarterly_mean(spark, work, target=f"{work}/means")
        return sorted(tuple(r) for r in got.collect())

    # Repeated rows, a value that is no number, an unreadable date, an unknown and a missing series.
    assert land(("a", "2019-01-01", "1", 1), ("a", "2019-02-01", "3", 1), ("a", "2019-02-01", "3", 1), ("a", "2019-05-01", ".", 1),
                ("b", "2018-12-31", "7", 1), ("b", "soon", "8", 1), ("c", "2019-01-01", "9", 1), (None, "2019-01-01", "9", 1),
                ("a", None, "9", 1)) == [("a", "2019-Q1", 2.0, 2), ("a", "2019-Q2", None, 0), ("b", "2018-Q4", 7.0, 1)]
    # A revision replaces the value, an older vintage doesn't, and other quarters stay.
    assert land(("a", "2019-02-01", "5", 2), ("b", "2019-03-01", None, 2), ("a", "2019-01-01", "100", 1), ("a", "2019-01-01", "1", 3)
                ) == [("a", "2019-Q1", 3.0, 2), ("a", "2019-Q2", None, 0), ("b", "2018-Q4", 7.0, 1), ("b", "2019-Q1", None, 0)]
    # What a step reads more than once is held; the first replacement has nothing stored and reads its rows once.
    assert kept == [("upsert_latest", True), ("replace_keys", False), ("upsert_latest", True), ("replace_keys", True)]


def test_lateness_history_is_stored_in_few_files(spark):
    work = tempfile.mkdtemp(prefix="stream-l-")
    landed = "series_id string, date string, value string, realtime_start date, landed_at timestamp_ntz"

    def land(rows):
        spark.createDataFrame(rows, landed).coalesce(1).write.mode("append").parquet(f"{work}/observations.parquet")
        return jobs.landing_lateness_report(spark, work, target=f"{work}/report")

    day, at = datetime.date, datetime.datetime
    history = [(s, "x", "1", day(y, 1, 1), at(y, m, 2)) for s in ("a", "b", "c", None) for y in range(1990, 2020) for m in (1, 2, 3)]
    odd = [("a", "x", "1", day(1990, 1, 1), at(1990, 1, 2)), ("a", None, None, None, at(1990, 1, 3)), ("b", "x", "1", day(1990, 1, 1), None)]
    first = land(history + odd)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = [f for _, _, names in os.walk(f"{work}/report") for f in names if f.endswith(".parquet")]
    assert len(files) <= 31 + tasks  # 30 years, and rows without a landing time
    expected = {(s, day(y, m, 1)): (1, int(m > 1), (day(y, m, 2) - day(y, 1, 1)).days)
                for s in ("a", "b", "c", None) for y in range(1990, 2020) for m in (1, 2, 3)}
    expected |= {("a", day(1990, 1, 1)): (3, 0, 1), ("b", None): (1, 0, None)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in first.collect()} == expected
    assert first.count() == len(expected)

    # Later rows change the counts of their own series and month only.
    later = land([("a", "x", "1", day(2019, 1, 1), at(2019, 3, 9)), ("d", "x", "1", day(2020, 1, 1), at(2020, 1, 1))])
    expected |= {("a", day(2019, 3, 1)): (2, 2, 67), ("d", day(2020, 1, 1)): (1, 0, 0)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in later.collect()} == expected
    assert later.count() == len(expected)


def test_merge_batch_rerun_changes_nothing(spark):
    src = data_dir("sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "vintages")
    obs = spark.read.parquet(os.path.join(src, "observations.parquet"))
    early = obs.where(F.col("landed_at") < F.lit("2015-01-01").cast("timestamp_ntz"))
    late = obs.where(F.col("landed_at") >= F.lit("2015-01-01").cast("timestamp_ntz"))
    loads.merge_observation_batch(spark, target, early)
    first = loads.merge_observation_batch(spark, target, late)
    snapshot = _rows(first, ["series_id", "date"])
    # Replaying both batches, in any order, leaves the table as it was.
    loads.merge_observation_batch(spark, target, late)
    again = loads.merge_observation_batch(spark, target, early)
    assert _rows(again, ["series_id", "date"]) == snapshot
    assert_same_rows(again, src, loads.OBSERVATION_LATEST_VINTAGE_MERGE_SQL)


def test_incremental_append_finishes_a_stopped_batch(spark):
    src = data_dir("sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="append-"), "closes")
    quotes = spark.read.parquet(os.path.join(src, "index_quotes.parquet"))
    first_file = sorted(r.file_name for r in quotes.select("file_name").distinct().collect())[0]
    # Simulate a stop after the first file's rows were appended but before the
    # ledger recorded it.
    loads.ensure_table(spark, target, loads.CLOSE_SCHEMA)
    partial = tables.index_close_rows(quotes.where(F.col("file_name") == first_file)).rows
    loads.append_new_keys(spark, target, partial)
    resumed = loads.quotes_incremental_append(spark, src, target=target, files_per_batch=1)
    assert_same_rows(resumed, src, tables.INDEX_CLOSE_TABLE_SQL)
    rerun = loads.quotes_incremental_append(spark, src, target=target)
    assert rerun.count() == resumed.count()


def test_roster_load_rejects_bad_lines(spark):
    # Made-up roster lines for the test (the ssn values are not real).
    rows = [(1, "Ames", "Bo", "900-00-0001", "3.999"), (2, "X" * 51, "Cy", "900-00-0002", "3.0"),
            (3, "Dee", "", "900000003", "10"), (4, "Eli", "Fa", None, "A"),
            (5, "Gil", "Ha", "900-00-0005", ""), (6, "Ames", "Bo", "900-00-0001", "3.999")]
    roster = spark.createDataFrame(rows, "line_no bigint, last_name string, first_name string, "
                                         "ssn string, gpa string")
    ok, bad = loads.roster_rows(roster)
    got = [(r.id, r.last_name, r.gpa and float(r.gpa)) for r in ok.orderBy("id").collect()]
    assert got == [(1, "Ames", 4.0), (2, "Gil", None), (3, "Ames", 4.0)]
    assert {r.line_no: r.reason for r in bad.collect()} == {
        2: "last_name too long", 3: "gpa out of range", 4: "gpa not a number"}


def test_replace_table_refuses_a_broken_key(spark):
    from cyclescope.sources.store import KeyViolationError, replace_table

    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int")
    path = os.path.join(tempfile.mkdtemp(), "t")
    replace_table(df.where("v = 2").na.fill("b"), path, key=["k"])
    with pytest.raises(KeyViolationError):
        replace_table(df, path, key=["k"])
    # The table that was there is still whole.
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("b", 2)]


def test_replace_table_may_read_the_table_it_replaces(spark):
    from cyclescope.sources.store import replace_table

    path = os.path.join(tempfile.mkdtemp(), "t")
    replace_table(spark.range(3), path, key=["id"])
    grown = replace_table(spark.read.parquet(path).union(spark.range(3, 5)), path, key=["id"])
    assert sorted(r.id for r in grown.collect()) == [0, 1, 2, 3, 4]


def test_inversion_spells_survive_later_batches(spark):
    src = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-y-")
    _split_table(src, "yield_curves", 3, work)
    live = tempfile.mkdtemp(prefix="live-y-")
    os.makedirs(os.path.join(live, "yield_curves.parquet"))
    for part in sorted(os.listdir(os.path.join(work, "yield_curves.parquet"))):
        os.rename(os.path.join(work, "yield_curves.parquet", part), os.path.join(live, "yield_curves.parquet", part))
        got = jobs.inversion_start_events(spark, live, target=os.path.join(live, "spells"))
    assert got.count() > 0
    assert_same_rows(got, src, jobs.INVERSION_START_EVENTS_SQL)


def test_repeated_students(spark):
    from cyclescope.plans.files import repeated_students

    # Made-up roster lines for the test (the ssn values are not real).
    rows = [(1, "Ames", "Bo", "900-00-0001", "3.5"), (2, " ames", "BO ", "900000001", "3.50"),
            (3, "Dee", None, "900 00 0003", "x"), (4, "Dee", "", "900000003", "2"), (5, "Dee", "Di", "900000003", "2"),
            (6, "Eli", "Fa", None, "1"), (7, "Eli", "Fa", "12", "1"), (8, "Gil", "Ha", "900000008", "1")]
    roster = spark.createDataFrame(rows, "line_no bigint, last_name string, first_name string, ssn string, gpa string")
    students, unknown = repeated_students(roster)
    assert sorted(tuple(r) for r in students.collect()) == [
        ("900000001", 2, 1, 1, 1, False), ("900000003", 3, 3, 2, 1, True)]
    assert sorted(r.line_no for r in unknown.collect()) == [6, 7]


def test_strict_load_stores_whole_files_only(spark):
    from cyclescope.plans.files import strict_file_load

    src, target = data_dir("odd"), os.path.join(tempfile.mkdtemp(), "strict")
    report = strict_file_load(spark, src, target=target)
    for source in ("index", "yields"):
        stored = {r.file_name: r["count"] for r in
                  spark.read.parquet(f"{target}_{source}").groupBy("file_name").count().collect()}
        assert stored == {r.file_name: r.lines for r in report.where(F.col("source") == source).where("loaded").collect()}


def test_table_transforms(spark):
    from cyclescope.functions import round_half_even
    from cyclescope.sources.store import (
        table_delete_where,
        table_drop_columns,
        table_materialize,
        table_update,
    )

    folder = tempfile.mkdtemp()
    rows = spark.createDataFrame([("2024-Q4", 1.005, 9.0), ("2025-Q1", 0.125, None)],
                                 "q string, a double, b double")
    schema = spark.createDataFrame([], "quarter string, x float, y float").schema
    t = table_materialize(rows, os.path.join(folder, "t"), schema, key=["quarter"])
    assert t.columns == ["quarter", "x", "y"]
    t = table_drop_columns(spark, os.path.join(folder, "t"), ["y"], os.path.join(folder, "t2"))
    t = table_delete_where(spark, os.path.join(folder, "t2"),
                           F.substring("quarter", 1, 4) == "2025", os.path.join(folder, "t3"))
    t = table_update(spark, os.path.join(folder, "t3"), {"x": round_half_even("x", 2)},
                     os.path.join(folder, "t4"))
    assert [tuple(r) for r in t.collect()] == [("2024-Q4", 1.0)]
