"""Tables that change together, and the jobs that append whole files and roster batches to them."""

import os
from collections import defaultdict

import pytest
from inputs import DATA_ROOT, data_dir
from cyclescope.plans import appends
from cyclescope.plans.tables import index_close_rows

ROWS = "id bigint, name string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_key_check_reads_only_the_range_of_new_keys(spark, tmp_path):
    from cyclescope.operators.quality import key_violations

    spark.range(1000).write.parquet(str(tmp_path / "ids"))
    stored = spark.read.parquet(str(tmp_path / "ids"))
    found = key_violations(spark.range(995, 1010), ["id"], stored)
    assert rows(found) == [(i, 1, "stored key") for i in range(995, 1000)]
    assert "GreaterThanOrEqual(id,995)" in found._jdf.queryExecution().toString()
    assert rows(key_violations(spark.range(0), ["id"], stored)) == []


def one_by_one(cleaned, key, stored=()):
    """Log and stored keys when files are handled singly, in order of name."""
    files, stored, log = defaultdict(list), set(stored), {}
    for r in cleaned:
        files[r["file_name"]].append(r)
    for name in sorted(files, key=str.encode):
        clashes = [r["date"] for r in files[name] if tuple(r[k] for k in key) in stored]
        misfits = sum(r["close"] is None for r in files[name])
        if not clashes and not misfits:
            stored |= {tuple(r[k] for k in key) for r in files[name]}
        log[name] = len(files[name]), len(clashes), misfits, not clashes and not misfits, min(clashes, default=None)
    return log, stored


def quotes(spark, files):
    """Price lines of files: name to list of (symbol, day, close)."""
    data = [(name, i, "M", symbol, f"2020-01-{day:02d} 00:00:00+00:00" if day else "N/A", close)
            for name, lines in files.items() for i, (symbol, day, close) in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, market string, symbol string, date string, close double")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_delivered_files_equal_files_handled_singly(spark, tmp_path, dataset):
    data = os.path.join(DATA_ROOT, dataset)
    log = appends.keyed_file_appends(spark, data, str(tmp_path / "set")).where("source = 'index'").collect()
    cleaned = index_close_rows(spark.read.parquet(f"{data}/index_quotes.parquet"), within=["file_name"]).rows
    expected, _ = one_by_one([r.asDict() for r in cleaned.collect()], ["symbol", "date"])
    assert {r.file_name: tuple(r)[2:] for r in log} == expected


def roster(spark, lines):
    """Made-up students, each on two lines, and every tenth line without a readable ssn."""
    return spark.createDataFrame([(i, f"n{i}", None, "9" if i % 10 == 0 else f"{900000000 + i // 2}", "3.5") for i in range(lines)],
                                 "line_no bigint, last_name string, first_name string, ssn string, gpa string")
