import random

import pytest
from pyspark.errors import AnalysisException

from cartwheel.sources.csv_files import read_csv, read_csv_text, records

ODD = ["", " spaced ", "007", "NA", "back\\slash", 'say "x"', "a,b", "two\nlines", "\n", "cr\r\nlf", '"', "é 漢", "\n\n,\"\n"]


def write(path, header, rows, end="\n"):
    """RFC 4180 text: fields with a comma, quote or line break are quoted."""
    def field(v):
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    path.write_bytes("".join(",".join(map(field, r)) + end for r in [header, *rows]).encode())


@pytest.fixture
def small_blocks(spark):
    """Files are split every 50 bytes, so that most records cross into another block."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_fields_stay_as_they_are_across_blocks(spark, tmp_path, small_blocks):
    r = random.Random(5)
    rows = {name: [(f"{name}{i}", r.choice(ODD), "x" * r.choice([0, 3, 130]) + r.choice(ODD)) for i in range(60)] for name in "ab"}
    for name, own in rows.items():
        write(tmp_path / f"{name}.csv", ("id", "one", "two"), own)
    out = read_csv_text(spark, str(tmp_path))
    assert out.columns == ["id", "one", "two"]
    assert sorted(map(tuple, out.collect())) == sorted(rows["a"] + rows["b"])


def test_windows_line_ends_byte_order_mark_and_blank_lines(spark, tmp_path):
    write(tmp_path / "a.csv", ("\ufeffid", "v"), [("1", "x"), ("2", "two\r\nlines")], end="\r\n\r\n")
    assert sorted(map(tuple, read_csv_text(spark, str(tmp_path)).select("v").collect())) == [("two\r\nlines",), ("x",)]


def test_types_follow_from_values(spark, tmp_path):
    write(tmp_path / "a.csv", ("n", "big", "d", "code", "none", "a.b"),
          [("1", "9999999999", "1", "L1", "", "1"), ("-2", "1", "2.5e1", "7", "", "x"), ("", "", "NaN", "", "", "")])
    out = read_csv(spark, str(tmp_path))
    assert dict(out.dtypes) == {"n": "bigint", "big": "bigint", "d": "double", "code": "string", "none": "string", "a.b": "string"}
    assert sorted(out.select("n").toPandas()["n"].dropna()) == [-2, 1]


def test_unreadable_and_unequal_files_are_errors(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_text(spark, str(tmp_path / "nothing"))
    write(tmp_path / "a.csv", ("id", "v"), [("1", "x")])
    write(tmp_path / "b.csv", ("v", "id"), [("x", "1")])
    with pytest.raises(Exception, match="another header"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_no_file_is_read_by_one_task(spark, tmp_path, small_blocks):
    write(tmp_path / "a.csv", ("id", "v"), [(str(i), "two\nlines") for i in range(200)])
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    plan = read_csv_text(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "Python" not in plan


def test_lines_are_not_shuffled_to_find_records(spark, tmp_path, small_blocks):
    write(tmp_path / "a.csv", ("id", "v"), [(str(i), "two\nlines") for i in range(50)])
    plan = records(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Window" in step and "place#" in step]
