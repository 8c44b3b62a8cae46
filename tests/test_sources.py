import datetime as dt

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from quarry.sources import tables as st

SCHEMA = StructType([StructField("at", TimestampNTZType()), StructField("name", StringType()), StructField("n", IntegerType()),
                     StructField("share", DoubleType())])


def test_files_with_differing_headers(spark, tmp_path):
    (tmp_path / "2020-01-01.csv").write_text("n,name,extra\n1,\"a, b\",x\n,c,\n")
    (tmp_path / "2020-01-02.csv").write_text("﻿at,share,name,n\n2020-01-02T03:04:05.000006,0.5,d,7\n")
    (tmp_path / "2020-01-03.csv").write_text("n,name,extra\n")
    day = dt.date(2020, 1, 1)
    got = st.read_daily_files(spark, str(tmp_path), SCHEMA)
    assert got.columns == ["file_date", "at", "name", "n", "share"]
    assert sorted(map(tuple, got.collect()), key=str) == [
        (day, None, "a, b", 1, None), (day, None, "c", None, None),
        (dt.date(2020, 1, 2), dt.datetime(2020, 1, 2, 3, 4, 5, 6), "d", 7, 0.5)]


def test_written_files_read_back(spark, tmp_path):
    rows = [(dt.datetime(2021, 5, 6, 7, 8, 9, 123456), "x;y", 1, 0.1), (None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    st.write_csv(frame, str(tmp_path / "out"), sep=";")
    got = st.read_csv(spark, str(tmp_path / "out"), SCHEMA, sep=";").drop("_source_file")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_prepared_table_is_written_once(spark, tmp_path):
    path = str(tmp_path / "kept")
    assert st.materialize(spark.range(3), path).count() == 3
    assert st.materialize(spark.range(5), path).count() == 3
