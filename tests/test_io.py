"""Sources and sinks: round trips, reruns and restarts on small rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from listpanel.operators.best import best_per_key
from listpanel.sources.ingest import ingest_patient_list, read_published, read_quarantine
from listpanel.sources.jdbc import jdbc_scan
from listpanel.sources.schemas import AREA_CROSSWALK, PATIENT_LIST, PRACTICE_CATCHMENT
from listpanel.sources.tables import SchemaError, conform
from listpanel.sources.text import read_headed_csv, repair_name
from listpanel.sources.upsert import current_rows, merge_delivery, read_current
from listpanel.streaming.catchment_totals import current_totals, run_totals_stream
from listpanel.streaming.delivery_pairs import complete_pairs, run_pairs_stream
from tests.conftest import assert_same_rows

T = dt.datetime
D = dt.date


def raw_patients(spark):
    rows = [
        ("A1", D(2025, 10, 1), "5", "Male ", 10, T(2025, 10, 5)),
        ("A1", D(2025, 10, 1), "5", "Male ", 10, T(2025, 10, 5)),  # repeated row, kept twice
        ("A1", D(2025, 10, 1), None, "Unknown", 3, T(2025, 10, 5)),
        ("A1", D(2025, 10, 1), "95+", "female", 2, T(2025, 10, 5)),
        ("A1", D(2025, 11, 1), "95", "Male", 1, T(2025, 11, 5)),  # only '95+' is valid at the top
        ("B1", D(2025, 11, 1), "4.5", "Male", 1, T(2025, 11, 5)),
        ("B1", D(2025, 11, 1), "7", None, 1, T(2025, 11, 5)),
        ("B1", D(2025, 11, 1), "7", "Male", -1, T(2025, 11, 5)),
        (None, D(2025, 11, 1), "7", "Male", 1, T(2025, 11, 5)),
    ]
    return spark.createDataFrame(rows, PATIENT_LIST).withColumn("extra", F.lit("x"))


def test_ingest_quarantines_and_reruns_to_same_table(spark, tmp_path):
    raw = raw_patients(spark)
    table = str(tmp_path / "t")
    ingest_patient_list(raw, table, "october")
    first = read_published(spark, table, PATIENT_LIST).collect()
    assert sorted(r.SEX for r in first) == ["Male ", "Male ", "Unknown", "female"]
    assert first[0].asDict().keys() == {*PATIENT_LIST.names, "extra"}
    reasons = ["missing GP_Practice_Code", "missing SEX", "negative Size", "unreadable Age", "unreadable Age"]
    assert sorted(r.reason for r in read_quarantine(spark, table).collect()) == reasons
    ingest_patient_list(raw, table, "october")
    assert_same_rows([tuple(r) for r in read_published(spark, table, PATIENT_LIST).collect()], [tuple(r) for r in first])
    assert sorted(r.reason for r in read_quarantine(spark, table).collect()) == reasons


def test_late_and_corrected_deliveries_keep_the_rows_of_others(spark, tmp_path):
    table = str(tmp_path / "t")

    def load(delivery, *rows):
        made = [("A1", D(2025, 10, 1), age, "Male", size, T(2025, 10, 5)) for age, size in rows]
        ingest_patient_list(spark.createDataFrame(made, PATIENT_LIST), table, delivery)
        return sorted(r.Size for r in read_published(spark, table, PATIENT_LIST).collect()), read_quarantine(spark, table).count()

    assert load("first", ("5", 1), ("bad", 2)) == ([1], 1)
    assert load("late", ("5", 10)) == ([1, 10], 1)
    assert load("late", ("5", 10)) == ([1, 10], 1)
    assert load("first", ("5", 1), ("6", 2)) == ([1, 2, 10], 0)


def test_a_stopped_load_is_repeated(spark, tmp_path):
    table = str(tmp_path / "t")
    old, new = (spark.createDataFrame([("A1", D(2025, 10, 1), "5", "Male", n, T(2025, 10, 5))], PATIENT_LIST) for n in (3, 4))
    ingest_patient_list(old, table, "kept")
    ingest_patient_list(old, table, "corrected")
    broken = new.withColumn("Size", F.when(F.col("Size") > 0, F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        ingest_patient_list(broken, table, "corrected")
    assert {r.Size for r in read_published(spark, table, PATIENT_LIST).collect()} == {3}
    ingest_patient_list(new, table, "corrected")
    assert sorted(r.Size for r in read_published(spark, table, PATIENT_LIST).collect()) == [3, 4]
    # The replaced rows are in no file that a reader opens.
    assert sum(spark.read.parquet(f).count() for f in read_published(spark, table, PATIENT_LIST).inputFiles()) == 2


def test_latest_load_wins_across_a_clock_change(spark):
    """On 29 March 2026 London clocks skip from 01:00 to 02:00, so 01:30 has no place of its own there."""
    rows = [("A1", "2026-03-29 01:30:00", 1), ("A1", "2026-03-29 02:15:00", 2)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame(rows, "k string, at string, Size long").withColumn("Load_Ts", F.col("at").cast("timestamp_ntz"))
        assert best_per_key(df.drop("at"), ["k"], [("Load_Ts", True)]).first().Size == 2
        full = df.select(F.col("k").alias("GP_Practice_Code"), F.lit(D(2026, 3, 1)).alias("Effective_Snapshot_Date"), F.lit("5").alias("Age"),
                         F.lit("Male").alias("SEX"), "Size", "Load_Ts")
        assert current_rows(full).first().Size == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_conform_reports_missing_columns(spark):
    df = spark.createDataFrame([("A1",)], "GP_Practice_Code string")
    with pytest.raises(SchemaError):
        conform(df, PATIENT_LIST)


def test_upsert_batches_in_any_split_and_reapplied(spark, tmp_path):
    rows = [
        ("A1", D(2025, 10, 1), "5", "Male", 10, T(2025, 10, 5)),
        ("A1", D(2025, 10, 1), "5", "Male", 12, T(2025, 12, 5)),
        ("A1", D(2025, 10, 1), "5", "MALE", 7, T(2025, 10, 5)),
        ("A1", D(2025, 10, 1), None, "Male", 1, T(2025, 10, 5)),
        ("A1", D(2025, 10, 1), None, "Male", 4, T(2025, 10, 5)),  # same key and load time: larger size wins
        ("B1", D(2025, 11, 1), "5", "Male", 3, T(2025, 11, 5)),
    ]
    df = spark.createDataFrame(rows, PATIENT_LIST)
    expected = [("A1", D(2025, 10, 1), "5", "Male", 12, T(2025, 12, 5)),
                ("A1", D(2025, 10, 1), "5", "MALE", 7, T(2025, 10, 5)),
                ("A1", D(2025, 10, 1), None, "Male", 4, T(2025, 10, 5)),
                ("B1", D(2025, 11, 1), "5", "Male", 3, T(2025, 11, 5))]
    target = str(tmp_path / "target")
    early = df.where(F.col("Load_Ts") < F.lit(T(2025, 11, 1)))
    late = df.where(F.col("Load_Ts") >= F.lit(T(2025, 11, 1)))
    merge_delivery(late, target, "late")
    merge_delivery(early, target, "early")
    merge_delivery(late, target, "late")
    assert_same_rows([tuple(r) for r in read_current(spark, target).collect()], expected)
    other = str(tmp_path / "other")
    merge_delivery(df, other, "all")
    assert_same_rows([tuple(r) for r in read_current(spark, other).collect()], expected)


def test_merged_table_is_read_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("listpanel.session.TASK_ROWS", 2)
    rows = [(f"A{i}", D(2025, 10, 1), "5", "Male", i, T(2025, 10, 5)) for i in range(40)]
    target = str(tmp_path / "target")
    merge_delivery(spark.createDataFrame(rows, PATIENT_LIST), target, "all")
    current = read_current(spark, target)
    assert current.rdd.getNumPartitions() == 20
    assert_same_rows([tuple(r) for r in current.collect()], rows)


def test_csv_round_trip_repairs_names_and_reads_missing(spark, tmp_path):
    path = tmp_path / "lookup"
    path.mkdir()
    (path / "part1.csv").write_text("LSOA11CD,LSOA21CD,LSOA21NM,CHGIND\nE0101, E0201 ,Name one,U\nE0102,E0202,NA,\n", encoding="utf-8")
    (path / "part2.csv").write_text("LSOA11CD,LSOA21CD,LSOA21NM,CHGIND\nE0103,E0203,\"Name, three\",S\n", encoding="utf-8")
    got = read_headed_csv(spark, str(path), AREA_CROSSWALK).collect()
    assert_same_rows([tuple(r) for r in got], [("E0101", " E0201 ", "Name one", "U"), ("E0102", "E0202", None, None),
                                               ("E0103", "E0203", "Name, three", "S")])
    assert repair_name("Practice.Code") == "Practice_Code" and repair_name("Sub ICB Name") == "Sub_ICB_Name"


def test_stream_totals_resume_without_double_counting(spark, tmp_path):
    rows = [("P1", "E1", "Male", D(2025, 10, 1), 3, T(2025, 10, 5)), ("P1", "E2", "Male", D(2025, 10, 1), 4, T(2025, 10, 6)),
            ("P2", "E1", "Female", D(2025, 10, 1), 5, T(2025, 10, 6))]
    late = [("P1", "E1", "Male", D(2025, 10, 1), 3, T(2026, 5, 1)), ("P1", "E3", "Female", D(2024, 10, 1), 2, T(2026, 5, 2))]
    source, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    spark.createDataFrame(rows, PRACTICE_CATCHMENT).coalesce(1).write.parquet(source + "/a")
    glob = source + "/*"
    run_totals_stream(spark, glob, sink, ckpt, files_per_batch=1)
    spark.createDataFrame(late, PRACTICE_CATCHMENT).coalesce(1).write.parquet(source + "/b")
    run_totals_stream(spark, glob, sink, ckpt, files_per_batch=1)
    run_totals_stream(spark, glob, sink, ckpt, files_per_batch=1)
    got = [tuple(r) for r in current_totals(spark, sink).collect()]
    want = [("P1", D(2025, 10, 1), 10, 3, T(2026, 5, 1)), ("P2", D(2025, 10, 1), 5, 1, T(2025, 10, 6)),
            ("P1", D(2024, 10, 1), 2, 1, T(2026, 5, 2))]
    assert_same_rows(got, want)
    # The whole backlog in the default batch size gives the same totals.
    one_sink, one_ckpt = str(tmp_path / "sink1"), str(tmp_path / "ckpt1")
    run_totals_stream(spark, glob, one_sink, one_ckpt)
    assert_same_rows([tuple(r) for r in current_totals(spark, one_sink).collect()], want)


def _state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "state", "0")))


def test_totals_state_keeps_few_partitions_in_a_session_with_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("listpanel.streaming.state.STATE_PARTITIONS", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(f"P{i}", "E1", "Male", D(2025, 10, 1), i, T(2025, 10, 5)) for i in range(9)]
    source, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    spark.createDataFrame(rows, PRACTICE_CATCHMENT).write.parquet(source)
    run_totals_stream(spark, source, sink, ckpt)
    assert _state_partitions(ckpt) == 2 < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_same_rows([tuple(r) for r in current_totals(spark, sink).collect()], [(p, d, n, 1, t) for p, _, _, d, n, t in rows])


def test_pairs_state_keeps_few_partitions_in_a_session_with_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("listpanel.streaming.state.STATE_PARTITIONS", 2)
    day, load = D(2025, 10, 1), T(2025, 10, 5)
    lists, areas, sink, ckpt = (str(tmp_path / n) for n in ("lists", "areas", "sink", "ckpt"))
    spark.createDataFrame([(f"P{i}", day, "5", "Male", 1, load) for i in range(9)], PATIENT_LIST).write.parquet(lists)
    spark.createDataFrame([(f"P{i}", "E1", "Male", day, 1, load) for i in range(9)], PRACTICE_CATCHMENT).write.parquet(areas)
    run_pairs_stream(spark, lists, areas, sink, ckpt)
    assert _state_partitions(ckpt) == 2
    assert_same_rows([tuple(r) for r in complete_pairs(spark, sink).collect()], [(f"P{i}", day, load, load, load) for i in range(9)])


def test_delivery_pairs_wait_for_the_late_side(spark, tmp_path):
    october, november = D(2025, 10, 1), D(2025, 11, 1)
    lists, areas, sink, ckpt = (str(tmp_path / n) for n in ("lists", "areas", "sink", "ckpt"))

    def deliver(folder, name, *rows):
        if folder == lists:
            df = spark.createDataFrame([(p, d, "5", "Male", 1, t) for p, d, t in rows], PATIENT_LIST)
        else:
            df = spark.createDataFrame([(p, "E1", "Male", d, 1, t) for p, d, t in rows], PRACTICE_CATCHMENT)
        df.coalesce(1).write.parquet(f"{folder}/{name}")

    def pairs(files=1):
        run_pairs_stream(spark, lists + "/*", areas + "/*", sink, ckpt, files_per_batch=files)
        return sorted(tuple(r) for r in complete_pairs(spark, sink).collect())

    deliver(lists, "a", ("A", october, T(2025, 10, 5)), ("A", october, T(2025, 10, 5)), ("B", october, T(2025, 10, 5)))
    deliver(areas, "a", ("C", october, T(2025, 10, 6)))
    assert pairs() == []
    deliver(areas, "b", ("A", october, T(2031, 1, 1)), ("A", november, T(2025, 11, 1)))
    first = ("A", october, T(2025, 10, 5), T(2031, 1, 1), T(2031, 1, 1))
    assert pairs() == [first] == pairs()
    deliver(lists, "b", ("C", october, T(2025, 10, 7)), ("A", october, T(2025, 10, 4)))
    want = [("A", october, T(2025, 10, 4), *first[3:]), ("C", october, T(2025, 10, 7), T(2025, 10, 6), T(2025, 10, 7))]
    assert pairs() == want
    sink, ckpt = sink + "2", ckpt + "2"
    assert pairs(files=100) == want


def test_jdbc_scan_checks_its_options(spark):
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none", table="t", partition_column="id")


def _local(path):
    return "/" + path.removeprefix("file:").lstrip("/")


def _written_under(df, folder, partition):
    files = df.inputFiles()
    assert files, "the job returned no written files"
    assert all(_local(f).startswith(_local(folder)) for f in files)
    assert all(f"/{partition}=" in f for f in files)


def test_practice_stats_and_scores_are_written_tables(spark):
    from listpanel.plans import attribution, demographics
    from tests.conftest import tables_dir

    folder = spark.sparkContext.getCheckpointDir()
    sf = tables_dir("sf0.001")
    stats = demographics.practice_monthly_stats(spark, sf)
    _written_under(stats, folder, "Period")
    scores = attribution.practice_score_table(spark, sf)
    _written_under(scores, folder, "YEAR")
    fresh = attribution.practice_deprivation(spark, sf)
    assert [(f.name, f.dataType) for f in scores.schema] == [(f.name, f.dataType) for f in fresh.schema]
    assert_same_rows(scores.collect(), attribution.practice_deprivation(spark, sf).collect())


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, context_dir, conf):
        self.sparkContext = _Context(context_dir)
        self.conf = _Conf(conf)


def test_shared_dir_comes_from_the_context_or_the_session_setting():
    from listpanel.session import shared_dir

    assert shared_dir(_Session("file:/shared/a", {"spark.checkpoint.dir": "/shared/b"})) == "file:/shared/a"
    named_only = _Session(None, {"spark.checkpoint.dir": "/shared/b"})
    assert shared_dir(named_only) == "file:/shared/b"
    assert named_only.sparkContext.getCheckpointDir() == "file:/shared/b"
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, {}))


def test_read_written_keeps_types_without_partition_inference(spark, tmp_path):
    from listpanel.sources.sinks import read_written, write_table

    df = spark.createDataFrame([(D(2025, 10, 1), 2020, "a", 1), (D(2025, 11, 1), 2021, None, 2)],
                               "Period date, YEAR int, name string, n bigint")
    path = str(tmp_path / "t")
    write_table(df, path, partition_by=["Period", "YEAR"])
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        back = read_written(spark, path, df.schema)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
    finally:
        spark.conf.set(key, before)


def test_csv_reads_quotes_line_breaks_spaces_and_any_column_order(spark, tmp_path):
    path = tmp_path / "lookup"
    path.mkdir()
    (path / "a.csv").write_text('LSOA11CD,LSOA21CD,LSOA21NM,CHGIND\nE1, E2 ,"The ""old"", town",U\nE3,E4,"two\nlines",S\n', encoding="utf-8")
    got = [tuple(r) for r in read_headed_csv(spark, str(path), AREA_CROSSWALK).collect()]
    assert_same_rows(got, [("E1", " E2 ", 'The "old", town', "U"), ("E3", "E4", "two\nlines", "S")])
    (path / "b.csv").write_text("LSOA21CD,LSOA11CD,CHGIND,LSOA21NM\nE6,E5,U,x\n", encoding="utf-8")
    both = [tuple(r) for r in read_headed_csv(spark, str(path), AREA_CROSSWALK).collect()]
    assert_same_rows(both, [*got, ("E5", "E6", "x", "U")])
    (path / "b2.csv").write_text("", encoding="utf-8")
    # A row may say the same as the header.
    (path / "b3.csv").write_text("LSOA21CD,LSOA11CD,CHGIND,LSOA21NM\n" * 3, encoding="utf-8")
    again = [tuple(r) for r in read_headed_csv(spark, str(path), AREA_CROSSWALK).collect()]
    assert_same_rows(again, [*both, *[("LSOA11CD", "LSOA21CD", "LSOA21NM", "CHGIND")] * 2])
    (path / "c.csv").write_text("LSOA21CD,LSOA11CD,other,LSOA21NM\nE6,E5,U,x\n", encoding="utf-8")
    with pytest.raises(Exception, match="no column CHGIND"):
        read_headed_csv(spark, str(path), AREA_CROSSWALK).collect()


def test_partitioned_files_do_not_grow_with_the_tasks(spark, tmp_path):
    from listpanel.sources.sinks import write_table

    df = spark.range(4000).withColumn("part", F.col("id") % 3)
    counts = []
    for tasks in (2, 40):
        out = str(tmp_path / str(tasks))
        write_table(df.repartition(tasks), out, partition_by=["part"])
        counts.append(len(spark.read.parquet(out).inputFiles()))
    assert counts == [3, 3]
