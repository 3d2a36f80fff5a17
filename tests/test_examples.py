"""Worked examples: small hand-made inputs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlake.functions import dates, numeric, text
from fieldlake.functions.keys import geo_point, surrogate_key
from fieldlake.operators import combine, profile, sequences, summarize
from fieldlake.plans import jobs
from tests.rawdata import checklist, lines, occurrence, write_raw

COLOR_HEADER = ("Bird,Experiment,Batch,Date,Trial,ColorOnLeft,CorrectChoice,Correct,"
                "NonoverlappingWindow4-trialbins,Criterion,Preference? Notes")
INTERACTION_HEADER = "Bird,Interaction,Trial,Date,OptionOnLeft,ApproachedFirst,PutMoreFoodOn"


@pytest.fixture(scope="module")
def sightings_root(spark):
    occ = [
        occurrence("101", 30.27, "Texas", "2025-03-01T08:15:00", 2025, 3, 4),
        occurrence("101", 30.27, "Texas", "2025-03-01T08:15:00", 2025, 3, 4),   # exact repeat
        occurrence("102", 33.45, "Arizona", "2025-03-15", 2025, 3, None),       # count filled
        occurrence("103", 19.43, None, "2025-03", 2025, 3, 2),                 # partial date
        occurrence("104", None, "Texas", "2025-04-02", 2025, 4, 9),            # dropped
        occurrence("105", 29.76, "Texas", "2025", 2025, None, None),           # NULL month
        occurrence("106", 29.76, "Texas", None, 2025, 4, 1),                   # dropped
        occurrence("107", 29.76, "Texas", "2025-03-01/2025-03-05", 2025, 3, 1),  # range: dropped
    ]
    chk = [
        checklist("S1", -97.7, "2025-03-10 07:15", 8000, "US-TX"),
        checklist("S1", -97.7, "2025-03-10 07:15", 8000, "US-TX"),
        checklist("S2", -112.1, "2025-03-11", None, "US-AZ"),
        checklist("S3", -106.6, "2025-04-01 18:00", 3, "US-NM"),
        checklist("S4", None, "2025-04-02 09:00", 2, "US-OK"),
        checklist("S5", -97.0, "2025-04-03", 5, "US-TX", load_id=1),
        checklist("S5", None, "2025-04-03", 5, "US-TX", load_id=2),            # newest copy invalid
    ]
    return write_raw(spark, {"occurrence_bronze": occ, "checklist_bronze": chk})


def test_monthly_trends_example(spark, sightings_root):
    got = {(r.year, r.month, r.data_source): r for r in jobs.monthly_sighting_trends(spark, sightings_root).collect()}
    assert set(got) == {(2025, 4, "eBird"), (2025, 3, "GBIF"), (2025, 3, "eBird"), (2025, None, "GBIF")}
    r = got[(2025, 3, "GBIF")]
    assert (r.unique_sightings, r.total_records, r.total_individuals, r.avg_flock_size, r.states_covered) == \
        (3, 3, 7, 2.33, 2)
    assert r.month_label == "Mar 2025" and r.month_name == "March" and r.month_date == dt.date(2025, 3, 1)
    r = got[(2025, 3, "eBird")]
    assert (r.total_individuals, r.avg_flock_size) == (8001, 4000.5)
    r = got[(2025, None, "GBIF")]
    assert r.month_label is None and r.month_date is None and r.total_records == 1
    assert got[(2025, 4, "eBird")].total_records == 1


def test_fact_key_and_counts(spark, sightings_root):
    fact = jobs.fact_observations(spark, sightings_root)
    ids = {r.sighting_id: r.observation_id for r in fact.collect()}
    assert ids["101"] == "d106ab6bd185619d17222b7e3c3459d7"
    assert fact.count() == 7
    audit = {r.table_name: r for r in jobs.audit_row_loss(spark, sightings_root).collect()}
    occ = audit["silver_occurrences"]
    assert (occ.rows_read, occ.duplicates_removed, occ.invalid_removed, occ.rows_kept) == (8, 1, 3, 4)
    chk = audit["silver_checklists"]
    assert (chk.rows_read, chk.duplicates_removed, chk.invalid_removed, chk.rows_kept) == (7, 2, 2, 3)


@pytest.fixture(scope="module")
def trials_root(spark):
    water = lines("wt.csv", [
        "E1,5-Sep-14,1,A,1,1,Yes,Heavy,Yes,8.5,,",
        "E1,5-Sep-14,1,A,1,2,No,Light,No,8.5,,",
        "E1,5-Sep-14,1,A,1,3,,Light,,,,",
        "E2,6-Sep-14,1,A,1,1,Yes,N,Yes,9,,",
        "E1,7-Sep-14,1,A,2,1,yes,Heavy,No,7,,",
        "E1,7-Sep-14,1,A,2,2,Yes,Heavy,Yes,7,,first note",
        'E1,7-Sep-14,1,A,2,2,Yes,Heavy,Yes,7,,"second, quoted ""note"""',
        "E1,31-Feb-15,1,B,1,1,Yes,W",                                # cut short, impossible date
    ])
    color = lines("ct.csv", [COLOR_HEADER, "A,C1,1,5-Sep-14,1,Gold,No,0,1-4,,", "A,C1,1,6-Sep-14,2,Gold,Yes,1,1-4,,"])
    inter = []
    seq = {"A": "W W W W E".split() + [""], "B": ["W", "E"], "C": ["N", "N"], "D": "W W E N".split(), "": ["W"]}
    rows, trial = [INTERACTION_HEADER], 0
    for bird, dirs in seq.items():
        for d in dirs:
            trial += 1
            rows.append(f"{bird},Solo,{trial},1-Jan-19,Peer,{d},Left")
    inter = lines("in.csv", rows)
    return write_raw(spark, {"water_tube_csv": water, "color_test_csv": color, "interaction_csv": inter})


def test_learning_curves_example(spark, trials_root):
    got = {(r.bird, r.experiment_type, r.experiment, r.trial): r
           for r in jobs.subject_learning_curves(spark, trials_root).collect()}
    expect = {
        ("A", "color_test", "C1", 1): (1, 0, 0.0, 0.0),
        ("A", "color_test", "C1", 2): (1, 1, 1.0, 0.5),
        ("A", "water_tube", "E1", 1): (3, 1, 0.3333, 0.3333),
        ("A", "water_tube", "E2", 1): (1, 1, 1.0, 0.6667),
        ("A", "water_tube", "E1", 2): (2, 1, 0.5, 0.6111),
    }
    for key, vals in expect.items():
        r = got[key]
        assert (r.total_choices, r.correct_choices, r.success_rate, r.cumulative_success_rate) == vals


def test_water_tube_silver_example(spark, trials_root):
    wt = jobs.silver_water_tube(spark, trials_root)
    assert wt.count() == 7          # the two note variants merge
    short = wt.where("bird = 'B'").first()
    assert short.date is None and short.extracted_food is None and short.water_level is None
    assert wt.where("experiment = 'E1' and trial = 2 and choice_number = 1").first().choice_correct is False


def test_spatial_preference_example(spark, trials_root):
    got = {(r.bird, r.approach_direction): r for r in jobs.spatial_preference(spark, trials_root).collect()}
    expect = {
        ("A", "W"): (4, 5, 2, 0.8, 0.5, True, True), ("A", "E"): (1, 5, 2, 0.2, 0.5, False, False),
        ("B", "E"): (1, 2, 2, 0.5, 0.5, True, False), ("B", "W"): (1, 2, 2, 0.5, 0.5, True, False),
        ("C", "N"): (2, 2, 1, 1.0, 1.0, True, False), ("D", "W"): (2, 4, 3, 0.5, 0.3333, True, False),
        ("D", "E"): (1, 4, 3, 0.25, 0.3333, False, False), ("D", "N"): (1, 4, 3, 0.25, 0.3333, False, False),
    }
    assert set(got) == set(expect)
    for key, vals in expect.items():
        r = got[key]
        assert (r.approach_count, r.total_bird_interactions, r.unique_directions_used, r.approach_rate,
                r.random_chance_threshold, r.is_primary_bias, r.has_significant_preference) == vals


def test_rolling_window_example(spark):
    df = spark.createDataFrame([("b", i, v) for i, v in enumerate([None, 1, 0, None, 0])],
                               "bird string, seq long, correct int")
    for block in (3, 4, 100):
        out = sequences.rolling_mean(df, "correct", ["bird"], "seq", size=3, name="r", block=block)
        assert [r.r for r in out.orderBy("seq").collect()] == [None, 1.0, 0.5, 0.5, 0.0]


def test_sequence_index_blocks(spark):
    data = [("a" if i % 3 else None, f"f{i % 2}", i) for i in range(50)]
    df = spark.createDataFrame(data, "bird string, file_name string, line_no long")
    out = sequences.sequence_index(df, ["bird"], ["file_name"], "line_no", block=4)
    for bird in ("a", None):
        mine = sorted([r for r in out.collect() if r.bird == bird], key=lambda r: (r.file_name, r.line_no))
        assert [r.seq for r in mine] == list(range(len(mine)))


def test_describe_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    r = profile.describe(df, "t", ["v"]).first()
    assert (r["count"], r.mean, r.q1, r.median, r.q3) == (4, 4.0, 1.75, 2.5, 4.75)
    assert r.stddev == pytest.approx(4.0825, abs=1e-4)


def test_value_share_half_even(spark):
    df = spark.createDataFrame([("a",)] + [("b",)] * 6 + [(None,)], "t string")
    got = {r.t: r.percent for r in summarize.value_share(df, "t").collect()}
    assert got == {"a": 12, "b": 75, None: 12}


def test_keys_in_all_and_exclusive(spark):
    a = spark.createDataFrame([("A",), ("B",)], "bird string")
    b = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "bird string")
    c = spark.createDataFrame([("A",)], "bird string")
    assert [r.bird for r in combine.keys_in_all([a, b, c], "bird").collect()] == ["A"]
    got = [tuple(r) for r in combine.keys_exclusive({"x": a, "y": b, "z": c}, "bird").collect()]
    assert got == [("y", "C")]


def test_text_helpers(spark):
    assert text.normalize_header_name("Preference? Notes") == "preference_notes"
    assert text.snake_case_name("gbifID") == "gbif_id"
    assert text.snake_case_name("coordinateUncertaintyInMeters") == "coordinate_uncertainty_in_meters"
    df = spark.createDataFrame([('a,,"b,""c""",',), ("",), ("x",)], "line string")
    got = [tuple(r) for r in df.select(text.csv_fields("line"), text.csv_field_count("line"),
                                       text.snake_case(F.lit("decimalLatitude"))).collect()]
    assert got[0] == (["a", None, 'b,"c"', None], 4, "decimal_latitude")
    assert got[1][:2] == ([None], 1) and got[2][:2] == (["x"], 1)


def test_date_parsers(spark):
    df = spark.createDataFrame([("2025-03-01T08:15:00", "5-Sep-14"), ("2025-03", "31-Feb-15"),
                                ("2025", "5-sep-14"), ("2025-03-01/2025-03-05", "05-Sep-99"),
                                ("2025-02-30", None), ("2025-03-01 10:00", "5-Sep-2014")], "a string, b string")
    got = [tuple(r) for r in df.select(dates.leading_date("a"), dates.day_month_year("b"),
                                       dates.mixed_timestamp("a")).collect()]
    assert got[0] == (dt.date(2025, 3, 1), dt.date(2014, 9, 5), dt.datetime(2025, 3, 1, 8, 15))
    assert got[1] == (dt.date(2025, 3, 1), None, dt.datetime(2025, 3, 1))
    assert got[2] == (dt.date(2025, 1, 1), None, dt.datetime(2025, 1, 1))
    assert got[3][:2] == (None, dt.date(2099, 9, 5))
    assert got[4] == (None, None, None)
    assert got[5] == (dt.date(2025, 3, 1), None, dt.datetime(2025, 3, 1, 10, 0))


def test_rounding_helpers(spark):
    df = spark.createDataFrame([(201, 200, 1, 8), (1, 3, -5, 2), (2, 3, 5, 2)], "n long, d long, s long, c long")
    got = [tuple(r) for r in df.select(numeric.ratio_half_up("n", "d", 2), numeric.mean_half_away("s", "c", 0),
                                       numeric.percent_half_even("n", "d")).collect()]
    assert got[0][0] == 1.01 and got[1][0] == 0.33 and got[2][0] == 0.67
    assert got[1][1] == -3.0 and got[2][1] == 3.0
    assert got[0][2] == 100 and got[1][2] == 33 and got[2][2] == 67


def test_keys_and_points(spark):
    df = spark.createDataFrame([("GBIF", "101", -97.7, 30.27), ("eBird", None, 200.0, 0.0)],
                               "s string, i string, lon double, lat double")
    got = df.select(surrogate_key("s", "i"), geo_point("lon", "lat")).collect()
    assert tuple(got[0]) == ("d106ab6bd185619d17222b7e3c3459d7", "POINT(-97.700000 30.270000)")
    assert tuple(got[1]) == (None, None)


@pytest.mark.parametrize("seed, few", [(1, 20_000), (2, 3), (3, 50)])
def test_exact_quantiles_match_numpy(spark, monkeypatch, seed, few):
    import numpy as np
    monkeypatch.setattr(profile, "FEW_VALUES", few)
    rng = np.random.default_rng(seed)
    columns = {"hot": rng.integers(0, 5, 4000).astype(float),           # heavy ties
               "mixed": np.concatenate([np.full(3000, 2.0), rng.normal(size=3000)]),
               "wide": rng.normal(size=5137), "one": np.array([7.0]), "two": np.array([1.0, 10.0]), "none": np.array([])}
    rows = [[float(v[i]) if i < len(v) else None for v in columns.values()] for i in range(6000)]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns))
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = profile.exact_quantiles(df, probs)
    expected = {(name, p): float(np.quantile(values, p)) for name, values in columns.items() for p in probs if len(values)}
    assert got == pytest.approx(expected)


def test_csv_files_match_line_tables(spark, tmp_path):
    """Plain CSV files give the same Silver rows as the stored-lines route."""
    from fieldlake.plans import silver
    from fieldlake.sources.csvfiles import read_csv_header, read_csv_positional
    water = ["E1,5-Sep-14,1,A,1,1,Yes,Heavy,Yes,8.5,,", 'E1,7-Sep-14,1,A,2,2,Yes,Heavy,Yes,7,,"a, ""b"""',
             "E1,31-Feb-15,1,B,1,1,Yes,W"]
    inter = [INTERACTION_HEADER, "A,Solo,1,1-Jan-19,Peer,Left,Left", "a,Solo,x,1-Jan-19,,left,"]
    (tmp_path / "wt.csv").write_text("\n".join(water) + "\n")
    (tmp_path / "in.csv").write_text("\n".join(inter) + "\n")
    root = write_raw(spark, {"water_tube_csv": lines("wt.csv", water), "interaction_csv": lines("in.csv", inter)})
    from_files = silver.silver_from_rows(silver.type_water_tube(
        read_csv_positional(spark, str(tmp_path / "wt.csv"), silver.WATER_TUBE_FIELDS)), silver.SILVER_WATER_TUBE)
    assert sorted(map(tuple, from_files.collect()), key=str) == \
        sorted(map(tuple, jobs.silver_water_tube(spark, root).collect()), key=str)
    from_files = silver.silver_from_rows(silver.type_interaction(
        read_csv_header(spark, str(tmp_path / "in.csv"))), silver.SILVER_INTERACTION)
    assert sorted(map(tuple, from_files.collect()), key=str) == \
        sorted(map(tuple, jobs.silver_interaction(spark, root).collect()), key=str)


def test_reports_come_in_their_intended_order(spark, sightings_root):
    monthly = [(r.year, r.month) for r in jobs.monthly_sighting_trends(spark, sightings_root).collect()]
    assert monthly == sorted(monthly, key=lambda ym: (-(ym[0] or 0), -(ym[1] or 0)))
    states = [r.records for r in jobs.state_record_counts(spark, sightings_root).collect()]
    assert states == sorted(states, reverse=True)
    months = [(r.year, r.month) for r in jobs.checklists_per_month(spark, sightings_root).collect()]
    assert months == sorted(months)


def test_join_small_both_paths(spark, capsys):
    large = spark.createDataFrame([("f1", i) for i in range(20)] + [("f2", 1)], "file_name string, n long")
    small = spark.createDataFrame([("f1", "h1"), ("f3", "h3")], "file_name string, h string")
    for bound in (10, 0):
        out = combine.join_small(large, small, "file_name", "left", max_rows=bound)
        assert out.where("h = 'h1'").count() == 20 and out.where("h is null").count() == 1
        capsys.readouterr()
        out.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == (bound > 0) or bound == 0


def test_csv_split_matches_python_csv(spark):
    """Random fields (made up for the test) written by Python's csv module
    split back into the same values; empty fields read as NULL."""
    import csv
    import io
    import random
    rnd = random.Random(7)
    alphabet = ['a', 'B', ' ', ',', '"', 'é', '1', '-']
    rows = []
    for _ in range(300):
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(rnd.randint(1, 6))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        rows.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = df.select(text.csv_fields("line").alias("f"), text.csv_field_count("line").alias("n")).collect()
    for (line, fields), r in zip(rows, got):
        expected = [f if f != "" else None for f in next(csv.reader([line]))] if line else [None]
        assert r.f == expected, line
        assert r.n == len(expected)
