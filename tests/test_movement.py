"""Spread, matches across feeds and trial days on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from fieldlake.plans import jobs
from tests.rawdata import checklist, lines, occurrence, write_raw


def test_spread_and_matches_cross_the_date_line(spark):
    occ = [
        occurrence("1", 10.5, "A", "2020-05-01", 2020, 5, 1, lon=179.99),
        occurrence("2", 10.5, "A", "2020-05-01", 2020, 5, 1, lon=179.99),    # same point, larger id
        occurrence("3", 10.5, "A", "2020-05", 2020, 5, 1, lon=179.99),       # only a month: no match
        occurrence("4", 50.0, "A", "2022-05-01", 2022, 5, 1, lon=20.0),
        occurrence("5", 0.0, "A", "2019-05-01", 2019, 5, 1, lon=0.0),        # no position
    ]
    occ = [(*r[:16], 1 if r[0] != "3" else None, *r[17:]) for r in occ]      # the day field
    chk = [
        checklist("S1", -179.99, "2020-05-01 07:15", 1, "US-TX", lat=10.5),  # 2.19 km away
        checklist("S2", -179.0, "2020-05-01 07:15", 1, "US-TX", lat=10.5),   # too far
        checklist("S3", 180.0, "2021-05-01 07:15", 1, "US-TX", lat=9.5),
    ]
    root = write_raw(spark, {"occurrence_bronze": occ, "checklist_bronze": chk})
    match, = jobs.cross_source_matches(spark, root).collect()
    assert (match.checklist_id, match.matches, match.nearest_gbif_id) == ("S1", 2, 1)
    assert abs(match.distance_km - 2.187) < 0.001
    cells = {(r.lat_cell, r.lng_cell): (r.sightings, r.first_year, r.last_year, r.years_occupied, r.arrival)
             for r in jobs.range_spread_map(spark, root).collect()}
    assert cells == {(10, 179): (3, 2020, 2020, 1, "core"), (10, -180): (1, 2020, 2020, 1, "core"),
                     (10, -179): (1, 2020, 2020, 1, "core"), (9, -180): (1, 2021, 2021, 1, "spread"),
                     (50, 20): (1, 2022, 2022, 1, "jump")}


def test_breaks_between_trial_days(spark):
    header = "Bird,Interaction,Trial,Date,OptionOnLeft,ApproachedFirst,PutMoreFoodOn"
    rows = [f"{bird},Solo,{i},{day}-Mar-19,Peer,Left,Left" for i, (bird, day) in
            enumerate([("Kea", 1), ("Kea", 1), ("Kea", 5), ("", 5)])]
    root = write_raw(spark, {"interaction_csv": lines("in.csv", [header, *rows])})
    got = sorted(map(tuple, jobs.bird_session_history(spark, root).collect()), key=lambda r: r[2])
    assert got == [("Kea", "interaction", dt.date(2019, 3, 1), 2, None, None, None),
                   ("Kea", "interaction", dt.date(2019, 3, 5), 1, None, None, 4)]
