"""Loading headed CSV files and merging deliveries; all strikes are made up."""

from datetime import datetime

import pytest

from fulgur.schema import STRIKE_COLUMNS, STRIKE_SCHEMA
from fulgur.sources.deliveries import merge_delivery, start_table, stored_strikes
from fulgur.sources.strike_files import load_strike_files, read_strike_files, write_strike_files
from fulgur.sources.strikes import clean_strikes


def strike(key, row, site="Nice", day=datetime(2020, 5, 1, 12, 0, 0, 123456), **other):
    row = {"lightning_id": key, "lightning_airport_id": row, "airport_alert_id": 3, "date": day, "lon": 7.1 + 1 / 3, "lat": 43.6,
           "airport": site, "dist": 5.25, "azimuth": 1e-7, "amplitude": -12.5, "maxis": None, "icloud": False,
           "is_last_lightning_cloud_ground": None} | other
    return tuple(row[c] for c in STRIKE_COLUMNS)


SITES = ["Nice", " Bron, Lyon ", 'Say "Roissy"', "", "two\nlines", "end\r", "a\r\nb", "back\\slash\\", '"', "札幌", "#1", "\\\"", "null", "\t"]


def test_files_come_back_as_written(spark, tmp_path):
    strikes = spark.createDataFrame([strike(k, k, site, amplitude=None if k % 2 else 0.1 * k) for k, site in enumerate(SITES)], STRIKE_SCHEMA)
    write_strike_files(strikes.filter("lightning_id < 5").coalesce(1), str(tmp_path / "in"))
    write_strike_files(strikes.filter("lightning_id >= 5").coalesce(1), str(tmp_path / "in"), STRIKE_COLUMNS[::-1])
    got = load_strike_files(spark, str(tmp_path / "in"), str(tmp_path / "table")).collect()
    assert sorted(map(str, got)) == sorted(map(str, strikes.collect()))
    assert (tmp_path / "table" / "year=2020").exists()


def test_layouts_and_missing_columns(spark, tmp_path):
    names = "lightning_id,date,airport,dist,azimuth,amplitude,icloud,lon,lat"
    (tmp_path / "a.csv").write_text(f"extra,{names}\nx,1,2020-01-01T00:00:00Z,Nice,1,2,,true,7,43\n")
    row = read_strike_files(spark, str(tmp_path)).collect()[0]
    assert (row.lightning_id, row.airport, row.amplitude, row.icloud, row.maxis) == (1, "Nice", None, True, None)
    (tmp_path / "b.csv").write_text("lightning_id,date,airport,Dist,azimuth,amplitude,icloud,lon,lat\n")
    with pytest.raises(ValueError, match=r"b\.csv.*'dist'"):
        read_strike_files(spark, str(tmp_path))


def test_merges_touch_only_changed_years(spark, tmp_path):
    table = str(tmp_path / "table")
    start_table(spark, table)
    new_year = datetime(2021, 1, 1)
    first = [strike(1, 10), strike(1, 10), strike(2, 20), strike(3, 30, day=datetime(2019, 7, 1)), strike(3, 31, "Lyon", datetime(2019, 7, 1))]
    second = [strike(1, 9, dist=1.0), strike(2, 21, day=new_year), strike(2, 22, day=new_year, dist=9.0), strike(4, None, day=new_year)]
    frames = [spark.createDataFrame(x, STRIKE_SCHEMA) for x in (first, second)]
    assert merge_delivery(spark, table, frames[0]) == {"rows": 5, "added": 4, "replaced": 0, "years_touched": 2}
    untouched = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "table" / "year=2019").iterdir()}
    assert merge_delivery(spark, table, frames[1]) == {"rows": 4, "added": 1, "replaced": 1, "years_touched": 2}
    assert untouched == {p.name: p.stat().st_mtime_ns for p in (tmp_path / "table" / "year=2019").iterdir()}
    for frame, n in zip(frames, (5, 4)):
        assert merge_delivery(spark, table, frame) == {"rows": n, "added": 0, "replaced": 0, "years_touched": 0}
    rows = lambda t: sorted(map(str, t.select(*STRIKE_COLUMNS).collect()))
    assert rows(stored_strikes(spark, table)) == rows(clean_strikes(frames[0].unionByName(frames[1])))
    # The only strike of a year moves to another one.
    assert merge_delivery(spark, table, spark.createDataFrame(
        [strike(1, 50, day=new_year)], STRIKE_SCHEMA)) == {"rows": 1, "added": 0, "replaced": 1, "years_touched": 2}
    assert {r.year for r in stored_strikes(spark, table).collect()} == {2019, 2021}
