"""The command-line runner lists jobs, prints a result and writes one."""

from stationkit.__main__ import main
from stationkit.plans.catalog import JOBS


def test_list(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_show_and_write(spark, data_root, scratch, capsys):
    folder = f"{data_root}/sf0.001"
    assert main(["wmo_id_counts", folder, "--show", "3"]) == 0
    assert "n_stations" in capsys.readouterr().out
    out = f"{scratch}/counts"
    assert main(["southern_station_count", folder, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["n_stations"]
