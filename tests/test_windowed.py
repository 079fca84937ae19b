from __future__ import annotations

import glob
import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geoweave.layer import crs_of, tag
from geoweave.session import scratch_dir
from geoweave.sources.codec import from_wkt
from geoweave.sources.windowed import curve_place, read_window, write_windowed


@pytest.fixture(scope="module")
def layer(spark):
    r = np.random.default_rng(4)
    rows = [(i, i % 3, f"POLYGON (({x} {y}, {x + 1} {y}, {x + 1} {y + 1}, {x} {y + 1}, {x} {y}))") for i, (x, y) in enumerate(r.uniform(0, 1000, (20000, 2)).tolist())]
    rows += [(-1, 0, None), (-2, None, "POLYGON EMPTY")]
    return tag(spark.createDataFrame(rows, "id int, part int, wkt string").withColumn("geom", from_wkt("wkt")), "geom", "EPSG:3857")


def test_windows_skip_row_groups(spark, layer, capsys):
    path = write_windowed(layer.drop("part"), scratch_dir(spark, "windowed"), row_group_rows=500)
    found = read_window(spark, path, (100, 100, 140, 150))
    x, y = F.col("geom")["parts"][0][0][0]["x"], F.col("geom")["parts"][0][0][0]["y"]
    near = layer.where(F.col("id") >= 0).where((x <= 140) & (x + 1 >= 100) & (y <= 150) & (y + 1 >= 100))
    got, want = {r["id"] for r in found.collect()}, {r["id"] for r in near.collect()}
    assert got == want and len(got) > 20 and crs_of(found, "geom") == "EPSG:3857"
    found.explain("formatted")
    assert "LessThanOrEqual(bbox.xmin,140.0)" in next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)

    groups = hit = 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        geo = json.loads(meta.metadata[b"geo"])["columns"]["geom"]
        assert geo["covering"]["bbox"]["xmax"] == ["bbox", "xmax"] and geo["crs"]["id"]["code"] == 3857
        for k in range(meta.num_row_groups):
            stats = {c.path_in_schema: c.statistics for c in map(meta.row_group(k).column, range(meta.num_columns))}
            groups += 1
            hit += bool(stats["bbox.xmin"].has_min_max and stats["bbox.xmin"].min <= 140 and stats["bbox.xmax"].max >= 100
                        and stats["bbox.ymin"].min <= 150 and stats["bbox.ymax"].max >= 100)
    assert groups >= 40 and hit <= groups / 5


def test_partitions_and_existing_paths(spark, layer):
    path = write_windowed(layer, scratch_dir(spark, "windowed"), partition_by=["part"])
    back = spark.read.parquet(path)
    assert back.count() == layer.count() and back.where("bbox IS NULL").count() == 2
    assert {r["part"] for r in back.select("part").distinct().collect()} == {0, 1, 2, None}
    with pytest.raises(FileExistsError):
        write_windowed(layer, path, partition_by=["part"])
    write_windowed(layer.where("id = 5"), path, overwrite=True)
    assert spark.read.parquet(path).count() == 1
    empty = write_windowed(layer.where("id = -1"), scratch_dir(spark, "windowed"))
    assert read_window(spark, empty, (0, 0, 1, 1)).count() == 0


def test_curve_keeps_bits_of_both_axes(spark):
    df = spark.createDataFrame([(0.0, 0.0), (4.0, 0.0), (0.0, 4.0), (4.0, 4.0)], "x double, y double")
    got = [r[0] for r in df.select(curve_place(F.col("x"), F.col("y"), (0.0, 0.0, 4.0, 4.0))).collect()]
    assert got == [0, sum(1 << 2 * k for k in range(31)), sum(2 << 2 * k for k in range(31)), (1 << 62) - 1]
