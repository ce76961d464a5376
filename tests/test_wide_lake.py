import datetime
import os

from lakeloom.plans import lake, wide

T0 = datetime.datetime(2024, 1, 1)
T1 = datetime.datetime(2024, 2, 1)


# Geo rows, object keys and files in these tests are made up for the test.
def _geo(spark, rows):
    cols = "row_key string, " + ", ".join(f"{f} string" for f in wide.FAMILIES) + ", put_ts timestamp_ntz"
    return spark.createDataFrame(rows, cols)


def _row(key, city, ts, ip="10.0.0.1"):
    return (key, city, "P1", "Prov", "R1", "Reg", "123", "9", ip, ts)


def test_latest_cell_wins_and_missing_family_stays(spark):
    geo = _geo(spark, [_row("k1", "Old", T0), _row("k1", "New", T1, ip=None), _row("k2", None, T0)])
    visible = wide.latest_cells(wide.import_cells(geo))
    rows = {r.row_key: r for r in wide.get_rows(visible).collect()}
    assert rows["k1"].city == "New" and rows["k1"].ip == "10.0.0.1"
    assert rows["k2"].city is None
    assert wide.get_rows(visible, keys=["k2", "nope"]).count() == 1


def test_value_scan_missing_cells(spark):
    geo = _geo(spark, [_row("b", "Oslo", T0), _row("a", None, T0), _row("c", "", T0), _row("d", "oslo", T0)])
    rows = wide.get_rows(wide.latest_cells(wide.import_cells(geo)))
    assert [r.row_key for r in wide.value_scan(rows, "city", "Oslo").collect()] == ["a", "b"]
    assert [r.row_key for r in wide.value_scan(rows, "city", "Oslo", filter_if_missing=True).collect()] == ["b"]
    assert [r.row_key for r in wide.value_scan(rows, "city", "", filter_if_missing=True).collect()] == ["c"]


def test_import_keeps_empty_values(spark):
    geo = _geo(spark, [_row("k", "", T0)])
    cells = wide.import_cells(geo).collect()
    assert len(cells) == 8 and any(c.family == "city" and c.value == "" for c in cells)


def test_missing_keys_by_name(spark):
    listing = spark.createDataFrame(
        [(lake.SOURCE_BUCKET, "a", 1), (lake.SOURCE_BUCKET, "b", 2), (lake.TARGET_BUCKET, "b", 5), (lake.TARGET_BUCKET, "c", 1)],
        "bucket string, key string, size bigint")
    assert [r.key for r in lake.missing_keys(listing).collect()] == ["a"]


def test_latest_snapshot_per_group(spark):
    listing = spark.createDataFrame(
        [(lake.SOURCE_BUCKET, "g_one-2023-01-02-05-00-00-000001/walls/x.json"),
         (lake.SOURCE_BUCKET, "g_one-2023-03-02-05-00-00-000001/walls/x.json"),
         (lake.SOURCE_BUCKET, "g-two-2022-01-02-05-00-00-000001/y.json"),
         (lake.SOURCE_BUCKET, "fluent-bit-logs/2023/01/01/a.json"),
         (lake.TARGET_BUCKET, "g_one-2024-01-02-05-00-00-000001/walls/x.json")],
        "bucket string, key string")
    got = {r.group: r.folder for r in lake.latest_snapshots(listing).collect()}
    assert got == {"g_one": "g_one-2023-03-02-05-00-00-000001", "g-two": "g-two-2022-01-02-05-00-00-000001"}


def _write(path, body=b"x"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(body)


def test_listing_keeps_hidden_and_empty_files(spark, scratch):
    _write(f"{scratch}/src/a/b/file.json", b"abc")
    _write(f"{scratch}/src/a/.hidden", b"")
    _write(f"{scratch}/src/_tmp/x", b"12")
    _write(f"{scratch}/src/top.txt", b"1")
    got = {r.key: r.size for r in lake.list_store(spark, f"file://{scratch}/src").collect()}
    assert got == {"a/b/file.json": 3, "a/.hidden": 0, "_tmp/x": 2, "top.txt": 1}


def test_sync_copies_missing_then_nothing(spark, scratch):
    _write(f"{scratch}/src/g/1.json", b"one")
    _write(f"{scratch}/src/g/2.json", b"two")
    _write(f"{scratch}/src/h/3.json", b"")
    _write(f"{scratch}/dst/g/1.json", b"changed")
    src, dst = f"file://{scratch}/src", f"file://{scratch}/dst"
    rows = {r.key: r for r in lake.sync_stores(spark, src, dst).collect()}
    assert set(rows) == {"g/2.json", "h/3.json"} and {r.status for r in rows.values()} == {"copied"}
    with open(f"{scratch}/dst/g/2.json", "rb") as f:
        assert f.read() == b"two"
    with open(f"{scratch}/dst/g/1.json", "rb") as f:
        assert f.read() == b"changed"  # name-only sync leaves changed objects alone
    assert lake.sync_stores(spark, src, dst).count() == 0


def test_sync_reports_failures_and_continues(spark, scratch):
    _write(f"{scratch}/src/ok.json", b"fine")
    missing = spark.createDataFrame([("ok.json",), ("gone.json",)], "key string")
    rows = {r.key: r for r in lake.sync_missing(missing, f"file://{scratch}/src", f"file://{scratch}/dst").collect()}
    assert rows["ok.json"].status == "copied" and rows["ok.json"].bytes == 4
    assert rows["gone.json"].status == "failed" and rows["gone.json"].error


def test_rows_from_cells_equal_latest_then_get(spark, odd_dir):
    cells = wide.import_cells(wide.read_table(spark, odd_dir, "geo_rows"))
    a = wide.rows_from_cells(cells)
    b = wide.get_rows(wide.latest_cells(cells))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_broken_copy_is_copied_again(spark, scratch, monkeypatch):
    # object stores made up for the test
    import os
    import pathlib

    from lakeloom.plans import lake

    source, target = pathlib.Path(scratch, "a"), pathlib.Path(scratch, "b")
    (source / "x").mkdir(parents=True)
    target.mkdir()
    for name in ("x/1", "x/2"):
        (source / name).write_bytes(b"abc")
    (target / "x").write_bytes(b"a file where a folder should be")
    first = lake.sync_stores(spark, f"file://{source}", f"file://{target}")
    assert {r.status for r in first.collect()} == {"failed"}
    os.rename(target / "x", target / "y")
    second = lake.sync_stores(spark, f"file://{source}", f"file://{target}")
    assert [(r.status, r.bytes) for r in second.collect()] == [("copied", 3)] * 2 == [
        (r.status, r.bytes) for r in second.collect()]
    assert sorted(p.name for p in (target / "x").iterdir()) == ["1", "2"]
    assert lake.sync_stores(spark, f"file://{source}", f"file://{target}").count() == 0


def test_a_copy_that_breaks_off_leaves_no_object(tmp_path, monkeypatch):
    import pandas as pd
    from pyarrow import fs

    from lakeloom.plans import lake

    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "k").write_bytes(b"abc")
    real = fs.FileSystem.from_uri

    class Broken:
        """A source whose stream fails after the first bytes."""

        def open_input_stream(self, path):
            class Stream:
                reads = iter([b"ab"])

                def __enter__(self):
                    return self

                def __exit__(self, *error):
                    return False

                def read(self, n):
                    try:
                        return next(self.reads)
                    except StopIteration:
                        raise OSError("connection lost") from None
            return Stream()

    class Stores:
        from_uri = staticmethod(lambda uri: (Broken(), "a") if uri == "a" else real(uri))

    monkeypatch.setattr(fs, "FileSystem", Stores)
    rows = pd.concat(lake._copy_batches("a", f"file://{tmp_path}/b")(iter([pd.DataFrame({"key": ["k"]})])))
    assert rows.status.tolist() == ["failed"] and [*(tmp_path / "b").iterdir()] == []
