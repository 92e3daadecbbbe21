"""CSV import and the silver layer, over rows made up here and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from voucherlake import schemas as s
from voucherlake.plans import imports, silver
from voucherlake.plans import silver_sql as sql

from conftest import duck, norm_rows

T0 = dt.datetime(2026, 11, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
EVENT_HEADER = ",".join(s.DPI_EVENTS.names)


def _deliver(folder, name, text, part="part-0.csv"):
    (folder / f"{name}.csv").mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.csv" / part).write_bytes(text.encode())


def test_delivered_text_is_not_changed(spark, tmp_path):
    # Fields with everything that tempts a reader to change them, made up for the test.
    odd = ['a,b', '"q"', '"', 'line\nbreak', 'carriage\rreturn', 'both\r\n', 'C:\\dir\\', '\\"', ' padded\t', 'null', 'NaN',
           'N/A', '007', '1e1', '#no comment', 'é漢🙂', "'", ',', '\n', '\ufeffx', '\x00', 'x' * 200_000, '']
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    lines = [",".join([str(i), "2026-11-02 03:04:05.678901" if i % 2 else "", *[quoted(odd[(i + k) % len(odd)]) for k in range(7)]])
             for i in range(len(odd))]
    files = tmp_path / "files"
    _deliver(files, "dpi_events", "\n".join([EVENT_HEADER, *lines[:9]]) + "\n")
    _deliver(files, "dpi_events", "\n".join([EVENT_HEADER, *lines[9:], lines[0]]), "part-1.csv")  # a replay; no final line break
    _deliver(files, "subscribers", "msisdn,age,gender,address,load_id,line_no\r\n0912,,Male,\"Huế, \"\"x\"\"\",1,7\r\n0913,abc,,,1,8\r\n0914,5\r\n")
    _deliver(files, "domain_catalog", "domain,category,load_id,line_no\n")
    for _ in range(2):  # a second import replaces the first
        tables = imports.import_deliveries(spark, str(files), str(tmp_path / "tables"))
    got = sorted(map(tuple, tables["dpi_events"].collect()))
    want = [(i, T0 if i % 2 else None, *[odd[(i + k) % len(odd)] for k in range(7)]) for i in range(len(odd))]
    assert [(r[0], r[1] and r[1].astimezone(dt.timezone.utc), *r[2:]) for r in got] == sorted([*want, want[0]], key=lambda r: r[0])
    assert list(map(tuple, tables["subscribers"].collect())) == [("0912", None, "Male", 'Huế, "x"', 1, 7)]
    assert sorted(r.msisdn for r in spark.read.parquet(str(tmp_path / "tables/rejected/subscribers")).collect()) == ["0913", "0914"]
    assert tables["domain_catalog"].count() == 0


def test_files_with_other_columns_are_refused(spark, tmp_path):
    _deliver(tmp_path, "dpi_events", EVENT_HEADER.replace("latitude,longitude", "longitude,latitude") + "\n1,,a,b,c,d,e,f,g\n")
    with pytest.raises(Exception, match="(?i)header"):
        imports.import_deliveries(spark, str(tmp_path), str(tmp_path / "tables"))


def _events(spark, root, rows):
    spark.createDataFrame(rows, s.DPI_EVENTS).write.mode("append").parquet(f"{root}/dpi_events.parquet")


def test_silver_events_are_cleaned_and_added_once(spark, tmp_path):
    root, table = str(tmp_path / "tables"), str(tmp_path / "silver")
    spark.createDataFrame([("Shop.vn", " Fashion ", 1, 1), ("shop.vn", "News", 2, 2), ("ΣΑΣ.gr", "\t", 1, 3)], s.DOMAIN_CATALOG
                          ).write.parquet(f"{root}/domain_catalog.parquet")
    rows = [(1, T0, " +84912345678\n", "10.5", " 1e1", "SHOP.vn//", "News", " Huế ", "7"),
            (2, None, "84912345678", "nan", "181", "σασ.GR", "", None, "07"),
            (3, T0, "8491234567", "-90", "-180", "/ /", "\t", "", "x"),
            (1 << 40, T0, None, None, "", None, None, None, "10")]
    _events(spark, root, [*rows, rows[0]])
    want = [(1, "0912345678", 10.5, 10.0, "shop.vn", "Fashion", "News", "Huế", "07"),
            (2, "0912345678", None, None, "σασ.gr", None, None, None, "07"),
            (3, "8491234567", -90.0, -180.0, "/ ", None, None, None, "x"),
            (1 << 40, None, None, None, None, None, None, None, "10")]
    short = lambda df: sorted(tuple(r)[:1] + tuple(r)[2:] for r in df.collect())
    for _ in range(2):
        assert short(silver.build_silver_events(spark, root, table)) == want
    files = {f for f in (tmp_path / "silver").rglob("*.parquet")}
    _events(spark, root, [(4, T0, "09", "1", "2", "x", "y", "z", "11")])
    assert [r[0] for r in short(silver.build_silver_events(spark, root, table))] == [1, 2, 3, 4, 1 << 40]
    assert files < {f for f in (tmp_path / "silver").rglob("*.parquet")}  # earlier files stay


def test_adding_events_reads_their_blocks_only(spark, tmp_path):
    from voucherlake.operators.event_table import add_events, read_events
    path = str(tmp_path / "t")
    rows = spark.range(0, 100).withColumnRenamed("id", "event_id")
    add_events(rows, path, block_ids=10)
    # A block that is not touched is never opened: this one cannot be read.
    (damaged,) = list((tmp_path / "t" / "id_block=3").glob("*.parquet"))[:1]
    whole = damaged.read_bytes()
    damaged.write_bytes(b"no parquet file")
    (damaged.parent / f".{damaged.name}.crc").unlink()
    add_events(spark.range(95, 105).withColumnRenamed("id", "event_id"), path, block_ids=10)
    damaged.write_bytes(whole)
    assert sorted(r[0] for r in read_events(spark, path, rows.schema).collect()) == list(range(105))


def test_interests_by_hand(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("b.vn", "News", 1, 1), ("a.vn", "News", 1, 2), ("c.vn", "Food", 1, 3), ("d.vn", None, 1, 4)], s.DOMAIN_CATALOG
                          ).write.parquet(f"{root}/domain_catalog.parquet")
    domains = ["b.vn", "A.vn/", "c.vn", "c.vn ", "d.vn", "elsewhere"]
    rows = [(i, T0, "0912345678" if i % 2 else "+84912345678", "1", "1", d, "", "", "") for i, d in enumerate(domains)]
    _events(spark, root, [*rows, rows[2], (9, None, "01", "", "", "b.vn", "", "", ""), (10, T0, None, "", "", "b.vn", "", "", "")])
    assert sorted(map(tuple, silver.subscriber_interests(spark, root).collect())) == [
        ("01", "News", 1, 1.0, 1, "b.vn"), ("0912345678", "Food", 2, .5, 1, "c.vn"), ("0912345678", "News", 2, .5, 1, "a.vn")]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("job,statement", [(silver.build_silver_events, sql.SILVER_EVENTS_SQL),
                                           (silver.subscriber_interests, sql.SUBSCRIBER_INTERESTS_SQL)])
def test_silver_layer_matches_sql(spark, request, which, job, statement):
    root = request.getfixturevalue(which)
    assert norm_rows(job(spark, root).collect()) == norm_rows(duck(root).execute(statement).fetchall())
