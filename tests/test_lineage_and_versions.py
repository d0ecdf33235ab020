"""Lineage, changing export columns and published versions, on made-up exports of a few days."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from shopstar.sources.ingest import _first_lines, files_by_header
from shopstar.sources.versions import VersionedLake

DAYS = [dt.date(2025, 3, d) for d in (2, 3, 4)]


def write_exports(source, day: dt.date, new_column: bool = False, ids=("5", "5", "5")) -> None:
    """One order with two lines, two metadata rows and a blog post; ids as the staff export spells them."""
    folder = source / day.strftime("%Y/%m/%d")
    folder.mkdir(parents=True, exist_ok=True)
    head, cell = ("channel,", "web  shop,") if new_column else ("", "")
    time = f"{day} 10:40:00"
    files = {
        "order_items": f"{head}order_item_id,order_item_name,order_item_type,order_id\n{cell}70,Tee - Red - M,line_item,5\n{cell}71,Cap,line_item,5\n",
        "order_itemmeta": "meta_id,order_item_id,meta_key,meta_value\n1,70,_qty,2\n2,70,_qty,3\n3,71,_line_total,\"9,50\"\n",
        "post_with_hours": f"ID,post_date,post_title,post_status,post_type{',line_total' if new_column else ''}\n"
        f"5,{time},Order,wc-processing,shop_order{',x' if new_column else ''}\n6,{time},News,publish,post{',y' if new_column else ''}\n",
        "orders_with_staff_assignment": "order_id_x,order_id_y,order_id,store_name,staff_id,staff_name,num_items,total_value,fecha,post_date\n"
        f"{','.join(ids)},Goya,1,ana,2,\"9,50\",{time},{day} 11:45:00\n",
    }
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)


def test_headers_take_one_job_however_many_files(spark, tmp_path):
    def jobs(count: int, name: str) -> int:
        paths = []
        for n in range(count):
            path = tmp_path / name / f"2025/01/{n + 1:02d}" / "a b.csv"
            path.parent.mkdir(parents=True)
            path.write_text(("x,y\n1,2\n", "y,x\n", "", '"x\nz",y\n1,2\n')[n % 4 if n < 4 else 0])
            paths.append(str(path))
        spark.sparkContext.setJobGroup(name, name)
        found = files_by_header(spark, paths)
        spark.sparkContext.setJobGroup("other", "other")
        assert {h: len(f) for h, f in found.items()} == {("x", "y"): count - 3, ("y", "x"): 1, ("x\nz", "y"): 1}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(5, "few") == jobs(25, "many")


def test_only_the_first_line_of_a_file_is_read_for_its_header(spark, tmp_path):
    path = tmp_path / "lines.csv"
    with path.open("wb") as file:
        file.write("año,y\r\n".encode())
        file.truncate(1 << 32)  # sparse, and more than a line can hold if it is read on
    (tmp_path / "empty.csv").touch()
    with gzip.open(tmp_path / "packed.csv.gz", "wt") as file:
        file.write("a,b\n1,2\n")
    names = ("lines.csv", "empty.csv", "packed.csv.gz")
    assert _first_lines(spark, [f"file:{tmp_path}/{name}" for name in names]) == ["año,y", None, "a,b"]


class Stopped(Exception):
    pass


def test_row_counts_of_versions_take_no_job_for_each_table(spark, tmp_path):
    lake = VersionedLake(spark, str(tmp_path))
    rows = spark.createDataFrame([(DAYS[0], 1), (DAYS[0], 2), (DAYS[1], 3)], "run_date date, n long")
    tables = {f"t{n}": "gold" for n in range(6)} | {"never_written": "gold"}
    for kept in (rows.filter("n > 1"), rows):
        build = lake.new_build()
        for name in list(tables)[:6]:
            build.write(kept, "gold", name, DAYS[:2])
        lake.publish(build, DAYS[:2] if kept is not rows else DAYS[:1])
    spark.sparkContext.setJobGroup("counts", "counts")
    found = lake.row_counts(tables)
    spark.sparkContext.setJobGroup("other", "other")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("counts")) < len(tables)
    expected = {(DAYS[0], t, 2, 2, 1) for t in list(tables)[:6]} | {(DAYS[1], t, 1, 1, 1) for t in list(tables)[:6]}
    assert {tuple(r) for r in found.collect()} == expected | {(DAYS[0], "never_written", 2, 0, 0), (DAYS[1], "never_written", 1, 0, 0)}
