"""A second refresh of the same dirty landing, merged into the first, changes no table."""

from arenaloom.plans.warehouse import WAREHOUSE_TABLES, refresh_warehouse


def test_second_load_changes_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    first = refresh_warehouse(spark, root, target=str(tmp_path / "first"))
    second = refresh_warehouse(spark, root, target=str(tmp_path / "second"), previous=first.path)
    for name in WAREHOUSE_TABLES:
        a, b = first.table(name), second.table(name)
        assert a.count() > 0, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
