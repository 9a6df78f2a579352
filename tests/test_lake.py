from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import frame, get_physical_plan, collect_tuples
from tickerloom.schemas import TableSpec
from tickerloom.sources.lake import DELETED_COLUMN, Snapshot

ITEMS_SPEC = TableSpec(
    "items", {"id": "string", "value": "int"}, key=("id",), required=("value",)
)


def items(spark, **values):
    return frame(spark, ITEMS_SPEC, values.items())


def test_unwritten_table_reads_as_empty(lake):
    df = lake.table(ITEMS_SPEC).read()
    assert (df.dtypes, df.count()) == (list(ITEMS_SPEC.columns.items()), 0)


def test_writes_apply_in_order(spark, lake):
    table = lake.table(ITEMS_SPEC)
    table.append(items(spark, a=1, b=1, c=1))
    table.merge(items(spark, b=2, d=2))
    table.delete(items(spark, a=0, d=0, never=0))
    appended_df = table.append_unseen(items(spark, a=3, c=3))
    assert collect_tuples(appended_df) == [("a", 3)]
    assert collect_tuples(table.read()) == [("a", 3), ("b", 2), ("c", 1)]


def test_single_merge_can_insert_update_and_delete(spark, lake):
    table = lake.table(ITEMS_SPEC)
    table.append(items(spark, a=1, b=1))
    changes = [("a", None, True), ("b", 2, False), ("c", 2, False)]
    table.merge(frame(spark, f"{ITEMS_SPEC.ddl}, {DELETED_COLUMN} boolean", changes))
    assert collect_tuples(table.read()) == [("b", 2), ("c", 2)]


def test_batches_are_ordered_numerically(spark, lake):
    table = lake.table(ITEMS_SPEC)
    for value in range(11):
        table.merge(items(spark, a=value))
    assert collect_tuples(table.read()) == [("a", 10)]


def test_reads_are_snapshot_isolated(spark, lake):
    table = lake.table(ITEMS_SPEC)
    table.append(items(spark, a=1))
    before_df = table.read()
    table.replace(items(spark, b=2))
    assert (collect_tuples(before_df), collect_tuples(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(None, 1)], "null id"),
        ([("x", None)], "null value"),
        ([("x", 1), ("x", 2)], "repeated key"),
    ],
)
def test_invalid_merge_leaves_table_unchanged(spark, lake, rows, message):
    table = lake.table(ITEMS_SPEC)
    table.append(items(spark, a=1))
    with pytest.raises(Exception, match=f"items: {message}"):
        table.merge(frame(spark, ITEMS_SPEC, [("a", 9), *rows]))
    assert collect_tuples(table.read()) == [("a", 1)]


def test_append_rejects_vector_with_wrong_dimension(spark, lake):
    spec = TableSpec(
        "vectors", {"id": "int", "embedding": "array<double>"}, ("id",), vector_width=2
    )
    with pytest.raises(Exception, match="vector not 2 wide"):
        lake.table(spec).append(frame(spark, spec, [(1, [1.0, 2.0]), (2, [1.0])]))
    assert lake.table(spec).read().isEmpty()


def test_uncommitted_batches_are_ignored(spark, lake):
    table = lake.table(ITEMS_SPEC)
    table.append(items(spark, a=1))
    table.merge(items(spark, a=2, b=2))
    Path(table.path, "batch=2", "write=merge", "_SUCCESS").unlink()
    assert collect_tuples(table.read()) == [("a", 1)]
    table.merge(items(spark, c=3))
    assert collect_tuples(table.read()) == [("a", 1), ("c", 3)]


def test_branch_starts_from_snapshot_without_modifying_it(spark, tmp_path):
    items(spark, a=1, b=1).write.parquet(str(tmp_path / "items.parquet"))
    snapshot = Snapshot(spark, str(tmp_path))
    table = snapshot.branch().table(ITEMS_SPEC)
    table.merge(items(spark, a=2))
    assert collect_tuples(table.read()) == [("a", 2), ("b", 1)]
    assert collect_tuples(snapshot[ITEMS_SPEC]) == [("a", 1), ("b", 1)]


def test_compaction_preserves_rows_and_columns_and_removes_joins_from_plan(
    spark, lake, tmp_path
):
    items(spark, a=1, faulty=None).write.parquet(str(tmp_path / "items.parquet"))
    table = replace(lake, base=str(tmp_path)).table(ITEMS_SPEC)
    extended_table = table.with_columns(note="string")
    extended_table.merge(frame(spark, extended_table.spec, [("a", 2, "kept")]))
    table.compact()
    assert collect_tuples(extended_table.read()) == [
        ("a", 2, "kept"),
        ("faulty", None, None),
    ]
    assert "Join" not in get_physical_plan(table.read())
