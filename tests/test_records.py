import random

import pytest

from tests.builders import record_page_row
from tests.support import assert_matches_sql, frame, collect_tuples
from tickerloom.operators.records import traverse_cursors
from tickerloom.plans.record_sync import sync_records
from tickerloom.queries.records import RECORD_CURSOR_WALK_SQL
from tickerloom.schemas import RECORD_PAGES, RECORDS
from tickerloom.sources.lake import Snapshot


def test_late_arriving_page_does_not_overwrite_newer_record(spark, lake):
    table = lake.table(RECORDS)
    newer_page = record_page_row(
        1, 1, None, {"items": [{"id": 7, "v": 1}, {}, {"id": "7", "v": 2}]}, minute=9
    )
    older_page = record_page_row(2, 2, None, {"items": [{"id": 7, "v": 0}, {"id": 8}]})
    assert (
        sync_records(table, frame(spark, RECORD_PAGES, [newer_page, newer_page])) == 2
    )
    for _ in range(2):
        sync_records(table, frame(spark, RECORD_PAGES, [older_page]))
        assert collect_tuples(table.read(), "id", "item_index", "payload") == [
            ("7", 2, '{"id":"7","v":2}'),
            ("8", 1, '{"id":8}'),
        ]


@pytest.mark.parametrize("max_pages_per_task", [0, 3, 1000])
def test_cursor_traversal_detects_complete_broken_and_cyclic_chains(
    spark, max_pages_per_task
):
    cursors = [None, *map(str, range(69))]
    cursor_pairs_by_sync = {
        1: [(None, "a"), ("a", ""), ("", "a"), ("stray", "a")],
        2: [(None, "a"), ("a", "lost"), ("b", None)],
        3: [("a", None)],
        4: [(None, "a"), ("a", "b"), ("b", "c"), ("c", "a")],
        5: [(None, "a"), ("a", "a")],
        6: list(zip(cursors, [*cursors[1:], None])),
        7: [(None, "stale"), (None, None)],
    }
    edges = [
        (sync_id, cursor, next_cursor)
        for sync_id in cursor_pairs_by_sync
        for cursor, next_cursor in cursor_pairs_by_sync[sync_id]
    ]
    pages = [
        record_page_row(
            page_id, sync_id, cursor, {"items": [{}, None], "next_cursor": next_cursor}
        )
        for page_id, (sync_id, cursor, next_cursor) in enumerate(edges)
    ]
    pages += [
        record_page_row(900, 7, None, "{", minute=5),
        record_page_row(901, 8, None, None),
        *pages[:9],
    ]
    random.Random(9).shuffle(pages)
    assert collect_tuples(
        traverse_cursors(frame(spark, RECORD_PAGES, pages), max_pages_per_task)
    ) == [
        (1, "complete", 2, 4, None, 2),
        (2, "broken", 2, 4, "lost", 1),
        (3, "broken", 0, 0, None, 1),
        (4, "loop", 4, 8, None, 0),
        (5, "loop", 2, 4, None, 0),
        (6, "complete", 70, 140, None, 0),
        (7, "complete", 1, 2, None, 0),
        (8, "broken", 0, 0, None, 0),
    ]


def test_pointer_doubling_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    traversals_df = traverse_cursors(
        Snapshot(spark, data_dir)[RECORD_PAGES], max_pages_per_task=0
    )
    assert_matches_sql(traversals_df, RECORD_CURSOR_WALK_SQL, data_dir)
