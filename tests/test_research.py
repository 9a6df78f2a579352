from tests.builders import bar, january_date, request_row
from tests.support import at, frame, collect_tuples
from tickerloom.operators.impact import note_performance
from tickerloom.operators.research import NOTE, REPORT
from tickerloom.plans.research_entries import save_entries
from tickerloom.schemas import PRICES, RESEARCH_ENTRIES, USER_REQUESTS


def make_stored_entry(entry_id, kind, symbol=None):
    return (entry_id, kind, "a@test.example", symbol, "Title", "Body", at())


def test_save_entries_assigns_sequential_ids_per_kind_and_is_idempotent(spark, lake):
    table = lake.table(RESEARCH_ENTRIES)
    table.append(
        frame(
            spark,
            RESEARCH_ENTRIES,
            [make_stored_entry(7, "note"), make_stored_entry(90, "report")],
        )
    )
    request_rows = [
        request_row(1, "note_save", " aaa", 9, title=" T ", body="same"),
        request_row(2, "note_save", "", 1, title="T", body="same"),
        request_row(3, "note_save", " ", 1, title="T", body="same"),
        request_row(4, "note_save", None, title="\t", body=None),
        request_row(5, "note_save", None, title="T", body=" ", email=""),
        request_row(6, "note_save", None, title="T", body="b", email=None),
    ]
    for _ in range(2):
        outcomes_df = save_entries(
            table, frame(spark, USER_REQUESTS, request_rows * 2), NOTE
        )
        assert collect_tuples(
            outcomes_df, "request_id", "entry_id", "symbol", "created_at", "error"
        ) == [
            (1, 10, "AAA", at(9), None),
            (2, 8, None, at(1), None),
            (3, 9, "", at(1), None),
            (4, None, None, None, "title"),
            (5, None, None, None, "note"),
            (6, None, None, None, "email"),
        ]
        assert table.read().count() == 5


def test_reports_with_same_timestamp_get_sequential_ids_from_one(
    spark, lake, scattered
):
    request_rows = [
        request_row(request_id, "report_save", None, title="T", body="b")
        for request_id in range(500)
    ]
    outcomes_df = save_entries(
        lake.table(RESEARCH_ENTRIES), frame(spark, USER_REQUESTS, request_rows), REPORT
    )
    assert collect_tuples(outcomes_df, "request_id", "entry_id") == [
        (n, n + 1) for n in range(500)
    ]


def test_note_performance_uses_last_nonzero_close_before_note_as_baseline(spark):
    entries = [
        make_stored_entry(1, "note", "aaa"),
        make_stored_entry(1, "report", "NONE"),
        make_stored_entry(2, "note", " "),
    ]
    bars = [
        bar("AAA", 2, 10.0),
        bar("AAA", 23, 0.0),
        bar("AAA", 24, 30.0),
        bar("AAA", 25, 15.0),
    ]
    result_df = note_performance(
        frame(spark, RESEARCH_ENTRIES, entries), frame(spark, PRICES, bars)
    )
    assert collect_tuples(
        result_df, "kind", "base_date", "last_close", "peak_close", "change_percent"
    ) == [
        ("note", january_date(2), 15.0, 30.0, 50.0),
        ("report", None, None, None, None),
    ]
