from dataclasses import replace

import pytest

from tests.builders import bar, entry
from tests.support import at, frame, collect_tuples
from tickerloom.schemas import ARTICLE_VECTORS, PRICES, WATCHLIST
from tickerloom.sources.serving import ServingStore, create_embedded_store

VECTORS_SPEC = ARTICLE_VECTORS.with_width(2)


@pytest.fixture
def store(spark):
    return create_embedded_store(spark)


def test_insert_is_idempotent_on_task_retry(spark, store):
    attempts = []

    class TaskRetryStore(ServingStore):
        def _insert(self, df, spec):
            attempts.append(df)
            if len(attempts) == 1:
                super()._insert(df.filter("symbol < 'T2'"), spec)
            super()._insert(df, spec)

    entries = frame(spark, WATCHLIST, [entry(f"T{n}") for n in range(50)])
    assert TaskRetryStore(spark, store.url).insert_unseen(entries, WATCHLIST) == 50
    assert len(attempts) > 1 and collect_tuples(
        store.read(WATCHLIST)
    ) == collect_tuples(entries)


def test_failed_upsert_preserves_existing_rows(spark, store):
    existing_df = frame(spark, PRICES, [bar("A", 2, 1.0)])
    store.insert_unseen(existing_df, replace(PRICES, required=("close_price",)))
    with pytest.raises(Exception, match="cannot accept a NULL"):
        store.upsert(frame(spark, PRICES, [bar("A", 2, None)]), PRICES)
    assert collect_tuples(store.read(PRICES)) == collect_tuples(existing_df)


def test_postgres_ddl_uses_native_types(spark):
    ddl = ServingStore(spark, "jdbc:postgresql:serving").table_definition(
        ARTICLE_VECTORS
    )
    for clause in (
        '"embedding" VECTOR(384) NOT NULL',
        '"published_utc" TIMESTAMPTZ,',
        'PRIMARY KEY ("id")',
    ):
        assert clause in ddl
    with pytest.raises(ValueError, match="Unsupported database"):
        ServingStore(spark, "jdbc:other:serving").table_definition(ARTICLE_VECTORS)
