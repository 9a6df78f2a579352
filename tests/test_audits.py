from tests.builders import bar, january_date
from tests.support import at, frame, collect_tuples
from tickerloom.functions.dates import timestamp_literal
from tickerloom.operators.prices import price_load_verification
from tickerloom.schemas import ARTICLE_VECTORS, CHUNK_VECTORS, NEWS, PRICES

VECTORS_SPEC = ARTICLE_VECTORS.with_width(2)


def headline(article_id, embedding, title="Title a"):
    return (article_id, "AAA", title, None, embedding, "test-model", at())


def test_price_load_verification_uses_latest_close_even_if_null(spark):
    bars_df = frame(
        spark, PRICES, [bar("A", 2, 5.0, updated_at=at()), bar("A", 3, None)]
    )
    assert collect_tuples(
        price_load_verification(bars_df, timestamp_literal(at()))
    ) == [("A", 2, january_date(2), january_date(3), 1, None, None)]
