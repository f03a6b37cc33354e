from __future__ import annotations

from martwright.operators.hot_keys import ONLY_FOR_KEY_COLUMN, HotKeys
from tests.support import values


def test_hot_key_detection_ignores_rows_scoped_to_another_key(frame, small_slices):
    shared_rows = [(7 if i % 2 else 100 + i, 100 + i, None) for i in range(200)]
    df = frame(
        f"customer long, product long, {ONLY_FOR_KEY_COLUMN} int",
        shared_rows + [(8, None, 0), (None, 9, 1)] * 100,
    )
    hot_customers, hot_products = HotKeys.find_each(
        df, [("customer", ()), ("product", ())]
    )
    assert set(values(df.where(hot_customers.is_hot).select("customer"))) == {7, 8}
    assert set(values(df.where(hot_products.is_hot).select("product"))) == {9}
