"""The journey reports return what their SQL states, on clean and on odd tables."""

import datetime as dt

import pytest
from conftest import assert_same_rows, duck

from tillwise.operators import journeys as journey_ops
from tillwise.plans import journeys


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["cohort_retention", "category_funnel", "bought_together"])
def test_report_equals_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(journeys, name)(spark, tables), duck(tables), getattr(journeys, name.upper()))


def test_funnel_rates_are_shares_of_what_was_viewed(spark):
    # made-up visits of one product: all 8 view, 4 of them put it in the cart, 2 of those purchase
    steps = ["view"] * 8 + ["cart"] * 4 + ["purchase"] * 2
    sessions = [*range(8), *range(4), *range(2)]
    rows = [(dt.datetime(2023, 1, 1, 12, i), kind, 1, f"s{session}") for i, (kind, session) in enumerate(zip(steps, sessions))]
    events = spark.createDataFrame(rows, "event_time timestamp, event_type string, product_id long, user_session string")
    products = spark.createDataFrame([(1, "tools")], "product_id long, category_code string")
    assert [tuple(r) for r in journey_ops.category_funnel(events, products).collect()] == [("tools", 8, 4, 2, 0.5, 0.25)]
