import datetime

import pytest

from decisio.plans import offer_loads, offer_loads_sql
from decisio.sources.ingest import current_offers
from decisio.sources.stored import TableStore
from decisio.sources.tables import read_table
from tests.compare import assert_same, duck


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_log_and_history_equal_sql(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(offer_loads.offer_daily_load(spark, root), con, offer_loads_sql.OFFER_DAILY_LOAD)
    assert_same(offer_loads.offer_history(spark, root), con, offer_loads_sql.OFFER_HISTORY)


def test_dates_loaded_in_steps_equal_one_load(spark, odd_root, scratch_dir):
    feed = read_table(spark, odd_root, "offer_lines")
    whole, steps = TableStore(spark, f"{scratch_dir}/whole"), TableStore(spark, f"{scratch_dir}/steps")
    offer_loads.load_offers(whole, feed)
    for through in (datetime.date(2026, 1, 20), datetime.date(2026, 3, 1), datetime.date(2026, 3, 1), datetime.date(2026, 3, 2), None):
        offer_loads.load_offers(steps, feed, through)
        steps = TableStore(spark, f"{scratch_dir}/steps")  # as after a restart
    assert rows(offer_loads.load_log(steps)) == rows(offer_loads.load_log(whole))
    assert rows(offer_loads.stored_offers(steps)) == rows(current_offers(feed))
    before = steps.parts
    offer_loads.load_offers(steps, feed)
    assert steps.parts == before


def test_a_past_moment_comes_back(spark, small_root):
    feed = read_table(spark, small_root, "offer_lines")
    history = offer_loads.offer_versions(feed).persist()
    for moment in (datetime.datetime(2026, 1, 1), datetime.datetime(2026, 3, 10, 12, 30), datetime.datetime(2026, 9, 1)):
        then = feed.where(f"loaded_at <= TIMESTAMP_NTZ'{moment}'")
        assert rows(offer_loads.offers_at(history, moment)) == rows(current_offers(then))
    history.unpersist()


def test_an_empty_feed_loads_nothing(spark, small_root, scratch_dir):
    store = TableStore(spark, scratch_dir)
    offer_loads.load_offers(store, read_table(spark, small_root, "offer_lines").where("false"))
    assert offer_loads.load_log(store).count() == offer_loads.stored_offers(store).count() == 0
