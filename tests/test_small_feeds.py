"""Feed checks, reports and warehouse loads on small invented feeds with hand-worked results."""

import datetime as dt

import pytest

from lodestar.jobs import analytics, feed_audit, reports
from lodestar.jobs import warehouse as warehouse_jobs
from lodestar.session import scratch_path
from lodestar.sources.tables import read_table

# A valid line; the tests name what differs.
LINE = {
    "order_id": "1", "order_item_id": "1", "order_date_dateorders": "1/5/2018 3:07",
    "shipping_date_dateorders": "1/7/2018 3:07", "product_card_id": "7", "product_name": "Kite",
    "category_id": "2", "category_name": "Toys", "product_status": "0", "department_id": "3",
    "department_name": "Fun", "customer_id": "5", "customer_fname": "Ana", "customer_lname": "Ruiz",
    "customer_segment": "Consumer", "market": "Europe", "order_item_quantity": "2", "product_price": "10",
    "sales": "20", "order_item_discount": "2", "order_item_discount_rate": "0.1", "order_item_total": "18",
    "order_status": "COMPLETE", "source_file": "a.csv", "extracted_at": dt.datetime(2018, 2, 1),
    "received_at": dt.datetime(2018, 2, 2),
}


@pytest.fixture(scope="module")
def make_feed(spark, data_dir):
    """Writes a folder of tables whose feed holds the given lines."""
    given = f"{data_dir}/sf0.001"
    schema = read_table(spark, given, "order_feed").schema

    def make(*lines, drop=()):
        folder = scratch_path(spark, "small-feed")
        rows = [tuple((LINE | line).get(c) for c in schema.names) for line in lines]
        spark.createDataFrame(rows, schema).drop(*drop).write.parquet(f"{folder}/order_feed.parquet")
        for name in ("feed_columns", "target_columns"):
            read_table(spark, given, name).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_invalid_lines_are_set_aside_and_the_rest_is_cleaned(spark, make_feed):
    bad = [
        ({"order_id": None, "order_item_id": " 2 "}, "2", "no_order_id"),
        ({"order_item_id": "x"}, "x", "no_item_id"),
        ({"order_item_id": "3", "order_date_dateorders": "2/30/2018 3:07"}, "3", "bad_order_date"),
        ({"order_item_id": "4", "order_item_quantity": "-1.5"}, "4", "bad_quantity"),
        ({"order_item_id": "5", "order_item_quantity": "one"}, "5", "bad_quantity"),
        ({"order_item_id": "6", "product_card_id": "NA"}, "6", "no_product"),
        ({"order_item_id": "7", "order_item_quantity": "-1e25"}, "7", "bad_quantity"),
    ]
    good = [{"order_item_id": "8"}, {"order_item_id": "8"}]
    good += [{"order_item_id": "9", "order_item_quantity": q} for q in ("-0.5", "1e25", None)]
    folder, target = make_feed(*[line for line, *_ in bad], *good), scratch_path(spark, "checked")
    got = feed_audit.quarantine_invalid_lines(spark, folder, target)
    expected = sorted((("a.csv", item, reason) for _, item, reason in bad), key=str)
    assert _rows(got) == expected
    assert _rows(spark.read.parquet(f"{target}/quarantine")) == expected
    kept = spark.read.parquet(f"{target}/clean_lines")
    assert {r.order_item_id for r in kept.collect()} == {8, 9}
    assert kept.where("order_item_id = 8").count() == 1


def test_field_profile(spark, make_feed):
    names = ["Kite", " Kite", "NA", None, "Kite"]
    profile = feed_audit.feed_field_profile(spark, make_feed(*[{"product_name": n} for n in names]))
    assert _rows(profile.where("column_name = 'product_name'")) == [("product_name", 5, 1, 1, 1, 3, 5)]
    empty = feed_audit.feed_field_profile(spark, make_feed())
    assert empty.count() == profile.count()
    assert _rows(empty.where("column_name = 'sales'")) == [("sales", 0, 0, 0, 0, 0, None)]


def test_conflicting_attributes_list_every_variant(spark, make_feed):
    folder = make_feed(
        {}, {"order_item_id": "2"}, {"order_item_id": "3", "product_name": "KITE", "customer_lname": "Diaz"},
        {"order_item_id": "4", "product_card_id": "8", "customer_id": "6"},
    )
    products = feed_audit.conflicting_product_attributes(spark, folder)
    assert _rows(products, "product_id", "product_name", "lines") == [(7, "KITE", 1), (7, "Kite", 2)]
    assert _rows(feed_audit.conflicting_customer_attributes(spark, folder)) == [(5, 2, 3)]


def test_imputation_audit_counts_how_measures_were_filled(spark, make_feed):
    folder = make_feed({}, {"order_item_id": "2", "sales": None, "order_item_profit_ratio": "0.5"})
    got = {r.measure: tuple(r)[1:] for r in feed_audit.imputation_audit(spark, folder).collect()}
    assert got["sales"] == (1, 1, 0, 0)
    assert got["product_price"] == (0, 0, 0, 0)
    assert got["profit_per_order"] == (2, 0, 2, 0)
    assert got["profit_ratio"] == (1, 0, 1, 0)


def test_products_bought_together(spark, make_feed):
    baskets = {1: (7, 8, 8), 2: (7, 8, 9), 3: (7,), 4: (9,)}
    lines = [(order, product) for order, products in baskets.items() for product in products]
    folder = make_feed(
        *[{"order_item_id": str(i), "order_id": str(o), "product_card_id": str(p)} for i, (o, p) in enumerate(lines)]
    )
    got = _rows(analytics.product_copurchase_pairs(spark, folder))
    assert got == [(7, 8, 2, 3, 2, 2 * 4 / 6), (7, 9, 1, 3, 2, 4 / 6), (8, 9, 1, 2, 2, 1.0)]


def test_order_status_of_the_latest_versions(spark, make_feed):
    later = dt.datetime(2018, 3, 1)
    folder = make_feed(
        {"order_status": "PENDING"}, {"order_status": " CLOSED ", "extracted_at": later},
        {"order_item_id": "2", "order_status": " NA "}, {"order_item_id": "3", "order_status": "CLOSED"},
    )
    got = _rows(reports.order_status_by_market(spark, folder))
    assert got == [("Europe", "CLOSED", 2, pytest.approx(2 / 3)), ("Europe", None, 1, pytest.approx(1 / 3))]


def test_product_history_has_one_period_per_lasting_change(spark, make_feed):
    names = ["Kite", "Kite", "KITE", "KITE", "Kite II", "Kite II", "Kite", None]
    hours = [1, 2, 2, 2, 5, 900, 901, 2000]
    folder = make_feed(*[
        {"product_name": n, "extracted_at": dt.datetime(2018, 2, 1) + dt.timedelta(hours=h), "order_item_id": str(i)}
        for i, (n, h) in enumerate(zip(names, hours))
    ])
    got = warehouse_jobs.product_dim_history(spark, folder).orderBy("valid_from").collect()
    at = [dt.datetime(2018, 2, 1) + dt.timedelta(hours=h) for h in (1, 2, 5, 901, 2000)]
    # At one time the smallest name counts, however many lines have the other.
    assert [(r.product_key, r.product_name, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        (1, "Kite", at[0], at[1], False), (2, "KITE", at[1], at[2], False), (3, "Kite II", at[2], at[3], False),
        (4, "Kite", at[3], at[4], False), (5, "-1", at[4], None, True),
    ]


def test_rows_that_differ_by_microseconds_are_no_copies(spark, make_feed):
    at = dt.datetime(2018, 2, 1, 0, 0, 0, 1)
    folder = make_feed({"extracted_at": at}, {"extracted_at": at}, {"extracted_at": at.replace(microsecond=2)})
    assert _rows(feed_audit.duplicate_line_report(spark, folder)) == [("1", 3, 1, 1)]


def test_changes_of_resent_lines(spark, make_feed):
    days = [dt.datetime(2018, 2, d) for d in (1, 2, 3)]
    folder = make_feed(
        {"extracted_at": days[0], "order_date_dateorders": "1/5/2018 3:07", "sales": "20", "order_zipcode": "00725"},
        # The same time, number and postal code in other words; two rows of one version disagree.
        {"extracted_at": days[1], "order_date_dateorders": "01/05/2018 03:07", "sales": "20.000001", "order_zipcode": "725.0", "order_status": "B"},
        {"extracted_at": days[1], "order_date_dateorders": "01/05/2018 03:07", "sales": " NA ", "order_zipcode": None, "order_status": "A"},
        {"extracted_at": days[2], "order_date_dateorders": "not a date", "sales": "NA", "order_zipcode": "725", "order_status": " A "},
        {"extracted_at": days[2], "order_item_id": "2"}, {"extracted_at": days[2], "order_item_id": None},
    )
    assert _rows(warehouse_jobs.order_line_changes(spark, folder)) == sorted([
        (1, days[1], "order_status", "COMPLETE", "A"),
        (1, days[2], "order_date_dateorders", "01/05/2018 03:07", "not a date"),
        (1, days[2], "sales", "20.000001", None),
    ], key=str)


def test_customer_history_sees_only_the_past(spark, make_feed):
    lines = [  # order, ordered, shipped, late
        ("1", "1/5/2018 3:07", "1/9/2018 0:00", "1"), ("1", "1/5/2018 4:00", None, "0"), ("2", "1/9/2018 0:00", "1/8/2018 0:00", "0"),
        ("3", "1/9/2018 0:00", "3/1/2018 0:00", "1"), ("4", "2/9/2018 0:01", "2/9/2018 0:01", None), ("5", "5/1/2018 0:00", None, "1"),
    ]
    folder = make_feed(*[
        {"order_item_id": str(i), "order_id": o, "order_date_dateorders": at, "shipping_date_dateorders": shipped, "late_delivery_risk": late}
        for i, (o, at, shipped, late) in enumerate(lines, 1)
    ])
    got = _rows(analytics.customer_history_at_order(spark, folder).drop("customer_id", "order_time"))
    assert got == [
        (1, 0, 0.0, None, 0, None), (2, 1, 40.0, 4, 0, None), (3, 1, 40.0, 4, 0, None), (4, 3, 80.0, 31, 2, 0.5), (5, 4, 100.0, 81, 3, pytest.approx(2 / 3)),
    ]


def test_late_share_of_customers_who_share_addresses(spark, make_feed):
    homes = {"5": "A", "6": "A", "7": "B"}
    lines = [("5", "1"), ("5", "0"), ("6", "1"), ("7", "0"), ("5", None)]
    folder = make_feed(*[
        {"order_item_id": str(i), "customer_id": c, "customer_street": homes[c], "customer_city": "X",
         "customer_zipcode": "1", "late_delivery_risk": late}
        for i, (c, late) in enumerate(lines)
    ])
    assert _rows(analytics.late_delivery_by_customer_cluster(spark, folder)) == [
        (5, 2, 4, 2, pytest.approx(2 / 3)), (7, 1, 1, 0, 0.0),
    ]


def test_customer_segments_measure_recency_frequency_and_value(spark, make_feed):
    # Customers 1 and 2 buy once early on; 3 and 4 buy every day of two weeks, from a Monday on.
    orders = [(c, 1) for c in (1, 2)] + [(c, d) for c in (3, 4) for d in range(1, 15)]
    folder = make_feed(*[
        {"order_id": str(i), "order_item_id": str(i), "customer_id": str(c), "order_date_dateorders": f"1/{d}/2018 3:07"}
        for i, (c, d) in enumerate(orders, 1)
    ])
    got = {r.customer_id: r for r in analytics.customer_rfm_segments(spark, folder).collect()}
    assert {c: (r.recency_days, r.frequency, r.monetary) for c, r in got.items()} == {
        1: (13, 1, 20.0), 2: (13, 1, 20.0), 3: (0, 14, 280.0), 4: (0, 14, 280.0),
    }
    assert got[1].segment == got[2].segment != got[3].segment == got[4].segment


@pytest.mark.parametrize("report", [
    reports.top_products_by_category, reports.payment_type_sales_pivot, reports.country_sales_rank,
    reports.daily_running_sales, reports.sales_7day_moving_average, reports.department_yoy_growth,
    reports.segment_revenue, reports.profit_margin_by_category, reports.weekday_sales_profile,
    reports.top_customers_by_profit, reports.loss_making_orders,
])
def test_a_huge_amount_reaches_the_report(spark, make_feed, report):
    folder = make_feed({"order_profit_per_order": "1"}, {"order_item_id": "2", "order_id": "2", "sales": "1e40", "order_profit_per_order": "-1e40"})
    assert any(abs(v) > 1e38 for r in report(spark, folder).collect() for v in r if isinstance(v, float))


def test_sales_are_restated_when_corrections_arrive(spark, make_feed):
    def version(item, month, sales, extracted, order_date="1/5/2018 3:07"):
        return {"order_item_id": item, "sales": sales, "order_date_dateorders": order_date,
                "extracted_at": dt.datetime(2018, extracted, 1), "received_at": dt.datetime(2018, month, 28)}

    folder = make_feed(
        version("1", 2, "20", 2), version("1", 4, "30", 4), version("1", 5, "99", 3),  # the last one arrives too late to count
        version("2", 2, "10", 2), version("2", 4, "10", 4, "2/5/2018 3:07"),  # moves to another order month
        version("3", 4, "7", 4, None), version(None, 6, "5", 6),
    )
    day = dt.date
    assert _rows(warehouse_jobs.sales_restatement_by_month(spark, folder)) == [
        (day(2018, 1, 1), day(2018, 2, 1), 2, 30.0, 1.0), (day(2018, 1, 1), day(2018, 3, 1), 2, 30.0, 1.0),
        (day(2018, 1, 1), day(2018, 4, 1), 1, 30.0, 1.0), (day(2018, 1, 1), day(2018, 5, 1), 1, 30.0, 1.0),
        (day(2018, 1, 1), day(2018, 6, 1), 1, 30.0, 1.0),
        (day(2018, 2, 1), day(2018, 4, 1), 1, 10.0, 1.0), (day(2018, 2, 1), day(2018, 5, 1), 1, 10.0, 1.0),
        (day(2018, 2, 1), day(2018, 6, 1), 1, 10.0, 1.0),
    ]


def test_hotspots_need_a_rise_over_every_broader_segment(spark, make_feed):
    def lines(number, late, **values):
        return [{"late_delivery_risk": "1" if i < late else "0", **values} for i in range(number)]

    rows = [
        *lines(20, 12, shipping_mode="Air", market="Asia"), *lines(20, 2, shipping_mode="Air", market="Europe"),
        *lines(20, 2, shipping_mode="Sea", market="Asia"), *lines(140, 14, shipping_mode="Sea", market="Europe"),
        *lines(1, 1, shipping_mode="Rail", market="Europe"),  # late, but under one percent of all lines
    ]
    folder = make_feed(*[r | {"order_item_id": str(i)} for i, r in enumerate(rows)])
    got = _rows(analytics.late_delivery_hotspots(spark, folder), "shipping_mode", "market", "lines", "late_lines", "late_share", "broader_share")
    everywhere = 31 / 201
    assert got == [("Air", "Asia", 20, 12, 0.6, 0.35), ("Air", None, 40, 14, 0.35, everywhere), (None, "Asia", 40, 14, 0.35, everywhere)]
    assert _rows(analytics.late_delivery_hotspots(spark, make_feed())) == []
