"""The classic fifteen-purchase sample and its ten published answers,
plus hand-made edge cases: ties, the join day and the promotion's last day."""

import datetime as dt

import pytest

from casebook.plans import loyalty
from casebook.sources.tables import MEMBERS, MENU, PURCHASES

D = dt.date


def _purchases(spark, rows):
    stamped = [(c, d, p, dt.datetime(d.year, d.month, d.day, 12) if d else dt.datetime(2021, 1, 1)) for c, d, p in rows]
    return spark.createDataFrame(stamped, PURCHASES)


SALES = [
    ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2), ("A", D(2021, 1, 10), 3),
    ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
    ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1), ("B", D(2021, 1, 11), 1),
    ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
    ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
]


@pytest.fixture(scope="module")
def sample(spark):
    purchases = _purchases(spark, SALES)
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], MENU)
    members = spark.createDataFrame([("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))], MEMBERS)
    return purchases, menu, members


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_total_spent(sample):
    p, m, _ = sample
    assert _bag(loyalty.total_spent(p, m)) == [("A", 76), ("B", 74), ("C", 36)]


def test_days_visited(sample):
    p, _, _ = sample
    assert _bag(loyalty.days_visited(p)) == [("A", 4), ("B", 6), ("C", 2)]


def test_first_purchase_keeps_repeats(sample):
    p, m, _ = sample
    got = [(c, n) for c, _, n in _bag(loyalty.first_purchase(p, m))]
    assert sorted(got) == sorted([("A", "sushi"), ("A", "curry"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")])


def test_top_seller(sample):
    p, m, _ = sample
    assert _bag(loyalty.top_seller(p, m)) == [(3, "ramen", 8)]


def test_favourite_item_keeps_ties(sample):
    p, m, _ = sample
    got = sorted((c, n) for c, _, n, _ in loyalty.favourite_item(p, m).collect())
    assert got == sorted([("A", "ramen"), ("B", "ramen"), ("B", "curry"), ("B", "sushi"), ("C", "ramen")])


def test_first_after_join(sample):
    p, m, b = sample
    got = sorted((c, n) for c, _, n in loyalty.first_after_join(p, m, b).collect())
    assert got == [("A", "ramen"), ("B", "sushi")]


def test_last_before_join(sample):
    p, m, b = sample
    got = sorted((c, n) for c, _, n in loyalty.last_before_join(p, m, b).collect())
    assert got == sorted([("A", "sushi"), ("A", "curry"), ("B", "sushi")])


def test_spend_before_join(sample):
    p, m, b = sample
    assert _bag(loyalty.spend_before_join(p, m, b)) == [("A", 2, 25), ("B", 3, 40)]


def test_lifetime_points(sample):
    p, m, _ = sample
    assert _bag(loyalty.lifetime_points(p, m)) == [("A", 860), ("B", 940), ("C", 360)]


def test_promo_points(sample):
    p, m, b = sample
    assert _bag(loyalty.promo_period_points(p, m, b)) == [("A", 1370), ("B", 820)]


def test_top_seller_tie_and_unknown_products(spark):
    purchases = _purchases(spark, [("X", D(2021, 1, 1), 1), ("Y", D(2021, 1, 2), 2), (None, D(2021, 1, 3), 9),
                                   ("Z", D(2021, 1, 3), None)])
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "Sushi", 10)], MENU)
    assert _bag(loyalty.top_seller(purchases, menu)) == [(1, "sushi", 1), (2, "Sushi", 1)]


def test_promo_week_boundary_and_null_price(spark):
    # day +6 doubles, day +7 does not; a NULL price earns nothing
    purchases = _purchases(spark, [("A", D(2021, 1, 16), 2), ("A", D(2021, 1, 17), 2), ("A", D(2021, 1, 12), 3)])
    menu = spark.createDataFrame([(2, "curry", 15), (3, "special", None)], MENU)
    members = spark.createDataFrame([("A", D(2021, 1, 10))], MEMBERS)
    assert _bag(loyalty.promo_period_points(purchases, menu, members)) == [("A", 15 * 20 + 15 * 10)]


def test_member_with_null_join_date_earns_standard_rate(spark):
    purchases = _purchases(spark, [("A", D(2021, 1, 5), 2)])
    menu = spark.createDataFrame([(2, "curry", 15)], MENU)
    members = spark.createDataFrame([("A", None)], MEMBERS)
    assert _bag(loyalty.promo_period_points(purchases, menu, members)) == [("A", 150)]
    assert _bag(loyalty.first_after_join(purchases, menu, members)) == []


def test_exact_customer_ids(spark):
    # padded and lower-cased ids are other customers, and match no member
    purchases = _purchases(spark, [("C1", D(2021, 1, 1), 1), ("c1", D(2021, 1, 1), 1), ("C1 ", D(2021, 1, 2), 1)])
    menu = spark.createDataFrame([(1, "sushi", 10)], MENU)
    members = spark.createDataFrame([("C1", D(2020, 1, 1)), ("C2", D(2020, 1, 1))], MEMBERS)
    assert len(_bag(loyalty.total_spent(purchases, menu))) == 3
    assert _bag(loyalty.members_without_purchases(members, purchases)) == [("C2", D(2020, 1, 1))]
    anomalies = _bag(loyalty.customer_id_anomalies(purchases, members))
    assert anomalies == [("C1 ", "C1", 1), ("c1", "C1", 1)]


def test_customer_summary_matches_the_single_answers(sample):
    p, m, b = sample
    rows = {r["customer_id"]: r for r in loyalty.customer_summary(p, m, b).collect()}
    assert rows["A"]["total_spent"] == 76 and rows["A"]["days_visited"] == 4
    assert rows["A"]["spend_before_join"] == 25 and rows["A"]["lifetime_points_earned"] == 860
    assert rows["C"]["is_member"] is False and rows["C"]["spend_before_join"] is None
    assert rows["B"]["first_visit"] == D(2021, 1, 1) and rows["B"]["last_visit"] == D(2021, 2, 1)


def test_menu_name_conflicts(spark):
    menu = spark.createDataFrame([(1, "sushi", 11), (26, "Sushi", 12), (29, "sushi ", None), (3, None, 4),
                                  (4, "udon", 5)], MENU)
    assert _bag(loyalty.menu_name_conflicts(menu)) == [("sushi", [1, 26, 29], ["Sushi", "sushi", "sushi "], 11, 12)]
