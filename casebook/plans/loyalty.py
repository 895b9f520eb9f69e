"""Restaurant loyalty analytics over ``purchases``, ``menu`` and ``members``.

``purchases`` is the fact table (one row per item bought; identical rows are
separate purchases), ``menu`` a small product dimension and ``members`` the
loyalty-program enrolments. Customer ids are compared exactly, as stored.

Plan shape, for very large ``purchases``:

* the menu join is left to the planner, which broadcasts the menu while its
  estimated size stays under ``spark.sql.autoBroadcastJoinThreshold`` and
  falls back to a shuffled join otherwise;
* every per-customer figure is an aggregate (partial aggregation on the map
  side), so a customer holding a large share of all purchases is no hot
  spot; per-customer rankings rank pre-aggregated counts (at most one row per
  product), and "first day" / "last day" answers join the per-customer
  extreme day back on (customer, day), which spreads a busy customer over
  many tasks;
* windows run only over per-customer months or days, which are bounded by
  the calendar, never over raw purchase rows.

Each ``*_SQL`` constant states the same answer in plain SQL over tables of
the same names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions.columns import first_match_rate, id_key, month_start, name_key, months_between_calendar
from casebook.operators.numbering import running_total, running_total_before
from casebook.operators.ranking import rows_at_extreme, rows_in_top_dense_ranks
from casebook.operators.tasks import deal_rows
from casebook.session import ensure_checkpoint_dir
from casebook.sources.tables import read_table

BONUS_PRODUCT = "sushi"
BASE_RATE = 10
BONUS_RATE = 20
PROMO_DAYS = 7


def standard_points(price: str = "price", product_name: str = "product_name",
                    bonus_product: str = BONUS_PRODUCT):
    """Points of one purchase: 20 per unit of price on the bonus product, else 10."""
    return first_match_rate(F.col(price), [(F.col(product_name) == F.lit(bonus_product), BONUS_RATE)], BASE_RATE)


def promo_points(bonus_product: str = BONUS_PRODUCT, promo_days: int = PROMO_DAYS):
    """Points under the member promotion.

    20 per unit from the join day to ``promo_days - 1`` days after it, else 20
    on the bonus product, else 10; bonuses do not stack and a NULL join day
    never opens the promotion week.
    """
    in_week = F.col("order_date").between(F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1))
    return first_match_rate(F.col("price"), [(in_week, BONUS_RATE),
                                              (F.col("product_name") == F.lit(bonus_product), BONUS_RATE)],
                            BASE_RATE)


def _on_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with its name and price."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")


def _known_customers(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("customer_id").isNotNull())


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """Purchases as counts ``n`` per customer, day and product, walk-ins included.

    The ten loyalty questions can be asked of this table as well as of the
    purchases themselves. Stored once, it answers them all from one scan.
    Few purchases share a group, so they are dealt to tasks before counting.
    """
    return deal_rows(purchases, "customer_id", "order_date").groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def _with_counts(purchases: DataFrame) -> DataFrame:
    """Purchases with a count ``n``, which is 1 for a single purchase."""
    return purchases if "n" in purchases.columns else purchases.withColumn("n", F.lit(1))


def _daily_counts(purchases: DataFrame) -> DataFrame:
    """Known customers' purchases as counts ``n`` per customer, day and product.

    Counted before any join, so that a customer with a large share of all
    purchases brings at most one row per day and product to the join.
    """
    known = _known_customers(purchases)
    return known if "n" in known.columns else purchase_counts(known)


def _each_item():
    """One row for each of the ``n`` purchases that a row stands for."""
    return F.explode(F.array_repeat("product_name", F.col("n").cast("int")))


def _member_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' daily counts of menu products, with the member's join date."""
    counts = _daily_counts(purchases)
    return _on_menu(counts.join(members.select("customer_id", "join_date"), "customer_id", "inner"), menu)


# --- the ten loyalty questions ---------------------------------------------

def total_spent(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Amount each customer spent on menu items (NULL prices skipped)."""
    return (_on_menu(_known_customers(_with_counts(purchases)), menu)
            .groupBy("customer_id").agg(F.sum(F.col("price") * F.col("n")).alias("total_spent")))


TOTAL_SPENT_SQL = """
SELECT p.customer_id, SUM(m.price) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL
GROUP BY p.customer_id
"""


def days_visited(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer; unknown products count as visits."""
    return (_known_customers(purchases).groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("days_visited")))


DAYS_VISITED_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every item each customer bought on their first day, repeats and ties kept."""
    counted = _on_menu(_known_customers(_with_counts(purchases)).where(F.col("order_date").isNotNull()), menu)
    first = rows_at_extreme(counted, ["customer_id"], "order_date", largest=False)
    return first.select("customer_id", "order_date", _each_item().alias("product_name"))


FIRST_PURCHASE_SQL = """
WITH c AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(order_date) AS d FROM c GROUP BY customer_id)
SELECT c.customer_id, c.order_date, c.product_name
FROM c JOIN f ON c.customer_id = f.customer_id AND c.order_date = f.d
"""


def top_seller(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most bought product or products overall, by product id."""
    counts = (_on_menu(_with_counts(purchases), menu).groupBy("product_id", "product_name")
              .agg(F.sum("n").alias("total_bought")))
    return rows_at_extreme(counts, [], "total_bought").select("product_id", "product_name", "total_bought")


TOP_SELLER_SQL = """
WITH c AS (
  SELECT m.product_id, m.product_name, COUNT(*) AS total_bought
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY m.product_id, m.product_name)
SELECT * FROM c WHERE total_bought = (SELECT MAX(total_bought) FROM c)
"""


def _customer_product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return (_on_menu(_known_customers(_with_counts(purchases)), menu)
            .groupBy("customer_id", "product_id", "product_name")
            .agg(F.sum("n").alias("times_bought")))


def favourite_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought products, ties kept; same-named products stay apart."""
    counts = _customer_product_counts(purchases, menu)
    return rows_at_extreme(counts, ["customer_id"], "times_bought")


FAVOURITE_ITEM_SQL = """
WITH c AS (
  SELECT p.customer_id, m.product_id, m.product_name, COUNT(*) AS times_bought
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL
  GROUP BY p.customer_id, m.product_id, m.product_name)
SELECT c.* FROM c
JOIN (SELECT customer_id, MAX(times_bought) AS b FROM c GROUP BY customer_id) x
  ON c.customer_id = x.customer_id AND c.times_bought = x.b
"""


def _member_visit(purchases: DataFrame, menu: DataFrame, members: DataFrame, side: str,
                  item_col: str) -> DataFrame:
    counted = _member_purchases(purchases, menu, members)
    if side == "after":
        qualifying, earliest = counted.where(F.col("order_date") > F.col("join_date")), True
    elif side == "from":
        qualifying, earliest = counted.where(F.col("order_date") >= F.col("join_date")), True
    elif side == "before":
        qualifying, earliest = counted.where(F.col("order_date") < F.col("join_date")), False
    else:
        raise ValueError(side)
    picked = rows_at_extreme(qualifying, ["customer_id"], "order_date", largest=not earliest)
    return picked.select("customer_id", "order_date", _each_item().alias(item_col))


def first_after_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items of each member's first visit strictly after the join day."""
    return _member_visit(purchases, menu, members, "after", "first_item")


def first_visit_from_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items of each member's first visit on or after the join day."""
    return _member_visit(purchases, menu, members, "from", "first_item")


def last_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items of each member's last visit strictly before the join day."""
    return _member_visit(purchases, menu, members, "before", "trigger_item")


def _member_visit_sql(op: str, agg: str, item: str) -> str:
    return f"""
WITH c AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date {op} b.join_date),
f AS (SELECT customer_id, {agg}(order_date) AS d FROM c GROUP BY customer_id)
SELECT c.customer_id, c.order_date, c.product_name AS {item}
FROM c JOIN f ON c.customer_id = f.customer_id AND c.order_date = f.d
"""


FIRST_AFTER_JOIN_SQL = _member_visit_sql(">", "MIN", "first_item")
FIRST_VISIT_FROM_JOIN_SQL = _member_visit_sql(">=", "MIN", "first_item")
LAST_BEFORE_JOIN_SQL = _member_visit_sql("<", "MAX", "trigger_item")


def spend_before_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member before the join day."""
    counted = _member_purchases(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    return counted.groupBy("customer_id").agg(F.sum("n").alias("total_items"),
                                              F.sum(F.col("price") * F.col("n")).alias("total_spent"))


SPEND_BEFORE_JOIN_SQL = """
SELECT p.customer_id, COUNT(*) AS total_items, SUM(m.price) AS total_spent
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""


def lifetime_points(purchases: DataFrame, menu: DataFrame, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Points per customer: 10 per unit of price, 20 on the bonus product; members or not."""
    counted = _on_menu(_known_customers(_with_counts(purchases)), menu)
    points = standard_points(bonus_product=bonus_product) * F.col("n")
    return counted.groupBy("customer_id").agg(F.sum(points).alias("lifetime_points_earned"))


LIFETIME_POINTS_SQL = """
SELECT p.customer_id,
       SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS lifetime_points_earned
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL
GROUP BY p.customer_id
"""


def promo_period_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                        start: dt.date = dt.date(2021, 1, 1), end: dt.date = dt.date(2021, 1, 31),
                        out: str = "january_points", bonus_product: str = BONUS_PRODUCT,
                        promo_days: int = PROMO_DAYS) -> DataFrame:
    """Members' points for purchases dated from ``start`` to ``end`` inclusive.

    Purchases from before joining count too; only the period filters them.
    """
    counted = (_member_purchases(purchases, menu, members)
               .where(F.col("order_date").between(F.lit(start), F.lit(end))))
    return counted.groupBy("customer_id").agg(
        F.sum(promo_points(bonus_product, promo_days) * F.col("n")).alias(out))


PROMO_POINTS_SQL = """
SELECT p.customer_id,
       SUM(m.price * CASE WHEN p.order_date BETWEEN b.join_date AND b.join_date + 6 THEN 20
                          WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS january_points
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
GROUP BY p.customer_id
"""


# --- customer profiles and extensions --------------------------------------

def customer_day_facts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per (customer, order day): spend and points on menu items, NULL-skipping sums.

    The additive building block of the customer profile; non-menu purchases
    still make the day a visit.
    """
    known = deal_rows(_known_customers(purchases).select("customer_id", "order_date", "product_id"), "customer_id", "order_date")
    rows = known.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    return rows.groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("spent"),
        F.sum(standard_points()).alias("points"))


def profile_from_day_facts(day_facts: DataFrame, members: DataFrame) -> DataFrame:
    """One profile row per customer from their per-day facts and membership."""
    flagged = members.select("customer_id", "join_date", F.lit(True).alias("__member"))
    days = day_facts.join(flagged, "customer_id", "left")
    return days.groupBy("customer_id").agg(
        F.sum("spent").alias("total_spent"),
        F.count("order_date").alias("days_visited"),
        F.coalesce(F.max("__member"), F.lit(False)).alias("is_member"),
        F.max("join_date").alias("join_date"),
        F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("spent"))).alias("spend_before_join"),
        F.sum("points").alias("lifetime_points_earned"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
    )


def customer_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Spend, visits, membership, spend before joining and points per customer.

    Two aggregation levels: per (customer, day), which spreads a busy
    customer over many tasks, then per customer over at most one row per day.
    """
    return profile_from_day_facts(customer_day_facts(purchases, menu), members)


CUSTOMER_SUMMARY_SQL = """
WITH r AS (
  SELECT p.customer_id, p.order_date, m.price,
         m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END AS pts
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL)
SELECT r.customer_id, SUM(r.price) AS total_spent, COUNT(DISTINCT r.order_date) AS days_visited,
       MAX(b.customer_id) IS NOT NULL AS is_member, MAX(b.join_date) AS join_date,
       SUM(CASE WHEN r.order_date < b.join_date THEN r.price END) AS spend_before_join,
       SUM(r.pts) AS lifetime_points_earned, MIN(r.order_date) AS first_visit, MAX(r.order_date) AS last_visit
FROM r LEFT JOIN members b ON r.customer_id = b.customer_id
GROUP BY r.customer_id
"""


def top_items_per_customer(purchases: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's products within their ``k`` highest purchase counts, ties kept."""
    counts = _customer_product_counts(purchases, menu)
    return rows_in_top_dense_ranks(counts, ["customer_id"], "times_bought", k, rank_col="item_rank")


TOP3_ITEMS_SQL = """
WITH c AS (
  SELECT p.customer_id, m.product_id, m.product_name, COUNT(*) AS times_bought
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL
  GROUP BY p.customer_id, m.product_id, m.product_name),
r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY times_bought DESC) AS INTEGER) AS item_rank
      FROM c)
SELECT * FROM r WHERE item_rank <= 3
"""


def visit_intervals(purchases: DataFrame) -> DataFrame:
    """Visit days, mean gap and longest gap between consecutive visit days.

    The window runs over each customer's distinct visit days, at most one row
    per calendar day.
    """
    days = (_known_customers(purchases).where(F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.max("gap").alias("max_gap_days"))
    return (per_customer.where(F.col("visit_days") >= 2)
            .select("customer_id", "visit_days",
                    (F.datediff("last_day", "first_day") / (F.col("visit_days") - 1)).cast("double")
                    .alias("mean_gap_days"),
                    F.col("max_gap_days").cast("int").alias("max_gap_days")))


VISIT_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM purchases
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, COUNT(*) AS visit_days,
       CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def customer_churn(purchases: DataFrame, members: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Members who have stayed away longer than their mean gap between visits.

    ``as_of`` is the day to count from, by default the latest purchase day of
    all. Members with a single visit day have no usual gap and are left out.
    """
    visits = (_known_customers(purchases).groupBy("customer_id")
              .agg(F.max("order_date").alias("last_visit"), F.min("order_date").alias("first_visit"),
                   F.count_distinct("order_date").alias("days")).where(F.col("days") >= 2))
    today = purchases.agg(F.max("order_date")).scalar() if as_of is None else F.lit(as_of)
    away = F.datediff(today, "last_visit")
    gap = (F.datediff("last_visit", "first_visit") / (F.col("days") - 1)).cast("double")
    return (visits.join(members.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "last_visit", away.alias("days_since_visit"), gap.alias("mean_gap_days"))
            .where(F.col("days_since_visit") > F.col("mean_gap_days")))


CUSTOMER_CHURN_SQL = """
WITH v AS (SELECT customer_id, MAX(order_date) AS last_visit, MIN(order_date) AS first_visit,
                  COUNT(DISTINCT order_date) AS days
           FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1),
g AS (SELECT customer_id, last_visit,
             CAST((SELECT MAX(order_date) FROM purchases) - last_visit AS INTEGER) AS days_since_visit,
             CAST(last_visit - first_visit AS DOUBLE) / (days - 1) AS mean_gap_days
      FROM v WHERE days >= 2 AND customer_id IN (SELECT customer_id FROM members))
SELECT * FROM g WHERE days_since_visit > mean_gap_days
"""


def _fifths(customers: DataFrame, value: str, score: str) -> DataFrame:
    """``value`` and its ``score``: 1 plus the fifths of all customers that lie strictly below it.

    Ranks distinct values with their counts. The running count is taken over
    slices of the value range, so no task sees all values.
    """
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    below = running_total_before(counts, value, "n", "below", "total")
    return below.select(F.col(value).alias(f"__{value}"),
                        (F.floor(5 * F.col("below") / F.col("total")) + 1).cast("int").alias(score))


def customer_scores(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Scores from 1 (lowest) to 5 for how recently, how often and for how much each customer bought.

    A score is 1 plus the whole fifths of customers with a strictly lower
    figure, so customers with equal figures have equal scores.
    """
    daily = (_on_menu(_daily_counts(purchases).where(F.col("order_date").isNotNull()), menu)
             .groupBy("customer_id", "order_date").agg(F.sum(F.col("price") * F.col("n")).alias("spent")))
    customers = daily.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"), F.count(F.lit(1)).alias("days_visited"),
        F.coalesce(F.sum("spent"), F.lit(0)).alias("total_spent"))
    # Each score reads the customers again, so they are computed from the purchases once.
    ensure_checkpoint_dir(purchases.sparkSession)
    scored = customers = customers.checkpoint()
    for value, score in (("last_visit", "recency_score"), ("days_visited", "visits_score"), ("total_spent", "spend_score")):
        fifths = _fifths(customers, value, score)
        scored = scored.join(fifths, scored[value] == fifths[f"__{value}"]).drop(f"__{value}")
    return scored


CUSTOMER_SCORES_SQL = """
WITH c AS (SELECT p.customer_id, MAX(p.order_date) AS last_visit, COUNT(DISTINCT p.order_date) AS days_visited,
                  COALESCE(SUM(m.price), 0) AS total_spent
           FROM purchases p JOIN menu m ON p.product_id = m.product_id
           WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_visit) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY days_visited) - 1) // COUNT(*) OVER () AS INTEGER) AS visits_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_spent) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM c
"""


def bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu products bought on the same visit, and how much more often than chance.

    A visit is one customer's day. It becomes a single row with its distinct
    products, at most the whole menu; pairs are counted before the shuffle.
    """
    items = (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_id", "order_date", "product_id").distinct()
             .join(menu.select("product_id"), "product_id", "left_semi"))
    visits = items.groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    # Each product is also paired with itself, which counts its own visits; the pair of NULLs counts all visits.
    nobody = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 1, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = (visits.select(F.explode(F.concat(pairs, nobody)).alias("pair"))
              .groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n")))
    single = counts.where("a = b")
    visits_a = single.select(F.col("a").alias("product_a"), F.col("n").alias("visits_a"))
    visits_b = single.select(F.col("a").alias("product_b"), F.col("n").alias("visits_b"))
    everything = counts.where("a IS NULL").select("n").scalar()
    lift = F.col("visits_both").cast("double") * everything / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return (counts.where("a < b").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                                         F.col("n").alias("visits_both"))
            .join(visits_a, "product_a").join(visits_b, "product_b")
            .select("product_a", "product_b", "visits_both", "visits_a", "visits_b", lift.alias("lift")))


BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT customer_id, order_date, product_id FROM purchases
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IN (SELECT product_id FROM menu)),
s AS (SELECT product_id, COUNT(*) AS n FROM i GROUP BY 1),
v AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM i)),
b AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS visits_both
      FROM i x JOIN i y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT b.*, sa.n AS visits_a, sb.n AS visits_b, CAST(visits_both AS DOUBLE) * v.n / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM b JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b, v
"""


def monthly_spend_running(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Spend per customer and calendar month, with the running total to date."""
    counted = _on_menu(_known_customers(purchases).where(F.col("order_date").isNotNull()), menu)
    monthly = (counted.groupBy("customer_id", month_start("order_date").alias("month"))
               .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("month_spent")))
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_spent", F.sum("month_spent").over(w))


MONTHLY_SPEND_RUNNING_SQL = """
WITH m AS (
  SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
         COALESCE(SUM(m.price), 0) AS month_spent
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL
  GROUP BY 1, 2)
SELECT *, SUM(month_spent) OVER (PARTITION BY customer_id ORDER BY month) AS running_spent FROM m
"""


def spend_around_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame, weeks: int = 12) -> DataFrame:
    """Members' purchases and spend in each of the ``weeks`` weeks before and after joining.

    Week 0 is the join day and the six days after it. A member counts in a week
    if the purchases cover all its days, whether or not they bought anything.
    """
    first, last = purchases.agg(F.min("order_date"), F.max("order_date")).first()
    start = F.date_add("join_date", F.col("week") * 7)
    covered = (start >= F.lit(first).cast("date")) & (F.date_add(start, 6) <= F.lit(last).cast("date"))
    # Members who joined on one day are observed in the same weeks.
    observed = (members.where(F.col("join_date").isNotNull()).groupBy("join_date").agg(F.count(F.lit(1)).alias("n"))
                .select("join_date", "n", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))).alias("week"))
                .where(covered).groupBy("week").agg(F.sum("n").alias("members")))
    week = F.floor(F.datediff("order_date", "join_date") / 7).cast("int")
    bought = (_member_purchases(purchases, menu, members).withColumn("week", week)
              .where(F.col("week").between(-weeks, weeks) & covered)
              .groupBy("week", "customer_id").agg(F.sum("n").alias("n"), F.sum(F.col("price") * F.col("n")).alias("spent"))
              .groupBy("week").agg(F.count(F.lit(1)).alias("buyers"), F.sum("n").alias("purchases"),
                                   F.sum("spent").alias("spent")))
    return (observed.join(bought, "week", "left").na.fill(0, ["buyers", "purchases", "spent"])
            .select("week", "members", "buyers", "purchases", "spent",
                    (F.col("spent") / F.col("members")).alias("spent_per_member")))


SPEND_AROUND_JOINING_SQL = """
WITH s AS (SELECT MIN(order_date) AS first, MAX(order_date) AS last FROM purchases),
o AS (SELECT CAST(w.week AS INTEGER) AS week, b.customer_id, CAST(b.join_date + 7 * CAST(w.week AS INTEGER) AS DATE) AS start
      FROM members b, range(-12, 13) w(week) WHERE b.join_date IS NOT NULL),
c AS (SELECT o.* FROM o, s WHERE o.start >= s.first AND o.start + 6 <= s.last),
p AS (SELECT c.week, p.customer_id, m.price FROM c JOIN purchases p
      ON p.customer_id = c.customer_id AND p.order_date BETWEEN c.start AND c.start + 6
      JOIN menu m ON m.product_id = p.product_id),
t AS (SELECT week, COUNT(DISTINCT customer_id) AS buyers, COUNT(*) AS purchases, SUM(price) AS spent FROM p GROUP BY 1)
SELECT c.week, COUNT(*) AS members, COALESCE(ANY_VALUE(t.buyers), 0) AS buyers,
       COALESCE(ANY_VALUE(t.purchases), 0) AS purchases, COALESCE(ANY_VALUE(t.spent), 0) AS spent,
       COALESCE(ANY_VALUE(t.spent), 0) / CAST(COUNT(*) AS DOUBLE) AS spent_per_member
FROM c LEFT JOIN t ON t.week = c.week GROUP BY c.week
"""


def cohort_activity(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Active members per join-month cohort and months since joining."""
    cohorts = (members.where(F.col("join_date").isNotNull())
               .select("customer_id", "join_date", month_start("join_date").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per customer and active month first: a busy customer shrinks to
    # a few dozen rows before the join with members.
    active = (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    offsets = (active.join(cohorts, "customer_id")
               .select("customer_id", "cohort_month",
                       months_between_calendar("month", "join_date").alias("months_since_join"))
               .where(F.col("months_since_join") >= 0))
    counts = offsets.groupBy("cohort_month", "months_since_join").agg(
        F.count_distinct("customer_id").alias("active_members"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_join", "active_members", "cohort_size")


COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT customer_id, join_date, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month
           FROM members WHERE join_date IS NOT NULL),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, p.customer_id,
             CAST((year(p.order_date) - year(c.join_date)) * 12 + month(p.order_date) - month(c.join_date) AS INTEGER) AS m
      FROM purchases p JOIN c ON p.customer_id = c.customer_id WHERE p.order_date IS NOT NULL)
SELECT a.cohort_month, a.m AS months_since_join, COUNT(DISTINCT a.customer_id) AS active_members, s.cohort_size
FROM a JOIN s ON a.cohort_month = s.cohort_month WHERE a.m >= 0
GROUP BY a.cohort_month, a.m, s.cohort_size
"""


def members_without_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members whose id appears on no purchase, exactly as stored."""
    buyers = purchases.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return members.join(buyers, "customer_id", "left_anti").select("customer_id", "join_date")


MEMBERS_WITHOUT_PURCHASES_SQL = """
SELECT customer_id, join_date FROM members b
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = b.customer_id)
"""


def menu_name_conflicts(menu: DataFrame) -> DataFrame:
    """Dish names (ignoring case and padding) listed under several product ids."""
    keyed = menu.where(F.col("product_name").isNotNull()).withColumn("name_key", name_key("product_name"))
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("__n"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.array_sort(F.collect_set("product_name")).alias("spellings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    return grouped.where(F.col("__n") >= 2).drop("__n")


def product_daily_running_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per product and day, with running totals per product."""
    counted = _on_menu(purchases.where(F.col("order_date").isNotNull()), menu)
    daily = counted.groupBy("product_id", "order_date").agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"))
    w = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("product_id", "order_date", "units", "revenue",
                        F.sum("units").over(w).alias("running_units"),
                        F.sum("revenue").over(w).alias("running_revenue"))


PRODUCT_DAILY_RUNNING_SQL = """
WITH d AS (
  SELECT p.product_id, p.order_date, COUNT(*) AS units, COALESCE(SUM(m.price), 0) AS revenue
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, SUM(units) OVER (PARTITION BY product_id ORDER BY order_date) AS running_units,
       SUM(revenue) OVER (PARTITION BY product_id ORDER BY order_date) AS running_revenue
FROM d
"""


def points_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One ledger row per counted purchase with its price, membership and points."""
    counted = _on_menu(_known_customers(purchases), menu)
    flagged = members.select("customer_id", F.lit(True).alias("__member"))
    return (counted.join(flagged, "customer_id", "left")
            .select("customer_id", "order_date", "product_id", "recorded_at", "price",
                    F.coalesce(F.col("__member"), F.lit(False)).alias("is_member"),
                    standard_points().alias("points")))


POINTS_LEDGER_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, p.recorded_at, m.price,
       b.customer_id IS NOT NULL AS is_member,
       m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END AS points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
WHERE p.customer_id IS NOT NULL
"""


def points_balance(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The points ledger with each customer's balance after the purchase, in order of arrival.

    Purchases that arrive at the same moment share a balance.
    """
    ledger = points_ledger(purchases, menu, members)
    return running_total(ledger, ["customer_id"], "recorded_at", "points", "balance").select(
        "customer_id", "recorded_at", "product_id", "points", "balance")


POINTS_BALANCE_SQL = f"""
SELECT customer_id, recorded_at, product_id, points,
       SUM(points) OVER (PARTITION BY customer_id ORDER BY recorded_at) AS balance
FROM ({POINTS_LEDGER_SQL})
"""


def member_vs_nonmember_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly customers, purchases and spend by membership status at purchase time."""
    counted = _on_menu(_daily_counts(purchases.where(F.col("order_date").isNotNull())), menu)
    status = (F.when(F.col("join_date").isNotNull() & (F.col("join_date") <= F.col("order_date")),
                     F.lit("member")).otherwise(F.lit("non_member")))
    tagged = (counted.join(members.select("customer_id", "join_date"), "customer_id", "left")
              .select("customer_id", month_start("order_date").alias("month"), status.alias("status"), "n", "price"))
    per_customer = tagged.groupBy("month", "status", "customer_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("price") * F.col("n")).alias("s"))
    return per_customer.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").alias("purchases"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("spent"))


MEMBER_VS_NONMEMBER_SQL = """
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       CASE WHEN b.join_date IS NOT NULL AND b.join_date <= p.order_date THEN 'member' ELSE 'non_member' END AS status,
       COUNT(DISTINCT p.customer_id) AS customers, COUNT(*) AS purchases, COALESCE(SUM(m.price), 0) AS spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL
GROUP BY 1, 2
"""


def monthly_member_points(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' promotion points for every calendar month."""
    counted = _member_purchases(purchases, menu, members).where(F.col("order_date").isNotNull())
    return counted.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.sum(promo_points() * F.col("n")).alias("points"))


MONTHLY_MEMBER_POINTS_SQL = """
SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       SUM(m.price * CASE WHEN p.order_date BETWEEN b.join_date AND b.join_date + 6 THEN 20
                          WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS points
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
"""


def customer_id_anomalies(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Purchase ids that match exactly one member only after trimming and upper-casing."""
    raw = (purchases.where(F.col("customer_id").isNotNull())
           .groupBy(F.col("customer_id").alias("raw_customer_id")).agg(F.count(F.lit(1)).alias("rows")))
    unmatched = raw.join(members.select(F.col("customer_id").alias("raw_customer_id")),
                         "raw_customer_id", "left_anti")
    canonical = (members.groupBy(id_key("customer_id").alias("__key"))
                 .agg(F.count(F.lit(1)).alias("__n"), F.min("customer_id").alias("member_id"))
                 .where(F.col("__n") == 1))
    matched = unmatched.join(canonical, id_key("raw_customer_id") == canonical["__key"], "inner")
    return matched.select("raw_customer_id", "member_id", "rows")


def approx_daily_customers(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per day, with exact row counts.

    Each task builds one small HyperLogLog sketch per day (``hll_sketch_agg``)
    and only sketches cross the shuffle, instead of every distinct
    (day, customer) pair. At ``lg_config_k`` 14 the relative standard error
    is under 1%; small days stay in the sketch's exact list mode.
    """
    return (purchases.where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
                F.count(F.lit(1)).alias("rows")))


def approx_top_products(purchases: DataFrame, menu: DataFrame, share: float = 0.01) -> DataFrame:
    """Products bought at least ``share`` of the time, with their purchase counts.

    The product key is bounded by the menu, so the counts are exact partial
    aggregates (each task ships at most one row per product), which is the
    cheapest plan and well within any approximation bound.
    """
    counts = (_on_menu(purchases, menu).groupBy("product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("approx_count")))
    # The total runs over the per-product counts, at most one row per menu
    # product, so one window over all of them reads purchases only once.
    with_total = counts.withColumn("__total", F.sum("approx_count").over(Window.partitionBy()))
    heavy = with_total.where(F.col("approx_count") * F.lit(1.0) >= F.col("__total") * F.lit(share))
    return heavy.select("product_id", "product_name", "approx_count")


def unmatched_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase rows whose product is NULL or not on the menu, unchanged."""
    return purchases.join(menu.select("product_id"), "product_id", "left_anti").select(*purchases.columns)


def unmatched_product_summary(quarantined: DataFrame) -> DataFrame:
    """Rows and first/last landing time per unknown product id (NULL its own row)."""
    return quarantined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"))


UNMATCHED_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS bad_rows, MIN(recorded_at) AS first_recorded, MAX(recorded_at) AS last_recorded
FROM purchases p
WHERE p.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id)
GROUP BY product_id
"""


# --- runners over a folder of tables ----------------------------------------

def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def run_total_spent(spark: SparkSession, folder: str) -> DataFrame:
    return total_spent(*_tables(spark, folder, "purchases", "menu"))


def run_days_visited(spark: SparkSession, folder: str) -> DataFrame:
    return days_visited(*_tables(spark, folder, "purchases"))


def run_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return first_purchase(*_tables(spark, folder, "purchases", "menu"))


def run_top_seller(spark: SparkSession, folder: str) -> DataFrame:
    return top_seller(*_tables(spark, folder, "purchases", "menu"))


def run_favourite_item(spark: SparkSession, folder: str) -> DataFrame:
    return favourite_item(*_tables(spark, folder, "purchases", "menu"))


def run_first_after_join(spark: SparkSession, folder: str) -> DataFrame:
    return first_after_join(*_tables(spark, folder, "purchases", "menu", "members"))


def run_first_visit_from_join(spark: SparkSession, folder: str) -> DataFrame:
    return first_visit_from_join(*_tables(spark, folder, "purchases", "menu", "members"))


def run_last_before_join(spark: SparkSession, folder: str) -> DataFrame:
    return last_before_join(*_tables(spark, folder, "purchases", "menu", "members"))


def run_spend_before_join(spark: SparkSession, folder: str) -> DataFrame:
    return spend_before_join(*_tables(spark, folder, "purchases", "menu", "members"))


def run_lifetime_points(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime_points(*_tables(spark, folder, "purchases", "menu"))


def run_promo_points(spark: SparkSession, folder: str) -> DataFrame:
    return promo_period_points(*_tables(spark, folder, "purchases", "menu", "members"))


def run_top3_items(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_per_customer(*_tables(spark, folder, "purchases", "menu"), k=3)


def run_visit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return visit_intervals(*_tables(spark, folder, "purchases"))


def run_monthly_spend_running(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_spend_running(*_tables(spark, folder, "purchases", "menu"))


def run_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_activity(*_tables(spark, folder, "purchases", "members"))


def run_members_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return members_without_purchases(*_tables(spark, folder, "members", "purchases"))


def run_menu_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return menu_name_conflicts(*_tables(spark, folder, "menu"))


def run_product_daily_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return product_daily_running_sales(*_tables(spark, folder, "purchases", "menu"))


def run_member_vs_nonmember_spend(spark: SparkSession, folder: str) -> DataFrame:
    return member_vs_nonmember_spend(*_tables(spark, folder, "purchases", "menu", "members"))


def run_monthly_member_points(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_member_points(*_tables(spark, folder, "purchases", "menu", "members"))


def run_customer_id_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return customer_id_anomalies(*_tables(spark, folder, "purchases", "members"))


def run_approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_customers(*_tables(spark, folder, "purchases"))


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(*_tables(spark, folder, "purchases", "menu"))


def run_customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    return customer_churn(*_tables(spark, folder, "purchases", "members"))


def run_customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customer_scores(*_tables(spark, folder, "purchases", "menu"))


def run_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return bought_together(*_tables(spark, folder, "purchases", "menu"))


def run_points_balance(spark: SparkSession, folder: str) -> DataFrame:
    return points_balance(*_tables(spark, folder, "purchases", "menu", "members"))


def run_spend_around_joining(spark: SparkSession, folder: str) -> DataFrame:
    return spend_around_joining(*_tables(spark, folder, "purchases", "menu", "members"))
