"""Queries whose answers are estimates, fits or round trips, checked against
brute-force answers, exact rank bounds and exact round trips.

The small tables built here are made up for the tests; the location and city
names are invented.
"""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.plans import housing, loyalty, panel
from casebook.sources.tables import COVID_DEATHS, VACCINATIONS, read_table


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("purchases", "menu"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_top_products_hold_every_heavy_product_with_exact_counts(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    got = {r["product_id"]: r["approx_count"]
           for r in loyalty.run_approx_top_products(spark, folder).collect()}
    exact = _duck(folder).execute("""
        SELECT p.product_id, COUNT(*) AS n, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS share
        FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1""").fetchall()
    for product_id, n, share in exact:
        if share >= 0.01:
            assert got.get(product_id) == n
        elif share < 0.005:
            assert product_id not in got
        if product_id in got:
            assert got[product_id] == n


def test_daily_customers_close_to_exact(spark, sf001):
    got = {r["order_date"]: (r["customers"], r["rows"])
           for r in loyalty.run_approx_daily_customers(spark, sf001).collect()}
    exact = _duck(sf001).execute("""
        SELECT order_date, COUNT(DISTINCT customer_id), COUNT(*) FROM purchases
        WHERE order_date IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, customers, rows in exact:
        estimate, counted = got[day]
        assert counted == rows
        assert abs(estimate - customers) <= max(1, 0.03 * customers)


def test_price_quantiles_meet_rank_bounds(spark):
    rows = []
    # One city holds most of the sales; NULL prices and a NULL city are included.
    rows += [("BIGTOWN", float(p)) for p in range(1, 3001)]
    rows += [("BIGTOWN", None)] * 5
    rows += [("SMALLVILLE", 7.0), ("SMALLVILLE", 7.0), ("SMALLVILLE", 1.0), ("SMALLVILLE", 100.0)]
    rows += [(None, 5.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "property_split_city string, sale_price double")
    out = {r["property_split_city"]: r for r in housing.price_quantiles_by_city(df).collect()}
    assert set(out) == {"BIGTOWN", "SMALLVILLE", None}
    assert out["BIGTOWN"]["sales"] == 3005
    for city, result in out.items():
        values = sorted(v for c, v in rows if c == city and v is not None)
        n = len(values)
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            q = result[name]
            assert q in values
            assert sum(v <= q for v in values) >= p * n
            assert sum(v < q for v in values) < p * n


def _deaths_rows():
    start = dt.date(2021, 3, 1)
    rows = [("Europe", "Freedonia", start + dt.timedelta(days=i), 1000, 100 + 10 * i, 10, 1, 0)
            for i in range(30)]
    # A repeated day with a smaller total (the greatest total counts), a day
    # without a total, an aggregate row and a country with two reports, two days apart.
    rows.append(("Europe", "Freedonia", start + dt.timedelta(days=29), 1000, 50, 0, 0, 0))
    rows.append(("Europe", "Freedonia", start + dt.timedelta(days=30), 1000, None, None, None, None))
    rows.append((None, "World", start, 10**9, 999, 9, 9, 9))
    rows.append(("Asia", "Tinyland", start, 10, 1, 1, 0, 0))
    rows.append(("Asia", "Tinyland", start + dt.timedelta(days=2), 10, 5, 1, 0, 0))
    rows.append(("Asia", "Onceland", start, 10, 7, 1, 0, 0))
    return rows


def test_forecast_extends_a_linear_series_exactly(spark):
    deaths = spark.createDataFrame(_deaths_rows(), COVID_DEATHS)
    forecast = panel.case_forecast(deaths, horizon_days=5).orderBy("horizon_days").collect()
    totals = {name: [r["forecast_total_cases"] for r in forecast if r["location"] == name]
              for name in ("Tinyland", "Onceland")}
    assert totals["Tinyland"] == pytest.approx([7, 9, 11, 13, 15])
    assert totals["Onceland"] == pytest.approx([7] * 5)
    out = [r for r in forecast if r["location"] == "Freedonia"]
    assert len(out) == 5 and len(forecast) == 15
    last = dt.date(2021, 3, 30)
    for r in out:
        assert r["last_observed_date"] == last
        assert r["last_total_cases"] == pytest.approx(390.0)
        assert r["forecast_date"] == last + dt.timedelta(days=r["horizon_days"])
        assert r["forecast_total_cases"] == pytest.approx(390.0 + 10 * r["horizon_days"])


def test_forecast_holds_out_well_on_the_panel(spark, sf001):
    deaths = read_table(spark, sf001, "covid_deaths")
    cutoff = deaths.where(F.col("continent").isNotNull()).agg(F.max("date")).first()[0] - dt.timedelta(days=7)
    fitted = panel.case_forecast(deaths.where(F.col("date") <= cutoff), horizon_days=7)
    actual = (deaths.where(F.col("continent").isNotNull() & (F.col("date") > cutoff))
              .groupBy("location", F.col("date").alias("forecast_date"))
              .agg(F.max("total_cases").alias("actual")))
    scored = fitted.join(actual, ["location", "forecast_date"]).where(F.col("actual").isNotNull())
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast_total_cases") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("last_total_cases") - F.col("actual"))).alias("naive_error")).first()
    assert stats["n"] > 0
    # Totals only grow, so extending the trend beats repeating the last value.
    assert stats["model_error"] <= stats["naive_error"]


def test_location_name_mismatch(spark):
    deaths = spark.createDataFrame(
        [("South America", "Chile", dt.date(2021, 1, 1), 1, 1, 1, 1, 1),
         ("North America", "Panama", dt.date(2021, 1, 1), 1, 1, 1, 1, 1)], COVID_DEATHS)
    vaccinations = spark.createDataFrame(
        [("chile ", "2021-01-01", 1, 1), ("chile ", "2021-01-02", 1, 1), ("CHILE", "2021-01-01", 1, 1),
         ("Chile", "2021-01-01", 1, 1), ("Atlantis", "2021-01-01", 1, 1), (None, "2021-01-01", 1, 1)],
        VACCINATIONS)
    got = sorted(tuple(r) for r in panel.location_name_mismatch(deaths, vaccinations).collect())
    assert got == [("CHILE", "Chile", 1), ("chile ", "Chile", 2)]


def test_price_index_is_the_least_squares_fit_over_all_pairs(spark, sf001):
    clean = housing.clean_sales(read_table(spark, sf001, "housing")).persist()
    found = {r["quarter"]: (r["pairs"], r["price_index"]) for r in housing.repeat_sale_index(clean).collect()}
    quarter = lambda day: day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)
    pairs = [(quarter(r["prev_sale_date"]), quarter(r["sale_date"]), np.log(r["sale_price"] / r["prev_price"]))
             for r in housing.parcel_price_change(clean).where("sale_price > 0 and prev_price > 0").collect()]
    pairs = [p for p in pairs if p[0] != p[1]]
    quarters = sorted({q for p in pairs for q in p[:2]})
    design = np.array([[(q == p[1]) - (q == p[0]) for q in quarters[1:]] for p in pairs], dtype=float)
    levels = np.linalg.lstsq(design, np.array([p[2] for p in pairs]), rcond=None)[0]
    assert list(found) == quarters and found[quarters[0]][1] == 100
    assert [found[q][1] for q in quarters[1:]] == pytest.approx(list(100 * np.exp(levels)))
    assert [found[q][0] for q in quarters] == [sum(q in p[:2] for p in pairs) for q in quarters]


def test_quarters_without_a_link_to_the_first_have_no_level():
    days = [dt.date(2020, month, 1) for month in (1, 4, 7, 10)]
    levels = housing.fit_price_levels([(days[0], days[1], 2, 0.5), (days[2], days[3], 1, 0.1)])
    assert levels == {days[0]: 0.0, days[1]: pytest.approx(0.25), days[2]: None, days[3]: None}
    assert housing.fit_price_levels([]) == {}
