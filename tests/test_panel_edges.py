"""Hand-made panel rows for the tricky rules: ratios with zero or NULL
divisors, aggregate rows, peak-row choice, running totals and date text."""

import datetime as dt

import pytest

from casebook.functions.dates import parse_report_date
from casebook.plans import feeds, panel
from casebook.sources.tables import COVID_DEATHS, VACCINATIONS

D = dt.date
NA = "North America"

DEATHS = [
    (NA, "United States", D(2021, 1, 1), 1000, 0, 0, 0, 0),
    (NA, "United States", D(2021, 1, 2), 1000, 100, 100, None, None),
    (NA, "United States", D(2021, 1, 3), 1000, 200, 100, 10, 10),
    (NA, "Canada", D(2021, 1, 1), 100, 50, 50, 2, 2),
    (NA, "Canada", D(2021, 1, 2), 100, 40, -10, 2, 0),
    (None, NA, D(2021, 1, 3), 1200, 240, 240, 12, 12),
    (None, "World", D(2021, 1, 3), 2400, 240, 240, 12, 12),
    (None, "International", D(2021, 1, 3), None, 5, 5, 1, 1),
]

VACC = [
    ("United States", "1/1/21", 0, None), ("United States", "2021-01-02", 50, 50), ("United States", "01/03/2021", 50, None),
    ("Canada", "12/31/20", 7, 7), ("Canada", "2021/1/2", 17, 10), ("World", "1/3/21", 60, 60),
    ("Canada", "2/30/21", 1, 1), ("Canada", "n/a", 1, 1),
]


@pytest.fixture(scope="module")
def deaths(spark):
    return spark.createDataFrame(DEATHS, COVID_DEATHS)


@pytest.fixture(scope="module")
def vaccinations(spark):
    return spark.createDataFrame(VACC, VACCINATIONS)


def test_case_fatality_zero_and_null(deaths):
    got = sorted((r["date"], r["infected_death_rate"]) for r in panel.case_fatality(deaths).collect())
    assert got == [(D(2021, 1, 1), None), (D(2021, 1, 2), None), (D(2021, 1, 3), 5.0)]


def test_global_totals_exclude_aggregates(deaths):
    assert [tuple(r) for r in panel.global_totals(deaths).collect()] == [(240, 12, 5.0)]


def test_continent_peak_mixes_countries(deaths):
    assert [tuple(r) for r in panel.continent_peak(deaths).collect()] == [(NA, 100, 10, 2.0)]


def test_continent_deaths_feed(deaths):
    assert [tuple(r) for r in feeds.continent_deaths(deaths).collect()] == [(NA, 12)]


def test_infection_map_uses_the_peak_row(deaths):
    got = {r["location"]: r["percent_population_infected"] for r in feeds.infection_map(deaths).collect()}
    assert got == {"Canada": 50.0, "United States": 20.0, NA: 20.0, "World": 10.0, "International": None}
    order = [r["location"] for r in feeds.infection_map(deaths).collect()]
    assert order[0] == "Canada" and order[-1] == "International"


def test_rolling_vaccinations(deaths, vaccinations):
    got = sorted((r["location"], r["date"], r["rolling_people_vaccinated"])
                 for r in panel.rolling_vaccinations(deaths, vaccinations).collect())
    assert got == [("Canada", D(2021, 1, 2), 10), ("United States", D(2021, 1, 1), None),
                   ("United States", D(2021, 1, 2), 50), ("United States", D(2021, 1, 3), 50)]


def test_vaccinated_share(deaths, vaccinations):
    got = sorted(((r["location"], r["percent_population_vaccinated"])
                  for r in panel.vaccinated_share(deaths, vaccinations).collect()), key=str)
    assert got == sorted([("Canada", 10.0), ("United States", None), ("United States", 5.0),
                          ("United States", 5.0)], key=str)


def test_unmatched_vaccinations(deaths, vaccinations):
    got = sorted(tuple(r) for r in panel.unmatched_vaccinations(deaths, vaccinations).collect())
    assert got == [("Canada", "no_country_row", 1, 7), ("Canada", "unreadable_date", 2, 2),
                   ("World", "no_country_row", 1, 60)]


def test_report_dates(spark):
    rows = [("1/5/21",), ("01/05/21",), ("2021/01/05",), ("2021-1-5",), (" 1/5/2021 ",), ("2/30/21",), ("",),
            ("12/31/99",), ("12/31/68",), ("13/1/21",), ("#VALUE!",), (None,)]
    df = spark.createDataFrame(rows, "d string").select(parse_report_date("d").alias("p"))
    got = [r["p"] for r in df.collect()]
    assert got == [D(2021, 1, 5)] * 5 + [None, None, D(1999, 12, 31), D(2068, 12, 31), None, None, None]


def test_anomaly_flags(deaths):
    rows = {r["location"]: r for r in panel.flag_anomalies(deaths).collect()}
    assert rows["Canada"]["negative_daily"] is True
    assert "International" not in rows  # aggregates never miss a population
    assert set(rows) == {"Canada"}


def test_weekly_and_rolling_collapse_repeats(spark):
    rows = DEATHS + [(NA, "Canada", D(2021, 1, 2), 100, 40, -10, 2, 0), (NA, "Canada", D(2021, 1, 2), 100, 40, 5, 2, 0)]
    df = spark.createDataFrame(rows, COVID_DEATHS)
    weekly = {(r["location"], r["week_start"]): r for r in panel.weekly_cases(df).collect()}
    # 2021-01-01 is a Friday; its week starts on Monday 2020-12-28.
    assert weekly[("Canada", D(2020, 12, 28))]["new_cases"] == 55
    assert weekly[("Canada", D(2020, 12, 28))]["days_reported"] == 2
    dup = {(r["location"], r["date"]): r for r in panel.duplicate_reports(df).collect()}
    assert dup[("Canada", D(2021, 1, 2))]["n_rows"] == 3
    assert dup[("Canada", D(2021, 1, 2))]["n_versions"] == 2
