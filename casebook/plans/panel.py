"""Epidemic panel analytics over ``covid_deaths`` and ``vaccinations``.

``covid_deaths`` holds one row per location and report day. Rows with a NULL
``continent`` are aggregates (continents, World, income groups, ...); rows
with a continent are countries. ``vaccinations`` is a spreadsheet export
whose dates are text (see :mod:`casebook.functions.dates`).

Plan shape: per-location and per-day figures are aggregates; windows run
over one location's days (bounded by the calendar) and never over raw rows
of the whole table; "peak row" answers use ``max(struct(...))`` aggregates,
which pick a deterministic row in a single map-side-combined aggregation.
Ratios are NULL when the divisor is NULL or 0.

Each ``*_SQL`` constant states the same answer in plain SQL; the tests run it
on DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions.columns import percent, ratio, name_key, week_start_monday
from casebook.functions.dates import parse_report_date
from casebook.operators.nearest import join_nearest
from casebook.operators.numbering import number_in_groups
from casebook.operators.ranking import max_row_field, rows_at_extreme
from casebook.sources.storage import (job_folder, latest_run, make_dirs, new_version_id, point_table, publish_tables,
                                      read_published)
from casebook.sources.tables import SCHEMAS, read_table
from casebook.sources.versions import BucketedTable

DEFAULT_LOCATION_PATTERN = "%states%"
PANEL_COLUMNS = ["continent", "location", "date", "population", "total_cases", "new_cases",
                 "total_deaths", "new_deaths"]

# The report-date reading of parse_report_date, in DuckDB SQL, for the tests.
# "@" stands for the text column.
REPORT_DATE_SQL = """(CASE
  WHEN regexp_matches(@t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN try_strptime(printf('%04d-%02d-%02d',
       CASE WHEN CAST(split_part(@t, '/', 3) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
         + CAST(split_part(@t, '/', 3) AS INTEGER),
       CAST(split_part(@t, '/', 1) AS INTEGER), CAST(split_part(@t, '/', 2) AS INTEGER)), '%Y-%m-%d')::DATE
  WHEN regexp_matches(@t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(printf('%04d-%02d-%02d',
       CAST(split_part(@t, '/', 3) AS INTEGER), CAST(split_part(@t, '/', 1) AS INTEGER),
       CAST(split_part(@t, '/', 2) AS INTEGER)), '%Y-%m-%d')::DATE
  WHEN regexp_matches(@t, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN try_strptime(printf('%04d-%02d-%02d',
       CAST(split_part(@t, '/', 1) AS INTEGER), CAST(split_part(@t, '/', 2) AS INTEGER),
       CAST(split_part(@t, '/', 3) AS INTEGER)), '%Y-%m-%d')::DATE
  WHEN regexp_matches(@t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(printf('%04d-%02d-%02d',
       CAST(split_part(@t, '-', 1) AS INTEGER), CAST(split_part(@t, '-', 2) AS INTEGER),
       CAST(split_part(@t, '-', 3) AS INTEGER)), '%Y-%m-%d')::DATE
END)"""


def report_date_sql(column: str) -> str:
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return REPORT_DATE_SQL.replace("@t", trimmed)


def countries(deaths: DataFrame) -> DataFrame:
    return deaths.where(F.col("continent").isNotNull())


def aggregate_rows(deaths: DataFrame) -> DataFrame:
    """Rows without a continent (aggregates), sorted by location and date."""
    return deaths.where(F.col("continent").isNull()).orderBy("location", "date")


AGGREGATE_ROWS_SQL = "SELECT * FROM covid_deaths WHERE continent IS NULL"


def country_series(deaths: DataFrame) -> DataFrame:
    """Working columns of the country rows, sorted by location and date."""
    return (countries(deaths)
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy("location", "date"))


COUNTRY_SERIES_SQL = """SELECT location, date, total_cases, new_cases, total_deaths, population
FROM covid_deaths WHERE continent IS NOT NULL"""


def case_fatality(deaths: DataFrame, pattern: str = DEFAULT_LOCATION_PATTERN) -> DataFrame:
    """Deaths as a percentage of cases, per day, for countries matching ``pattern`` (any case)."""
    return (countries(deaths).where(F.col("location").ilike(pattern))
            .select("location", "date", "total_cases", "total_deaths",
                    percent("total_deaths", "total_cases").alias("infected_death_rate")))


CASE_FATALITY_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(total_cases, 0) * 100 AS infected_death_rate
FROM covid_deaths WHERE continent IS NOT NULL AND location ILIKE '%states%'
"""


def infected_share(deaths: DataFrame, pattern: str = DEFAULT_LOCATION_PATTERN) -> DataFrame:
    """Cases as a percentage of population, per day, for all rows matching ``pattern``."""
    return (deaths.where(F.col("location").ilike(pattern))
            .select("location", "date", "population", "total_cases",
                    percent("total_cases", "population").alias("population_infected_percent")))


INFECTED_SHARE_SQL = """
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) / NULLIF(population, 0) * 100 AS population_infected_percent
FROM covid_deaths WHERE location ILIKE '%states%'
"""


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Peak cases and peak infected share per (location, population), highest share first."""
    return (deaths.groupBy("location", "population")
            .agg(F.max("total_cases").alias("top_infection_count"),
                 (F.max(ratio("total_cases", "population")) * F.lit(100.0)).alias("infected_rate"))
            .orderBy(F.col("infected_rate").desc_nulls_last(), "location"))


PEAK_INFECTION_SQL = """
SELECT location, population, MAX(total_cases) AS top_infection_count,
       MAX(CAST(total_cases AS DOUBLE) / NULLIF(population, 0)) * 100 AS infected_rate
FROM covid_deaths GROUP BY location, population
"""


def _peak_deaths_by(deaths: DataFrame, key: str) -> DataFrame:
    r = ratio("total_deaths", "population")
    rated = countries(deaths).withColumn("__ratio", r)
    return (rated.groupBy(key)
            .agg(max_row_field(["__ratio", "population"], "population").alias("population"),
                 F.max("total_deaths").alias("top_death_count"),
                 (F.max("__ratio") * F.lit(100.0)).alias("percent_deceased"))
            .orderBy(F.col("percent_deceased").desc_nulls_last(), key))


def peak_deaths(deaths: DataFrame) -> DataFrame:
    """Peak death count and peak share deceased per country, highest share first.

    The population is the one on the row with the highest share (ties and
    rows without a share: the largest population).
    """
    return _peak_deaths_by(deaths, "location")


def continent_peak(deaths: DataFrame) -> DataFrame:
    """Per continent, the worst country figures (maxima over countries, not totals)."""
    return _peak_deaths_by(deaths, "continent")


def _peak_deaths_sql(key: str) -> str:
    return f"""
SELECT {key},
       first(population ORDER BY CAST(total_deaths AS DOUBLE) / NULLIF(population, 0) DESC NULLS LAST,
             population DESC NULLS LAST) AS population,
       MAX(total_deaths) AS top_death_count,
       MAX(CAST(total_deaths AS DOUBLE) / NULLIF(population, 0)) * 100 AS percent_deceased
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY {key}
"""


PEAK_DEATHS_SQL = _peak_deaths_sql("location")
CONTINENT_PEAK_SQL = _peak_deaths_sql("continent")


def global_totals(deaths: DataFrame, rate_name: str = "infected_death_rate") -> DataFrame:
    """One row: summed daily cases and deaths over countries and their ratio in percent."""
    sums = countries(deaths).agg(F.sum("new_cases").alias("total_cases"),
                                 F.sum("new_deaths").alias("total_deaths"))
    return sums.select("total_cases", "total_deaths", percent("total_deaths", "total_cases").alias(rate_name))


GLOBAL_TOTALS_SQL = """
SELECT SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(SUM(new_cases), 0) * 100 AS infected_death_rate
FROM covid_deaths WHERE continent IS NOT NULL
"""


def typed_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """The export with its date text read as dates (NULL where unreadable)."""
    return vaccinations.withColumn("date", parse_report_date("date"))


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations per country over the days both tables report.

    Each country row pairs with every vaccination row of exactly the same
    location and date (repeats multiply); the running total is RANGE-framed,
    so rows of the same day share it, and NULLs are skipped.
    """
    v = (typed_vaccinations(vaccinations).where(F.col("date").isNotNull())
         .select("location", "date", "new_vaccinations"))
    c = countries(deaths).select("continent", "location", "date", "population")
    pairs = c.join(v, ["location", "date"], "inner")
    return with_running_vaccinations(pairs).select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated")


def with_running_vaccinations(pairs: DataFrame) -> DataFrame:
    """Add ``rolling_people_vaccinated``: the sum of ``new_vaccinations`` over
    the row's location up to and including its day, NULLs skipped.

    The running sum runs over one pre-summed row per location and day, so a
    location with very many rows never lands whole in one window task; the
    totals join back on (location, date), the key the pairs are already
    partitioned by. ``pairs`` has non-NULL location and date.
    """
    per_day = pairs.groupBy("location", "date").agg(F.sum("new_vaccinations").alias("__day_total"))
    w = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select("location", "date", F.sum("__day_total").over(w).alias("rolling_people_vaccinated"))
    return pairs.join(running, ["location", "date"], "inner")


ROLLING_VACCINATIONS_SQL = f"""
WITH v AS (SELECT location, {report_date_sql('date')} AS date, new_vaccinations FROM vaccinations)
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       SUM(v.new_vaccinations) OVER (PARTITION BY d.location ORDER BY d.date) AS rolling_people_vaccinated
FROM covid_deaths d JOIN v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL
"""


def vaccinations_with_last_report(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every readable vaccination row with its location's case and death totals as last reported on or before its day.

    Days that the panel lacks are covered by the report before them, however
    old. Several reports of that day each give a row; a row without any keeps NULLs.
    """
    rows = (typed_vaccinations(vaccinations).where(F.col("date").isNotNull())
            .select("location", "date", "total_vaccinations", "new_vaccinations"))
    reports = deaths.select("location", F.col("date").alias("report_date"), "total_cases", "total_deaths")
    return join_nearest(rows, reports, ["location"], "date", "report_date")


LAST_REPORT_SQL = f"""
WITH v AS (SELECT location, {report_date_sql('date')} AS date, total_vaccinations, new_vaccinations FROM vaccinations),
n AS (SELECT v.location, v.date, MAX(d.date) AS report_date FROM (SELECT DISTINCT location, date FROM v) v
      JOIN covid_deaths d ON d.location = v.location AND d.date <= v.date GROUP BY 1, 2)
SELECT v.location, v.date, v.total_vaccinations, v.new_vaccinations, d.date AS report_date, d.total_cases, d.total_deaths
FROM v LEFT JOIN n ON n.location = v.location AND n.date = v.date
LEFT JOIN covid_deaths d ON d.location = n.location AND d.date = n.report_date
WHERE v.date IS NOT NULL
"""


def vaccinated_share(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations as a percentage of population (not capped at 100)."""
    rolling = rolling_vaccinations(deaths, vaccinations)
    return rolling.withColumn("percent_population_vaccinated",
                              percent("rolling_people_vaccinated", "population"))


VACCINATED_SHARE_SQL = f"""
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(population, 0) * 100 AS percent_population_vaccinated
FROM ({ROLLING_VACCINATIONS_SQL})
"""

VACCINATED_STAGED_SQL = f"""
SELECT continent, location, date, CAST(population AS DOUBLE) AS population,
       CAST(new_vaccinations AS DOUBLE) AS new_vaccinations,
       CAST(rolling_people_vaccinated AS DOUBLE) AS rolling_people_vaccinated,
       CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
         AS percent_population_vaccinated
FROM ({ROLLING_VACCINATIONS_SQL})
"""

STAGING_COLUMNS = ("continent STRING, location STRING, date DATE, population DOUBLE, "
                   "new_vaccinations DOUBLE, rolling_people_vaccinated DOUBLE")


STAGED = T.StructType([T.StructField("continent", T.StringType()), T.StructField("location", T.StringType()),
                       T.StructField("date", T.DateType()), T.StructField("population", T.DoubleType()),
                       T.StructField("new_vaccinations", T.DoubleType()),
                       T.StructField("rolling_people_vaccinated", T.DoubleType())])


def stage_vaccinated_share(spark: SparkSession, rolling: DataFrame, table: str, location: str) -> DataFrame:
    """Compute the vaccinated share through a typed staging table.

    Drops any earlier staging table of that name, creates it with declared
    floating-point measures at ``location`` (a fresh folder), appends the
    running totals into it by position, and computes the percentage from the
    stored doubles.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    make_dirs(spark, location)
    spark.sql(f"CREATE TABLE {table} ({STAGING_COLUMNS}) USING parquet LOCATION '{location}'")
    rolling.select("continent", "location", "date", "population", "new_vaccinations",
                   "rolling_people_vaccinated").write.insertInto(table)
    staged = spark.table(table)
    return staged.withColumn("percent_population_vaccinated",
                             percent("rolling_people_vaccinated", "population"))


# The running sum is over one row for each location and day, so a location with very many rows is no hot spot.
VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
WITH pairs AS (SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations
               FROM {deaths} d JOIN {vaccinations} v ON d.location = v.location AND d.date = v.date
               WHERE d.continent IS NOT NULL AND v.date IS NOT NULL),
days AS (SELECT location, date, SUM(new_vaccinations) AS day_total FROM pairs GROUP BY location, date),
running AS (SELECT location, date, SUM(day_total) OVER (PARTITION BY location ORDER BY date)
                                     AS rolling_people_vaccinated FROM days)
SELECT continent, location, date, population, new_vaccinations, rolling_people_vaccinated
FROM pairs JOIN running USING (location, date)
"""


def publish_rolling_view(spark: SparkSession, deaths_table: str, vaccinations_table: str,
                         view: str = "vaccination_rolling") -> DataFrame:
    """Create or replace a named view of running vaccinations over two stored tables.

    ``vaccinations_table`` must hold typed dates (see :func:`load_vaccination_export`).
    The view is SQL over the catalog tables, so it reflects later changes to them.
    """
    spark.sql(VIEW_SQL.format(view=view, deaths=deaths_table, vaccinations=vaccinations_table))
    return spark.table(view)


def aggregate_consistency(deaths: DataFrame) -> DataFrame:
    """Continent and World aggregate rows against the sums of their countries, per day."""
    c = countries(deaths)
    names = (c.select(F.col("continent").alias("location")).distinct()
             .unionByName(deaths.sparkSession.range(1).select(F.lit("World").alias("location"))))
    aggregates = deaths.where(F.col("continent").isNull()).join(names, "location", "left_semi")
    reported = aggregates.groupBy("location", "date").agg(F.sum("new_cases").alias("reported_new_cases"))
    by_continent = c.groupBy(F.col("continent").alias("location"), "date").agg(
        F.sum("new_cases").alias("derived_new_cases"))
    world = c.groupBy(F.lit("World").alias("location"), "date").agg(
        F.sum("new_cases").alias("derived_new_cases"))
    derived = by_continent.unionByName(world)
    joined = reported.join(derived, ["location", "date"], "left")
    return joined.select("location", "date", "reported_new_cases", "derived_new_cases",
                         (F.col("reported_new_cases") - F.col("derived_new_cases")).alias("difference"))


AGGREGATE_CONSISTENCY_SQL = """
WITH c AS (SELECT * FROM covid_deaths WHERE continent IS NOT NULL),
n AS (SELECT DISTINCT continent AS location FROM c UNION SELECT 'World'),
r AS (SELECT location, date, SUM(new_cases) AS reported_new_cases FROM covid_deaths
      WHERE continent IS NULL AND location IN (SELECT location FROM n) GROUP BY 1, 2),
d AS (SELECT continent AS location, date, SUM(new_cases) AS derived_new_cases FROM c GROUP BY 1, 2
      UNION ALL SELECT 'World', date, SUM(new_cases) FROM c GROUP BY 2)
SELECT r.location, r.date, r.reported_new_cases, d.derived_new_cases,
       r.reported_new_cases - d.derived_new_cases AS difference
FROM r LEFT JOIN d ON r.location = d.location AND r.date = d.date
"""


def flag_anomalies(deaths: DataFrame) -> DataFrame:
    """Rows with impossible values, each with four flags (a NULL operand never flags)."""
    def lt0(c: str):
        return F.coalesce(F.col(c) < 0, F.lit(False))

    flagged = deaths.select(
        *PANEL_COLUMNS,
        (lt0("new_cases") | lt0("new_deaths")).alias("negative_daily"),
        (lt0("total_cases") | lt0("total_deaths")).alias("negative_total"),
        F.coalesce(F.col("total_deaths") > F.col("total_cases"), F.lit(False)).alias("deaths_exceed_cases"),
        (F.col("continent").isNotNull()
         & (F.col("population").isNull() | (F.col("population") == 0))).alias("missing_population"))
    return flagged.where(F.col("negative_daily") | F.col("negative_total")
                         | F.col("deaths_exceed_cases") | F.col("missing_population"))


SERIES_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT *, COALESCE(new_cases < 0, false) OR COALESCE(new_deaths < 0, false) AS negative_daily,
         COALESCE(total_cases < 0, false) OR COALESCE(total_deaths < 0, false) AS negative_total,
         COALESCE(total_deaths > total_cases, false) AS deaths_exceed_cases,
         continent IS NOT NULL AND (population IS NULL OR population = 0) AS missing_population
  FROM covid_deaths)
WHERE negative_daily OR negative_total OR deaths_exceed_cases OR missing_population
"""


def duplicate_reports(deaths: DataFrame) -> DataFrame:
    """Location-days reported more than once, and whether the repeats differ."""
    versions = deaths.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    per_day = versions.groupBy("location", "date").agg(
        F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return (per_day.where(F.col("n_rows") >= 2)
            .withColumn("conflicting", F.col("n_versions") > 1))


DUPLICATE_REPORTS_SQL = """
WITH v AS (SELECT continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths,
                  COUNT(*) AS copies FROM covid_deaths GROUP BY ALL)
SELECT location, date, SUM(copies) AS n_rows, COUNT(*) AS n_versions, COUNT(*) > 1 AS conflicting
FROM v GROUP BY location, date HAVING SUM(copies) >= 2
"""


def unmatched_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination rows the running totals lose, counted per location and reason."""
    v = typed_vaccinations(vaccinations)
    keys = (countries(deaths).select(F.col("location").alias("__l"), F.col("date").alias("__d"))
            .distinct().withColumn("__matched", F.lit(True)))
    tagged = v.join(keys, (v["location"] == keys["__l"]) & (v["date"] == keys["__d"]), "left")
    reason = (F.when(F.col("date").isNull(), F.lit("unreadable_date"))
              .when(F.col("__matched").isNull(), F.lit("no_country_row")))
    lost = tagged.select("location", reason.alias("reason"), "new_vaccinations").where(F.col("reason").isNotNull())
    return lost.groupBy("location", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("new_vaccinations").alias("lost_vaccinations"))


UNMATCHED_VACCINATIONS_SQL = f"""
WITH v AS (SELECT location, {report_date_sql('date')} AS d, new_vaccinations FROM vaccinations),
k AS (SELECT DISTINCT location, date FROM covid_deaths WHERE continent IS NOT NULL),
t AS (SELECT v.location, CASE WHEN v.d IS NULL THEN 'unreadable_date'
                              WHEN k.location IS NULL THEN 'no_country_row' END AS reason, v.new_vaccinations
      FROM v LEFT JOIN k ON v.location = k.location AND v.d = k.date)
SELECT location, reason, COUNT(*) AS rows, SUM(new_vaccinations) AS lost_vaccinations
FROM t WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def peak_day(deaths: DataFrame) -> DataFrame:
    """Each country's day or days of highest new cases, ties kept, each date once."""
    c = countries(deaths).where(F.col("new_cases").isNotNull()).select("location", "date", "new_cases")
    return rows_at_extreme(c, ["location"], "new_cases").distinct()


PEAK_DAY_SQL = """
WITH c AS (SELECT location, date, new_cases FROM covid_deaths
           WHERE continent IS NOT NULL AND new_cases IS NOT NULL)
SELECT DISTINCT c.location, c.date, c.new_cases FROM c
JOIN (SELECT location, MAX(new_cases) AS m FROM c GROUP BY 1) x ON c.location = x.location AND c.new_cases = x.m
"""


def day_values(deaths: DataFrame) -> DataFrame:
    """One value per (location, day): the greatest new_cases and new_deaths reported.

    Repeated or conflicting reports of a day collapse to their maxima.
    """
    return deaths.groupBy("location", "date").agg(F.max("new_cases").alias("new_cases"),
                                                  F.max("new_deaths").alias("new_deaths"))


def weekly_cases(deaths: DataFrame) -> DataFrame:
    """New cases and deaths per location and Monday-starting week."""
    days = day_values(deaths).withColumn("week_start", week_start_monday("date"))
    return days.groupBy("location", "week_start").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("days_reported"))


WEEKLY_CASES_SQL = """
WITH d AS (SELECT location, date, MAX(new_cases) AS nc, MAX(new_deaths) AS nd FROM covid_deaths GROUP BY 1, 2)
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(nc) AS new_cases, SUM(nd) AS new_deaths,
       COUNT(*) AS days_reported
FROM d GROUP BY 1, 2
"""


def rolling_7day_cases(deaths: DataFrame) -> DataFrame:
    """Seven-day mean of daily new cases per location (missing days are not filled)."""
    days = deaths.groupBy("location", "date").agg(F.max("new_cases").alias("new_cases"))
    w = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return days.select("location", "date", "new_cases",
                       F.avg("new_cases").over(w).alias("avg_new_cases_7d"),
                       F.count("new_cases").over(w).cast("int").alias("days_in_window"))


ROLLING_7DAY_SQL = """
WITH d AS (SELECT location, date, MAX(new_cases) AS new_cases FROM covid_deaths GROUP BY 1, 2)
SELECT location, date, new_cases,
       AVG(new_cases) OVER w AS avg_new_cases_7d, CAST(COUNT(new_cases) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def continent_daily_totals(deaths: DataFrame) -> DataFrame:
    """Continent totals per day summed from country rows, with cumulative cases."""
    per_location = countries(deaths).groupBy("continent", "date", "location").agg(
        F.sum("new_cases").alias("nc"), F.sum("new_deaths").alias("nd"))
    daily = per_location.groupBy("continent", "date").agg(
        F.sum("nc").alias("new_cases"), F.sum("nd").alias("new_deaths"),
        F.count(F.lit(1)).alias("countries_reporting"))
    w = Window.partitionBy("continent").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_cases", F.sum("new_cases").over(w))


CONTINENT_DAILY_SQL = """
WITH d AS (SELECT continent, date, SUM(new_cases) AS new_cases, SUM(new_deaths) AS new_deaths,
                  COUNT(DISTINCT location) AS countries_reporting
           FROM covid_deaths WHERE continent IS NOT NULL GROUP BY 1, 2)
SELECT *, SUM(new_cases) OVER (PARTITION BY continent ORDER BY date) AS cumulative_cases FROM d
"""


def latest_per_location(deaths: DataFrame) -> DataFrame:
    """Each location's most recent report, in one aggregation.

    ``max(struct(date, x))`` takes x from the latest date, preferring the
    greatest non-NULL value among that date's rows.
    """
    def on_latest(c: str):
        return F.max(F.struct(F.col("date"), F.col(c).alias("__v")))["__v"]

    return deaths.groupBy("location").agg(
        on_latest("continent").alias("continent"),
        on_latest("population").alias("population"),
        F.max("date").alias("latest_date"),
        on_latest("total_cases").alias("total_cases"),
        on_latest("total_deaths").alias("total_deaths"),
        F.count(F.lit(1)).alias("reports"))


LATEST_PER_LOCATION_SQL = """
WITH l AS (SELECT location, MAX(date) AS latest_date, COUNT(*) AS reports FROM covid_deaths GROUP BY 1)
SELECT l.location, MAX(d.continent) AS continent, MAX(d.population) AS population, l.latest_date,
       MAX(d.total_cases) AS total_cases, MAX(d.total_deaths) AS total_deaths, l.reports
FROM l JOIN covid_deaths d ON d.location = l.location AND d.date = l.latest_date
GROUP BY l.location, l.latest_date, l.reports
"""


def vaccination_coverage_latest(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Each country's latest share vaccinated, ranked across countries.

    Countries with equal shares share a rank: the distinct shares are numbered
    from the highest, in sorted slices, and joined back.
    """
    share = vaccinated_share(deaths, vaccinations).where(F.col("percent_population_vaccinated").isNotNull())

    def on_latest(c: str):
        return F.max(F.struct(F.col("date"), F.col(c).alias("__v")))["__v"]

    latest = share.groupBy("location").agg(
        F.max("continent").alias("continent"),
        F.max("date").alias("latest_date"),
        on_latest("rolling_people_vaccinated").alias("rolling_people_vaccinated"),
        on_latest("percent_population_vaccinated").alias("percent_population_vaccinated"))
    shares = latest.select((-F.col("percent_population_vaccinated")).alias("__below")).distinct()
    ranks = number_in_groups(shares, [], ["__below"], name="coverage_rank")
    return (latest.join(ranks, -F.col("percent_population_vaccinated") == F.col("__below"))
            .select(*latest.columns, F.col("coverage_rank").cast("int").alias("coverage_rank")))


VACCINATION_COVERAGE_SQL = f"""
WITH s AS (SELECT * FROM ({VACCINATED_SHARE_SQL}) WHERE percent_population_vaccinated IS NOT NULL),
l AS (SELECT location, MAX(date) AS latest_date, MAX(continent) AS continent FROM s GROUP BY 1),
x AS (SELECT l.location, l.continent, l.latest_date, MAX(s.rolling_people_vaccinated) AS rolling_people_vaccinated,
             MAX(s.percent_population_vaccinated) AS percent_population_vaccinated
      FROM l JOIN s ON s.location = l.location AND s.date = l.latest_date GROUP BY 1, 2, 3)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY percent_population_vaccinated DESC) AS INTEGER) AS coverage_rank FROM x
"""


def location_name_mismatch(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination locations that match a panel location only ignoring case and padding."""
    v = vaccinations.groupBy(F.col("location").alias("vaccination_location")).agg(
        F.count(F.lit(1)).alias("rows"))
    panel = deaths.select("location").distinct()
    unmatched = v.join(panel.withColumnRenamed("location", "vaccination_location"),
                       "vaccination_location", "left_anti")
    canonical = panel.groupBy(name_key("location").alias("__key")).agg(
        F.min("location").alias("panel_location"))
    matched = unmatched.join(canonical, name_key("vaccination_location") == canonical["__key"], "inner")
    return matched.select("vaccination_location", "panel_location", "rows")


# --- runners over a folder of tables ----------------------------------------

def _deaths(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "covid_deaths")


def _both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "covid_deaths"), read_table(spark, folder, "vaccinations")


def run_aggregate_rows(spark, folder):
    return aggregate_rows(_deaths(spark, folder))


def run_country_series(spark, folder):
    return country_series(_deaths(spark, folder))


def run_case_fatality(spark, folder):
    return case_fatality(_deaths(spark, folder))


def run_infected_share(spark, folder):
    return infected_share(_deaths(spark, folder))


def run_peak_infection(spark, folder):
    return peak_infection(_deaths(spark, folder))


def run_peak_deaths(spark, folder):
    return peak_deaths(_deaths(spark, folder))


def run_continent_peak(spark, folder):
    return continent_peak(_deaths(spark, folder))


def run_global_totals(spark, folder):
    return global_totals(_deaths(spark, folder))


def run_rolling_vaccinations(spark, folder):
    return rolling_vaccinations(*_both(spark, folder))


def run_vaccinations_last_report(spark, folder):
    return vaccinations_with_last_report(*_both(spark, folder))


def run_vaccinated_share(spark, folder):
    return vaccinated_share(*_both(spark, folder))


def run_vaccinated_staged(spark, folder):
    base = job_folder(spark, "vaccination_staging", folder)
    return stage_vaccinated_share(spark, rolling_vaccinations(*_both(spark, folder)),
                                  "vaccination_staging", f"{base}/v={new_version_id()}")


def run_vaccinated_view(spark, folder):
    base = job_folder(spark, "vaccination_view", folder)
    show_deaths(spark, folder)
    show_load(spark, f"{folder.rstrip('/')}/vaccinations.parquet", f"{base}/typed")
    return publish_rolling_view(spark, "panel_deaths", "panel_vaccinations")


def run_insert_loads(spark, folder):
    """The vaccinated share from a typed table into which each year's running totals are loaded once."""
    rolling = rolling_vaccinations(*_both(spark, folder))
    rolling = rolling.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED.fields])
    target = f"{job_folder(spark, 'vaccination_loads', folder)}/{new_version_id()}"
    table = BucketedTable(spark, target, STAGED, ["location", "date"], buckets=8)
    for (year,) in rolling.select(F.year("date").alias("year")).distinct().orderBy("year").collect():
        table.append(rolling.where(F.year("date") == year), load=str(year))
    return table.read().withColumn("percent_population_vaccinated", percent("rolling_people_vaccinated", "population"))


def run_aggregate_consistency(spark, folder):
    return aggregate_consistency(_deaths(spark, folder))


def run_series_anomalies(spark, folder):
    base = job_folder(spark, "panel_quarantine", folder)
    publish_tables(spark, base, {"flagged": flag_anomalies(_deaths(spark, folder))})
    return read_published(spark, base, "flagged")


def run_duplicate_reports(spark, folder):
    return duplicate_reports(_deaths(spark, folder))


def run_unmatched_vaccinations(spark, folder):
    return unmatched_vaccinations(*_both(spark, folder))


def run_peak_day(spark, folder):
    return peak_day(_deaths(spark, folder))


def run_weekly_cases(spark, folder):
    return weekly_cases(_deaths(spark, folder))


def run_rolling_7day_cases(spark, folder):
    return rolling_7day_cases(_deaths(spark, folder))


def run_continent_daily_totals(spark, folder):
    return continent_daily_totals(_deaths(spark, folder))


def run_latest_per_location(spark, folder):
    return latest_per_location(_deaths(spark, folder))


def run_vaccination_coverage_latest(spark, folder):
    return vaccination_coverage_latest(*_both(spark, folder))


def run_location_name_mismatch(spark, folder):
    return location_name_mismatch(*_both(spark, folder))


# --- loading the export -----------------------------------------------------

TYPED_VACCINATIONS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_vaccinations", T.LongType()),
    T.StructField("new_vaccinations", T.LongType()),
])


def split_export_dates(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose date reads, typed; rows whose date does not, with raw text)."""
    parsed = export.withColumn("__date", parse_report_date("date"))
    typed = (parsed.where(F.col("__date").isNotNull())
             .select("location", F.col("__date").alias("date"), "total_vaccinations", "new_vaccinations"))
    rejected = (parsed.where(F.col("__date").isNull())
                .select("location", F.col("date").alias("raw_date"), "total_vaccinations", "new_vaccinations"))
    return typed, rejected


def load_vaccination_export(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the export at ``source`` with its declared schema into ``target``.

    Writes the typed rows and the unreadable ones (with their raw date text)
    as one committed run, replacing the previous load for readers, and
    returns the typed table as stored. Loaded plus quarantined rows equal the
    input rows.
    """
    export = spark.read.schema(read_table(spark, source.rsplit("/", 1)[0], "vaccinations").schema).parquet(source)
    typed, rejected = split_export_dates(export)
    publish_tables(spark, target, {"typed": typed, "quarantine": rejected})
    return read_published(spark, target, "typed", schema=TYPED_VACCINATIONS)


def show_deaths(spark: SparkSession, folder: str) -> None:
    """Let catalogue table ``panel_deaths`` read the panel in ``folder``."""
    point_table(spark, "panel_deaths", f"{folder.rstrip('/')}/covid_deaths.parquet", SCHEMAS["covid_deaths"])


def show_load(spark: SparkSession, source: str, target: str) -> None:
    """Load the export at ``source``, and let catalogue table ``panel_vaccinations``, with all views over it, read it.

    The load before it stays as it is for queries that are reading it.
    """
    load_vaccination_export(spark, source, target)
    point_table(spark, "panel_vaccinations", f"{latest_run(spark, target)}/typed", TYPED_VACCINATIONS)


def view_after_loads(spark: SparkSession, folder: str, exports: Sequence[str], target: str) -> DataFrame:
    """Publish the view of running totals once, load ``exports`` one after another, and read the view after each.

    Returns for each load and location the view's rows, latest date and the running total on it.
    """
    show_deaths(spark, folder)
    readings = {}
    for number, export in enumerate(exports, 1):
        show_load(spark, export, f"{target}/typed")
        if number == 1:
            publish_rolling_view(spark, "panel_deaths", "panel_vaccinations")
        latest = F.max(F.struct("date", "rolling_people_vaccinated"))
        reading = (spark.table("vaccination_rolling").groupBy("location")
                   .agg(F.count(F.lit(1)).alias("view_rows"), latest.alias("latest"))
                   .select(F.lit(number).alias("load_no"), "location", "view_rows", F.col("latest.date").alias("latest_date"),
                           F.col("latest.rolling_people_vaccinated").alias("rolling_people_vaccinated")))
        # Stored before the next load, which the view will show.
        publish_tables(spark, f"{target}/reading-{number}", {"reading": reading})
        readings[number] = read_published(spark, f"{target}/reading-{number}", "reading", schema=reading.schema)
    return reduce(DataFrame.unionByName, readings.values())


def run_load_dates(spark, folder):
    base = job_folder(spark, "vaccination_load", folder)
    return load_vaccination_export(spark, f"{folder.rstrip('/')}/vaccinations.parquet", base)


def run_reload(spark, folder):
    """Replace both stored panel tables by the current exports, then list the country series from them."""
    base = job_folder(spark, "panel_reload", folder)
    deaths, vaccinations = _both(spark, folder)
    typed, rejected = split_export_dates(vaccinations)
    publish_tables(spark, base, {"covid_deaths": deaths, "vaccinations": typed, "quarantine": rejected})
    return country_series(read_published(spark, base, "covid_deaths", schema=deaths.schema))


LOAD_DATES_SQL = f"""
SELECT location, {report_date_sql('date')} AS date, total_vaccinations, new_vaccinations
FROM vaccinations WHERE {report_date_sql('date')} IS NOT NULL
"""


# --- how far deaths trail cases ------------------------------------------------

def case_death_lag(deaths: DataFrame, max_lag_days: int = 28) -> DataFrame:
    """Correlation of each country's daily deaths with its cases 0 to ``max_lag_days`` days earlier.

    Repeated reports of a day count once, with their greatest values. The
    correlation is NULL where either side never changes.
    """
    daily = (countries(deaths).groupBy("location", "date")
             .agg(F.max("new_cases").alias("cases"), F.max("new_deaths").alias("deaths")))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))).alias("lag_days")
    cases = (daily.where(F.col("cases").isNotNull()).select("location", "date", "cases", lags)
             .select("location", F.date_add("date", F.col("lag_days")).alias("date"), "lag_days", "cases"))
    pairs = cases.join(daily.where(F.col("deaths").isNotNull()).select("location", "date", "deaths"), ["location", "date"])
    varied = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    return pairs.groupBy("location", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varied, F.corr(F.col("cases").cast("double"), F.col("deaths").cast("double"))).alias("correlation"))


CASE_DEATH_LAG_SQL = """
WITH d AS (SELECT location, date, MAX(new_cases) AS cases, MAX(new_deaths) AS deaths
           FROM covid_deaths WHERE continent IS NOT NULL GROUP BY 1, 2)
SELECT a.location, CAST(a.date - b.date AS INTEGER) AS lag_days, COUNT(*) AS pairs,
       CASE WHEN MIN(b.cases) < MAX(b.cases) AND MIN(a.deaths) < MAX(a.deaths)
            THEN corr(CAST(a.deaths AS DOUBLE), CAST(b.cases AS DOUBLE)) END AS correlation
FROM d a JOIN d b ON a.location = b.location AND a.date - b.date BETWEEN 0 AND 28
WHERE a.deaths IS NOT NULL AND b.cases IS NOT NULL
GROUP BY 1, 2
"""


def run_case_death_lag(spark, folder):
    return case_death_lag(_deaths(spark, folder))


# --- forecasting --------------------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("last_observed_date", T.DateType()),
    T.StructField("last_total_cases", T.DoubleType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("forecast_total_cases", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
])

SMOOTHING_GRID = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _holt_forecaster(horizon: int):
    """A per-location function fitting Holt's linear exponential smoothing.

    The smoothing weights are chosen from ``SMOOTHING_GRID`` by the smallest
    sum of squared one-step-ahead errors, all grid points evaluated together
    as numpy vectors. The input is one location's daily series (bounded by
    the calendar), so each call is small.
    """
    import numpy as np
    import pandas as pd

    grid = np.array([(a, b) for a in SMOOTHING_GRID for b in SMOOTHING_GRID])

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        days = pd.to_datetime(pdf["date"]).to_numpy().astype("datetime64[D]").astype(int)
        # Days without a report lie on the line between their neighbours.
        y = np.interp(np.arange(days[0], days[-1] + 1), days, pdf["total_cases"].to_numpy(dtype=float))
        alpha, beta = grid[:, 0], grid[:, 1]
        level = np.full(len(grid), y[0])
        trend = np.full(len(grid), y[1] - y[0] if len(y) > 1 else 0.0)
        sse = np.zeros(len(grid))
        for value in y[1:]:
            predicted = level + trend
            sse += (value - predicted) ** 2
            new_level = alpha * value + (1 - alpha) * predicted
            trend = beta * (new_level - level) + (1 - beta) * trend
            level = new_level
        best = int(np.argmin(sse))
        last_date = pd.Timestamp(pdf["date"].iloc[-1])
        steps = np.arange(1, horizon + 1)
        return pd.DataFrame({
            "location": pdf["location"].iloc[0],
            "last_observed_date": last_date.date(),
            "last_total_cases": y[-1],
            "horizon_days": steps.astype("int32"),
            "forecast_date": [(last_date + pd.Timedelta(days=int(h))).date() for h in steps],
            "forecast_total_cases": level[best] + steps * trend[best],
            "alpha": float(alpha[best]),
            "beta": float(beta[best]),
        })

    return forecast


def case_forecast(deaths: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast each country's total cases for the next ``horizon_days`` days.

    Exponential smoothing with a trend (Holt's method), the model family that
    BI dashboards fit automatically. The daily series is the greatest
    reported total per country and day; the recursion needs one location's
    ordered series, so it runs per location in ``applyInPandas``. A country
    with two reports continues their line, one with a single report stays
    level.
    """
    series = (countries(deaths).where(F.col("total_cases").isNotNull() & F.col("date").isNotNull())
              .groupBy("location", "date").agg(F.max("total_cases").alias("total_cases")))
    return series.groupBy("location").applyInPandas(_holt_forecaster(horizon_days), FORECAST_SCHEMA)


def run_case_forecast(spark, folder):
    return case_forecast(_deaths(spark, folder))
