"""Dashboard feeds over the epidemic panel, and their export as file sets.

The four feeds are the tables a BI dashboard reads: headline totals, deaths
per aggregate location, peak infection per location for a map, and the
infected share per location and day for a line chart. ``export_feeds``
writes them, with the vaccination series, as header-bearing delimited files
in one committed run, so the dashboard never sees a half-refreshed set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.columns import percent
from casebook.plans import panel
from casebook.sources.storage import job_folder, publish_tables, latest_run
from casebook.sources.tables import read_table

EXCLUDED_AGGREGATES = ("World", "European Union", "International")


def overview(deaths: DataFrame) -> DataFrame:
    """Headline global cases, deaths and death percentage over country rows."""
    return panel.global_totals(deaths, rate_name="death_percentage")


OVERVIEW_SQL = """
SELECT SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths,
       CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL
"""


def continent_deaths(deaths: DataFrame, excluded=EXCLUDED_AGGREGATES) -> DataFrame:
    """Summed daily deaths per aggregate location, except the listed ones; highest first."""
    rows = deaths.where(F.col("continent").isNull() & ~F.col("location").isin(*excluded))
    return (rows.groupBy("location").agg(F.sum("new_deaths").alias("total_deaths"))
            .orderBy(F.col("total_deaths").desc_nulls_last(), "location"))


CONTINENT_DEATHS_SQL = """
SELECT location, SUM(new_deaths) AS total_deaths FROM covid_deaths
WHERE continent IS NULL AND location NOT IN ('World', 'European Union', 'International')
GROUP BY location
"""


def _peak_rows(deaths: DataFrame, keys: list[str]) -> DataFrame:
    peak = F.max(F.struct("total_cases", "population")).alias("__peak")
    grouped = deaths.groupBy(*keys).agg(peak)
    highest = F.col("__peak.total_cases")
    population = F.col("__peak.population")
    return grouped.select(*keys, population.alias("population"), highest.alias("highest_infection_count"),
                          percent(highest, population).alias("percent_population_infected"))


def infection_map(deaths: DataFrame) -> DataFrame:
    """Per location, the peak-cases row's count, population and infected share.

    The peak row has the most cases, ties going to the larger population.
    """
    return (_peak_rows(deaths, ["location"])
            .orderBy(F.col("percent_population_infected").desc_nulls_last(), "location"))


def infection_trend(deaths: DataFrame) -> DataFrame:
    """As :func:`infection_map`, per location and day."""
    return (_peak_rows(deaths, ["location", "date"])
            .select("location", "date", "population", "highest_infection_count", "percent_population_infected")
            .orderBy(F.col("percent_population_infected").desc_nulls_last(), "location", "date"))


def _peak_sql(keys: str) -> str:
    return f"""
WITH p AS (
  SELECT {keys},
         first(population ORDER BY total_cases DESC NULLS LAST, population DESC NULLS LAST) AS population,
         MAX(total_cases) AS highest_infection_count
  FROM covid_deaths GROUP BY {keys})
SELECT {keys}, population, highest_infection_count,
       CAST(highest_infection_count AS DOUBLE) / NULLIF(population, 0) * 100 AS percent_population_infected
FROM p
"""


INFECTION_MAP_SQL = _peak_sql("location")
INFECTION_TREND_SQL = _peak_sql("location, date")

FEED_NAMES = ("feed_overview", "feed_continent_deaths", "feed_infection_map", "feed_infection_trend",
              "panel_vaccinated_share")


def all_feeds(deaths: DataFrame, vaccinations: DataFrame) -> dict[str, DataFrame]:
    return {
        "feed_overview": overview(deaths),
        "feed_continent_deaths": continent_deaths(deaths),
        "feed_infection_map": infection_map(deaths),
        "feed_infection_trend": infection_trend(deaths),
        "panel_vaccinated_share": panel.vaccinated_share(deaths, vaccinations),
    }


# Outer spaces are part of the text, and a quote within it is written twice, as other tools expect.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_feeds(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame, target: str) -> str:
    """Write the five feeds as CSV file sets in one committed run under ``target``.

    The inputs are read once per feed from the same files, so every feed sees
    the same snapshot. Returns the run folder.
    """
    return publish_tables(spark, target, all_feeds(deaths, vaccinations), fmt="csv", options=CSV_OPTIONS)


def read_feed(spark: SparkSession, run: str, name: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{run}/{name}")


def feed_row_counts(spark: SparkSession, run: str, schemas: dict) -> DataFrame:
    """One row per exported feed with the number of data rows read back."""
    counts = [read_feed(spark, run, name, schema).groupBy().count()
              .select(F.lit(name).alias("feed"), F.col("count").alias("row_count"))
              for name, schema in schemas.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_overview(spark, folder):
    return overview(read_table(spark, folder, "covid_deaths"))


def run_continent_deaths(spark, folder):
    return continent_deaths(read_table(spark, folder, "covid_deaths"))


def run_infection_map(spark, folder):
    return infection_map(read_table(spark, folder, "covid_deaths"))


def run_infection_trend(spark, folder):
    return infection_trend(read_table(spark, folder, "covid_deaths"))


def run_export(spark: SparkSession, folder: str) -> DataFrame:
    deaths = read_table(spark, folder, "covid_deaths")
    vaccinations = read_table(spark, folder, "vaccinations")
    base = job_folder(spark, "dashboard_feeds", folder)
    feeds = all_feeds(deaths, vaccinations)
    export_feeds(spark, deaths, vaccinations, base)
    run = latest_run(spark, base)
    return feed_row_counts(spark, run, {name: df.schema for name, df in feeds.items()})
