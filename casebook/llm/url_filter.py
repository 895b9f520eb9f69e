"""URL filter: explicit rules first, then the reputation of the host.

Pages that a rule decides are labelled outcomes. A host's share of blocked
pages is shrunk towards that of its registered domain, the domain's towards
its suffix, and the suffix's towards all pages, each through a beta-binomial
prior. A page without a rule is blocked if its host's share is high even at
the lower bound of the posterior. How much each prior weighs is estimated from
the outcomes: little where the hosts of a domain differ, much where they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
# Second-level labels under which the registries of country domains register names, as in co.uk or com.au.
REGISTRY_LABELS = "ac co com edu go gob gouv gov gv ltd mil ne net nom or org plc sch".split()


def url_host(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as a struct of ``length``, ``rule`` and ``verdict``; NULL if none does."""
    fits = [F.when(((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path)),
                   F.struct(F.lit(len(rule_host + rule_path)).alias("length"), F.lit(rule_host + rule_path).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for verdict, rule_host, rule_path in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three where a country's registry registers names one level lower."""
    labels = F.split(host, r"\.")
    lower = F.rlike(host, F.lit(rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$"))
    length = F.least(F.size(labels), F.when(lower, 3).otherwise(2))
    return F.array_join(F.slice(labels, F.size(labels) - length + 1, length), ".")


def prior_strength(level: DataFrame, default: float = 20.0, least: float = 0.5, most: float = 1000.0) -> float:
    """The weight, in pages, of the priors of one level, from how far its outcomes scatter around them.

    ``level`` has ``blocked``, ``seen`` and ``prior``. The scatter beyond that
    of independent pages gives the correlation of pages with the same key, and
    a beta-binomial prior of strength s stands for a correlation of 1 / (1 + s).
    Where no key has two outcomes, nothing can be estimated: ``default``.
    """
    expected = F.col("seen") * F.col("prior") * (1 - F.col("prior"))
    scatter = F.pow(F.col("blocked") - F.col("seen") * F.col("prior"), F.lit(2)) / expected
    row = level.where("seen > 0").agg(F.sum(scatter - 1).alias("excess"), F.sum(F.col("seen") - 1).alias("pairs")).first()
    if not row["pairs"]:
        return default
    correlation = row["excess"] / row["pairs"]
    return most if correlation * (1 + most) <= 1 else max(least, 1 / correlation - 1)


def shrink(level: DataFrame) -> DataFrame:
    """Add ``alpha`` and ``beta``: a level's outcomes on top of a prior with the mean ``prior``."""
    strength = prior_strength(level)
    return level.withColumns({
        "alpha": F.col("blocked") + strength * F.col("prior"),
        "beta": F.col("seen") - F.col("blocked") + strength * (1 - F.col("prior"))}).drop("prior")


def shares(level: DataFrame, key: str) -> DataFrame:
    """The posterior means of a level, as priors of the level below."""
    return level.select(key, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))


def with_beta_quantile(df: DataFrame, name: str, probability: float, cells: int = 256) -> DataFrame:
    """Add the quantile at ``probability`` of the beta distribution with parameters ``alpha`` and ``beta``.

    The density is summed over cells of equal width in log-odds, where it has
    one peak and falls off exponentially on both sides whatever the parameters.
    """
    alpha, beta = F.col("alpha"), F.col("beta")
    spread, peak = 8 * F.sqrt(1 / alpha + 1 / beta), F.log(alpha / beta)
    low, high = peak - spread - 20 / alpha, peak + spread + 20 / beta

    def log_density(u: Column) -> Column:
        return alpha * u - (alpha + beta) * (F.greatest(u, F.lit(0.0)) + F.log1p(F.exp(-F.abs(u))))

    masses = F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), lambda i: F.exp(
        log_density(F.col("low_") + (i + 0.5) * F.col("width_")) - log_density(peak)))
    zero = F.lit(0.0)
    # Walk over the cells until the wanted mass is used up, the last of them in part.
    start = F.struct((probability * F.aggregate("masses_", zero, lambda total, mass: total + mass)).alias("rest"), zero.alias("at"))
    walked = F.aggregate("masses_", start, lambda s, mass: F.struct(
        F.greatest(s["rest"] - mass, zero).alias("rest"),
        (s["at"] + F.when(s["rest"] >= mass, F.signum(s["rest"])).otherwise(s["rest"] / mass)).alias("at")))
    return (df.withColumns({"low_": low, "width_": (high - low) / cells}).withColumn("masses_", masses)
            .withColumn(name, 1 / (1 + F.exp(-(F.col("low_") + walked["at"] * F.col("width_")))))
            .drop("low_", "width_", "masses_"))


def host_reputation(outcomes: DataFrame, probability: float = 0.05) -> DataFrame:
    """Posterior share of blocked pages per host: ``host``, ``share`` and its lower ``bound``.

    ``outcomes`` has ``host`` and ``blocked`` (true, false, or NULL where
    unknown). The share lies below the bound with the given ``probability``.
    """
    blocked, seen = F.sum(F.col("blocked").cast("long")), F.count("blocked")
    hosts = stored(outcomes.groupBy("host").agg(F.coalesce(blocked, F.lit(0)).alias("blocked"), seen.alias("seen"))
                   .withColumn("domain", registered_domain(F.col("host")))
                   .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "host-outcomes")
    sums = [F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    every = hosts.agg(*sums).first()
    overall = ((every["blocked"] or 0) + 1) / ((every["seen"] or 0) + 2)
    suffix_level = shrink(suffixes.withColumn("prior", F.lit(overall)))
    domain_level = shrink(domains.join(shares(suffix_level, "suffix"), "suffix"))
    levels = shrink(hosts.join(shares(domain_level, "domain"), "domain"))
    share = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    return with_beta_quantile(levels, "bound", probability).select("host", share.alias("share"), "bound")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, max_blocked: float = 0.5) -> DataFrame:
    """Judge every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_share``.

    ``rules`` are (verdict, host, path start); a rule fits its host and all
    subdomains, and the longest wins. Without one, a page is blocked if at
    least ``max_blocked`` of its host's pages are, by the posterior's lower
    bound. A NULL URL, or one without ``://``, has an empty host and path.
    Repeated rows are judged alike.
    """
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)))
    reputation = host_reputation(judged.select("host", (F.col("match.verdict") == BLOCK).alias("blocked")))
    by_host = F.when(F.col("bound") >= max_blocked, BLOCK).otherwise(ALLOW)
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"), F.col("share").alias("blocked_share"))
