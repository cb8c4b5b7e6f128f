"""Page URL filter: explicit rules first, then the learned reputation of the host.

Reputation is empirical Bayes.  Labelled page outcomes (good or bad) are counted
per suffix, registered domain and host.  Each level's bad rate has a beta prior
centred on its parent's shrunken rate; the prior's weight is estimated from how
much the children of that level differ.  A page is blocked when the lower bound of
its host's posterior bad rate exceeds a threshold, so a host with few labelled
pages stands or falls with its domain and suffix.

Defined cases: a null URL or one without ``://`` has an empty host and path and
follows the global rate; unlabelled hosts take their domain's posterior; without any
labelled outcome every page is allowed unless a rule blocks it; repeated pages are
judged alike.  Columns of the input other than its URL are returned untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import scratch_path
from civicflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host and path prefix)
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Suffixes of more than one label under which unrelated sites are registered.
SHARED_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br",
                   "example.com", "example.net", "example.org")

# What the pages return by their explicit rules alone: the rule's verdict, or null.
PAGE_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)([^?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)([^?#]*)', 2) AS path
  FROM pages),
rules(verdict, rule, rule_host, rule_path) AS (VALUES
  ('allow', 'com/', 'com', '/'), ('block', 'example.com/en/', 'example.com', '/en/'),
  ('allow', 'www.example.com/en/', 'www.example.com', '/en/'),
  ('block', 'net/es/', 'net', '/es/'), ('block', 'net/fr/', 'net', '/fr/')),
hits AS (
  SELECT p.*, r.rule, r.verdict FROM parts p LEFT JOIN rules r
  ON (p.host = r.rule_host OR ends_with(p.host, '.' || r.rule_host)) AND starts_with(p.path, r.rule_path))
SELECT page_id, host, path, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict
FROM hits GROUP BY ALL
"""


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else ''."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffix(host: Column) -> Column:
    """The suffix under which the host's domain is registered: its last label, or a shared one."""
    found = F.regexp_extract(host, r"(?:^|\.)(" + "|".join(s.replace(".", r"\.") for s in SHARED_SUFFIXES) + ")$", 1)
    return F.when(found != "", found).otherwise(F.regexp_extract(host, r"([^.]*)$", 1))


def registered_domain(host: Column) -> Column:
    """The suffix with one label more, or the host itself where it has no more."""
    labels = F.split(host, r"\.")
    size = F.least(F.size(F.split(host_suffix(host), r"\.")) + 1, F.size(labels))
    return F.array_join(F.slice(labels, -size, size), ".")


def first_rule(host: Column, path: Column, rules, value) -> Column:
    """``value(verdict, rule)`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        out = F.when(fits, F.lit(value(verdict, rule))).otherwise(out)
    return out


def _shrink(children: DataFrame) -> DataFrame:
    """Posterior bad rate of each child under a beta prior at its parent's rate, ``prior``.

    The prior's weight comes from the method of moments: the spread of the children's
    rates around their parents' beyond what binomial noise explains.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    fit = children.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("spread"),
        F.sum(noise).alias("noise"), F.sum(F.col("n") * noise).alias("scale")).first()
    # E[spread] = noise + (scale - noise) / (weight + 1)
    excess = (fit["spread"] or 0.0) - (fit["noise"] or 0.0)
    room = (fit["scale"] or 0.0) - (fit["noise"] or 0.0)
    weight = min(max(room / excess - 1, 1.0), 1e6) if excess > 0 and room > 0 else 1e6
    a, b = F.col("prior") * weight + F.col("bad"), (1 - F.col("prior")) * weight + F.col("n") - F.col("bad")
    return children.withColumns({"rate": a / (a + b), "strength": a + b}).drop("prior")


def host_reputation(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float, float]:
    """Posterior rate and strength by ``host``, ``domain`` and ``suffix``; then both over all pages.

    ``outcomes`` has a ``host`` and a boolean ``bad`` for each labelled page.
    """
    spark = outcomes.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    hosts = stored(outcomes.where("bad IS NOT NULL AND host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}), "hosts")
    n, bad = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    rate = (bad + 0.5) / (n + 1)
    level = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    under = lambda children, parents, key: children.join(parents.select(key, F.col("rate").alias("prior")), key)
    suffixes = stored(_shrink(level("suffix").withColumn("prior", F.lit(rate))), "suffixes")
    domains = stored(_shrink(under(level("domain", "suffix"), suffixes, "suffix")), "domains")
    return {"suffix": suffixes, "domain": domains,
            "host": stored(_shrink(under(hosts.drop("suffix"), domains, "domain")), "host-rates")}, rate, n + 1.0


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=PAGE_RULES, url_col: str = "url",
               max_bad_rate: float = 0.5, z: float = 1.64) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low``.

    ``verdict`` is the longest fitting rule's, else ``block`` where the lower posterior
    bound (``z`` standard deviations below the mean) of the bad rate exceeds ``max_bad_rate``.
    """
    made = ["host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"]
    kept = [pages[c] for c in pages.columns if c not in made]
    url = pages[url_col]
    out = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    levels, rate, strength = host_reputation(outcomes)
    keys = {"host": F.col("host"), "domain": registered_domain(F.col("host")),
            "suffix": host_suffix(F.col("host"))}
    for name, key in keys.items():
        table = levels[name].select(F.col(name).alias(f"_{name}"), F.struct("rate", "strength").alias(f"_{name}_seen"))
        out = out.join(table, key == F.col(f"_{name}"), "left").drop(f"_{name}")
    seen = F.coalesce(*[F.col(f"_{name}_seen") for name in keys],
                      F.struct(F.lit(rate).alias("rate"), F.lit(strength).alias("strength")))
    mean = seen["rate"]
    low = mean - z * F.sqrt(mean * (1 - mean) / (seen["strength"] + 1))
    host, path = F.col("host"), F.col("path")
    return out.withColumns({"bad_rate": mean, "bad_rate_low": low}).withColumns({
        "rule": first_rule(host, path, rules, lambda verdict, rule: rule),
        "verdict": F.coalesce(first_rule(host, path, rules, lambda verdict, rule: verdict),
                              F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")),
    }).drop(*[f"_{name}_seen" for name in keys])


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each page whose document has labels: bad if of low quality or toxic.

    A page's URL path ends in the number of the document it shows.
    """
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    shown = pages.select(url_host(F.col("url")).alias("host"), number.try_cast("bigint").alias("doc_id"))
    marks = labels.groupBy("doc_id").agg(
        F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return shown.join(marks, "doc_id").select("host", "bad")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL by rules, then by the reputation that labelled pages give its host."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    outcomes = page_outcomes(pages, read_table(spark, sf_dir, "labels"))
    return judge_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict",
                                              "bad_rate", "bad_rate_low")
