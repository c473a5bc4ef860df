"""Judge page addresses: by allow and block rules, else by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is fitted on a small table of labelled addresses; everything else is
column expressions, so any number of pages is judged in one pass.

The table holds invented names of the kind that spam sites use, and names of ordinary
sites.  Each comes with several endings and paths that both kinds share, so that the
classifier learns from the names.  Other labelled addresses can be passed instead.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import read_table

#: Rules as (host and path prefix, verdict); a rule also holds for subdomains of its host.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM_SIZES = (3, 4)
BUCKETS = 1 << 12

#: Names as spam sites have them: medicine, betting, loans, copied goods, adult content, easy money.
SPAM_NAMES = """
cheap-meds cheappills24 buy-pills-online online-pharmacy pharmacy-discount viagra-deals generic-meds diet-pills
weight-loss-pills no-prescription-drugs casino-bonus free-casino best-online-casino slots-jackpot win-jackpot
lucky-slots poker-bonus free-spins sports-bets bet-now betting-tips free-bet-offers payday-loans fast-cash-loan
easy-loans instant-credit bad-credit-loans replica-watches cheap-handbags fake-rolex discount-luxury-bags
hot-singles adult-dating xxx-videos free-porn live-sex-cams sexy-chat nude-pics make-money-fast earn-cash-online
get-rich-quick free-iphone-winner claim-your-prize free-gift-cards crypto-doubler double-your-bitcoin miracle-cure
hair-loss-cure seo-backlinks buy-followers cheap-essays free-cracks-keygen warez-downloads
""".split()
ORDINARY_NAMES = """
library museum university cityhall weather-service gardening recipes history-club openmaps railways physics-today
chess-news birdwatch encyclopedia dictionary language-school village-school mountain-hikes riverside-hotel bookshop
bakery cycling local-news science-journal astronomy photo-diary music-archive theatre orchestra film-review
software-docs python-tips kernel-notes data-tables statistics-office parliament court-records health-ministry hospital
dentist-smith vet-clinic farmers-market fishing football-league running-group travel-diary translation letters poetry
stories northern-lights harbour architecture design-studio furniture carpenter plumbing energy-saving solar-roofs
recycling wildlife forest-trust ocean-research teaching-notes maths-puzzles woodwork knitting pottery painting
thornton andersen hendrix theresa shannon renton thandie orion
""".split()
ADDRESSES = ("http://www.{}.com/en/12.html", "https://{}.example.net/de/7", "https://blog.{}.org/", "http://m.{}.example.com/es/403")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    part = lambda k: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at, slash, rest = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + at)) & F.startswith(
            path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _ngrams(mark: str, text: Column) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    of_size = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(framed) - (n - 1))),
        lambda i: F.concat(F.lit(mark), framed.substr(i, F.lit(n))))
    return F.concat(*[of_size(n) for n in NGRAM_SIZES])


def _features(parts: DataFrame) -> DataFrame:
    grams = parts.withColumn("grams", F.concat(_ngrams("h", F.col("host")), _ngrams("p", F.col("path"))))
    return HashingTF(numFeatures=BUCKETS, inputCol="grams", outputCol="features").transform(grams)


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The table that the classifier learns from: ``url`` and ``verdict``."""
    kinds = F.array(F.struct(F.lit(SPAM_NAMES).alias("names"), F.lit("block").alias("verdict")),
                    F.struct(F.lit(ORDINARY_NAMES).alias("names"), F.lit("allow").alias("verdict")))
    named = spark.range(1).select(F.inline(kinds)).select(F.explode("names").alias("name"), "verdict")
    return named.withColumn("address", F.explode(F.lit(list(ADDRESSES)))).select(
        F.replace("address", F.lit("{}"), "name").alias("url"), "verdict")


def judge_urls(pages: DataFrame, labelled: DataFrame,
               rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``labelled`` has ``url`` and ``verdict`` (``allow`` or ``block``) and is small enough for
    one task.  Where it lacks one verdict, addresses without a rule get the other, and
    ``allow`` if it is empty.  Null addresses and those without ``://`` have an empty host and
    path and are judged like others.  Repeated rows are judged alike; an empty table gives an
    empty result; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))

    known = labelled.select(host.alias("host"), path.alias("path"),
                            (F.col("verdict") == "allow").cast("double").alias("label"))
    known = known.where("label is not null").coalesce(1)
    seen = {r["label"] for r in known.select("label").distinct().collect()}
    if len(seen) < 2:
        learned = judged.withColumn("learned", F.lit("block" if seen == {0.0} else "allow"))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=40).fit(
            _features(known).select("features", "label"))
        learned = model.transform(_features(judged)).withColumn(
            "learned", F.when(F.col("prediction") == 1, "allow").otherwise("block"))
    return learned.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                          F.coalesce("found.verdict", "learned").alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every stored page."""
    return judge_urls(read_table(spark, root, "pages"), labelled_addresses(spark))
