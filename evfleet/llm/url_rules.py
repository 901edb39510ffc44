"""Allow and block rules for URLs, found by their rarest literal word.

A rule is a regular expression. Running every rule on every URL would cost
rules times URLs; instead each rule is filed under the one literal word of
its pattern that the fewest URLs hold, each URL looks up its own words, and
only the rules found that way run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses that match ``pattern``.

    The pattern is searched for in ``host`` followed by ``path`` and the
    rest of the URL. ``words`` are the whole words (runs of a-z and 0-9, in
    lower case) that every matching address holds; without any, the rule runs on all
    URLs. Of the matching rules the one with the highest ``rank`` decides, then
    the smaller name.
    """

    name: str
    pattern: str
    verdict: str
    words: tuple[str, ...] = ()
    rank: int = 0


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains and the start of a path, like ``example.com/en/``.

    The longest fitting site decides, ahead of any pattern rule.
    """
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/?#]*\.)?\Q{host}\E\Q{slash}{path}\E"
    # The last part of the path may go on in the URL, so only the host's words are whole.
    words = "".join(c if c in _LOWER or c.isdigit() else " " for c in host)
    return UrlRule(site, pattern, verdict, tuple(words.split()), 1000 + len(site))


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule for addresses that hold ``word`` between characters other than letters and digits."""
    return UrlRule(f"*{word}*", rf"(?i)(?<![a-z0-9])\Q{word}\E(?![a-z0-9])", verdict, (word,))


#: Sites with a verdict of their own.
SITES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
)
#: Words of gambling, medicine and adult spam, blocked wherever they occur.
SPAM = tuple(
    word_rule(word, "block")
    for word in ("casino", "bets", "betting", "poker", "pills", "viagra", "porn", "xxx", "loan", "loans")
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """Each page_id with host, path, the deciding rule's name and the verdict.

    Needs columns page_id (unique) and url. A URL that no rule matches, a
    null one included, gets ``default`` and a null rule.
    """
    spark = pages.sparkSession
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), rest.alias("_rest"))
    urls = urls.withColumn("address", F.concat("host", "_rest")).drop("_rest")
    cleaned = F.regexp_replace(F.translate("address", _UPPER, _LOWER), "[^a-z0-9]+", " ")
    words = F.array_union(F.array_distinct(F.split(cleaned, " ")), F.array(F.lit("")))
    found = urls.select("page_id", "address", F.explode(words).alias("word"))

    schema = "name string, pattern string, verdict string, words array<string>, rank int"
    rows = [(r.name, r.pattern, r.verdict, list(r.words) or [""], r.rank) for r in rules]
    listed = spark.createDataFrame(rows, schema)
    spelled = listed.select("name", F.explode("words").alias("word"))
    common = found.join(spelled.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("urls"))
    rarest = (
        spelled.join(common, "word", "left")
        .groupBy("name")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word")).alias("least"))
        .select("name", F.col("least.word").alias("word"))
    )
    index = listed.drop("words").join(rarest, "name")
    matched = found.join(index, "word").filter(F.expr("address RLIKE pattern"))
    order = F.struct((-F.col("rank")).alias("rank"), "name", "verdict")
    decided = matched.groupBy("page_id").agg(F.min(order).alias("best"))
    return urls.join(decided, "page_id", "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def url_verdicts_at(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL by the site rules and, where none fits, by the spam words."""
    judged = judge_urls(read_table(spark, root, "pages"), SITES + SPAM)
    site = F.col("rule").isin([r.name for r in SITES])
    return judged.withColumn("pattern", F.when(~site, F.col("rule"))).withColumn("rule", F.when(site, F.col("rule")))
