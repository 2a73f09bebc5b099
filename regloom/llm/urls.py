"""Allow or block pages by their URL: written rules first, then learned templates.

For URLs that no rule fits, each host gets a tree of path templates.  Level by
level, a segment stays in the template only if enough pages share it and their
labels differ clearly from those of the other pages at this place; all other
segments become ``*``.  So ``/news/4711`` and ``/news/4712`` are one template,
while a section with a character of its own keeps its name.  A template is
blocked when the smoothed share of bad pages among its labelled ones is high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.session import materialize

#: Rules of the query; the longest one that fits decides.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Labelled pages that a segment needs to keep its name.
LEAST_LABELLED = 20
#: Standard errors by which its share of bad pages must differ from its siblings'.
CLEAR_DIFFERENCE = 3.0
#: Weight of the overall share of bad pages, in pages, and the share at which a template is blocked.
SMOOTHING = 10.0
BLOCKED_SHARE = 0.5


def split_url(url: str = "url") -> tuple[str, str]:
    """SQL for the host in lower case and for the path of a URL; both empty without ``://``."""
    rest = f"coalesce(substr({url}, nullif(instr({url}, '://'), 0) + 3), '')"
    host = f"translate(regexp_extract({rest}, r'^[^/?#]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return host, f"regexp_extract({rest}, r'^[^/?#]*([^?#]*)', 1)"


def longest_rule(rules: tuple[tuple[str, str], ...]) -> str:
    """SQL struct with ``rule`` and ``verdict`` of the longest fitting rule, or null.

    ``rules`` is a list kept by hand, such as ``("example.org/ads/", "block")``.
    A rule fits its host and all hosts below it if the path begins with its own.
    """
    literal = ", ".join(
        "struct({0} as size, '{1}' as rule, '{2}' as verdict, '{3}' as host, '/{4}' as path)".format(
            len(rule), rule, verdict, *rule.split("/", 1)
        )
        for rule, verdict in rules
    )
    fits = "(host = r.host or endswith(host, '.' || r.host)) and startswith(path, r.path)"
    return f"array_max(filter(array({literal}), r -> {fits}))"


def page_templates(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``template``.

    ``pages`` have ``host``, ``path`` and ``bad``: 1, 0 or null if not labelled.
    Levels are added as long as some template can still be split; empty
    segments do not count.
    """
    segments = F.expr("filter(split(path, '/'), s -> s != '')")
    current = materialize(pages.withColumns({"_segments": segments, "template": F.lit("")}), "templates")
    level = 0
    while True:
        current = current.withColumn("_segment", F.expr(f"get(_segments, {level})"))
        counts = (
            current.where("_segment is not null and bad is not null")
            .groupBy("host", "template", "_segment")
            .agg(F.count("bad").alias("n"), F.sum("bad").alias("b"))
        )
        place = counts.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
        # Where all labels are equal or few, no segment can differ clearly, at this level or below.
        place = place.where(f"all_n >= {LEAST_LABELLED} and all_b > 0 and all_b < all_n")
        if place.isEmpty():
            break
        # The others' share, with one good and one bad page added so that it is never 0 or 1.
        share = "(all_b - b + 1) / (all_n - n + 2)"
        named = counts.where(f"n >= {LEAST_LABELLED}").join(place, ["host", "template"]).where(
            f"abs(b / n - {share}) > {CLEAR_DIFFERENCE} * sqrt({share} * (1 - {share}) * (1 / n + 1 / (all_n - n + 2)))"
        )
        named = named.select("host", "template", "_segment", F.col("_segment").alias("_named"))
        step = F.expr("if(_segment is null, '', '/' || coalesce(_named, '*'))")
        current = current.join(named, ["host", "template", "_segment"], "left").withColumn("template", F.concat("template", step))
        current = materialize(current.drop("_segment", "_named"), "templates")
        level += 1
    rest = F.expr(f"template || repeat('/*', greatest(size(_segments) - {level}, 0))")
    return current.withColumn("template", rest).drop("_segments", "_segment")


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id"
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` for every page.

    ``labels`` have ``id_col`` and ``bad``, 1 or 0.  ``verdict`` is that of the
    longest fitting rule; without one, it is ``block`` for pages of a blocked
    template and ``allow`` for all others.  A URL that is null or has no
    ``://`` has an empty host and path and is judged like any other.  Repeated
    rows are judged alike.
    """
    host, path = split_url()
    rated = labels.groupBy(id_col).agg(F.max("bad").cast("int").alias("bad"))
    split = pages.selectExpr(f"`{id_col}`", f"{host} as host", f"{path} as path").join(rated, id_col, "left")
    judged = page_templates(split)
    overall = judged.agg(F.avg("bad")).first()[0] or 0.0
    smoothed = f"(sum(bad) + {overall} * {SMOOTHING}) / (count(bad) + {SMOOTHING})"
    blocked = judged.groupBy("host", "template").agg(F.expr(smoothed).alias("share")).where(f"share >= {BLOCKED_SHARE}")
    learned = judged.join(blocked, ["host", "template"], "left").withColumn("r", F.expr(longest_rule(rules)))
    return learned.selectExpr(
        f"`{id_col}`", "host", "path", "r.rule as rule",
        "coalesce(r.verdict, if(share is null, 'allow', 'block')) as verdict", "template",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of the folder's ``pages``; low quality and toxic labels count as bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id as page_id", "int(quality = 0 or toxic = 1) as bad"
    )
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), labels)
