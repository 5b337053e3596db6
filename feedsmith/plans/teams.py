"""Groups of authors who write together, by synchronous label propagation over joint bylines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.plans.corpus import LATEST_BY_ID_SQL, accepted_articles, latest_by_id
from feedsmith.session import materialize

ROUNDS = 20


def byline_names(author: str = "author") -> Column:
    """Distinct names of a byline: without one pair of enclosing quotes, split at commas and `` and ``."""
    bare = F.regexp_replace(author, '(?s)^"(.*)"$', "$1")
    names = F.transform(F.split(bare, ",| and "), lambda name: F.trim(name))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def author_groups(articles: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``author, articles, group_name, group_size`` for each name in a byline.

    Two authors are linked by the number of articles naming both. Everybody starts in a
    group of their own; in each round, all at once join the group to whose other members
    they have the greatest total link, where their present group gets their strongest
    link on top. Ties go to the first group by name. Votes are summed before they are
    compared, so an author with very many links is spread over tasks. Each round is
    written to the work folder; the rounds end early once nobody moves.
    """
    bylines = materialize(articles.select("id", byline_names().alias("names")), "bylines")
    named = bylines.select("id", F.explode("names").alias("author"))
    authors = materialize(named.groupBy("author").agg(F.count("*").alias("articles")), "authors")
    pairs = bylines.select(F.explode("names").alias("author"), "names").select("author", F.explode("names").alias("other")).where("author != other")
    links = materialize(pairs.groupBy("author", "other").agg(F.count("*").alias("weight")), "author-links")
    strongest = links.groupBy("author").agg(F.max("weight").alias("weight"))

    groups = materialize(authors.select("author", F.col("author").alias("group_name")), "author-groups")
    for _ in range(rounds):
        votes = links.join(groups.withColumnRenamed("author", "other"), "other").select("author", "group_name", "weight")
        votes = votes.union(groups.join(strongest, "author").select("author", "group_name", "weight"))
        totals = votes.groupBy("author", "group_name").agg(F.sum("weight").alias("weight"))
        chosen = totals.groupBy("author").agg(F.min(F.struct(-F.col("weight"), "group_name"))["group_name"].alias("_chosen"))
        moved = groups.join(chosen, "author", "left").select("author", F.coalesce("_chosen", "group_name").alias("group_name"), (F.col("_chosen") != F.col("group_name")).alias("moved"))
        moved = materialize(moved, "author-groups")
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    sizes = groups.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return authors.join(groups, "author").join(sizes, "group_name").select("author", "articles", "group_name", "group_size")


def author_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author groups of the current articles of the stored folder."""
    return author_groups(latest_by_id(accepted_articles(spark, tables_dir)))


# Reference SQL (DuckDB, over the stored tables), one step per round.


def _round_sql(k: int) -> str:
    return f"""votes{k} AS (
  SELECT l.author, g.group_name, sum(l.weight) AS weight FROM (
    SELECT author, other, weight FROM links UNION ALL SELECT author, author, max(weight) FROM links GROUP BY author
  ) l JOIN groups{k - 1} g ON g.author = l.other GROUP BY ALL
),
groups{k} AS MATERIALIZED (
  SELECT g.author, coalesce(v.group_name, g.group_name) AS group_name FROM groups{k - 1} g LEFT JOIN (
    SELECT author, group_name FROM votes{k} QUALIFY row_number() OVER (PARTITION BY author ORDER BY weight DESC, group_name) = 1
  ) v USING (author)
)"""


AUTHOR_GROUPS_SQL = rf"""WITH latest AS ({LATEST_BY_ID_SQL}),
split_names AS (SELECT id, trim(unnest(regexp_split_to_array(regexp_replace(author, '^"((?s:.*))"$', '\1'), ',| and ')), ' ') AS author FROM latest),
named AS (SELECT DISTINCT id, author FROM split_names WHERE author <> ''),
links AS MATERIALIZED (SELECT a.author, b.author AS other, count(*) AS weight FROM named a JOIN named b ON a.id = b.id AND a.author <> b.author GROUP BY ALL),
groups0 AS MATERIALIZED (SELECT DISTINCT author, author AS group_name FROM named),
{", ".join(_round_sql(k) for k in range(1, ROUNDS + 1))}
SELECT author, (SELECT count(*) FROM named n WHERE n.author = g.author) AS articles, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM groups{ROUNDS} g"""
