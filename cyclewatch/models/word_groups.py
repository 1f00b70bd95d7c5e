"""Group co-occurring words using average-linkage clustering implemented with joins.

All words are included, regardless of frequency or position in the text. The affinity of two words
is the square root of their correlation, so that many moderate edges between two groups outweigh
the few strong edges of a word that they share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
)

from cyclewatch.operators.frames import join_lookup
from cyclewatch.session import stage

# Words co-occur if at most this many distinct words apart, which keeps the cost linear in text length.
_COOCCURRENCE_WINDOW = 15

# Minimum correlation, in standard errors; weaker correlations are treated as noise.
_SIGNIFICANCE = 2.5

# Minimum average affinity between the words of two groups for them to merge.
_MIN_LINKAGE = 0.25

# A group also joins a merging pair if its linkage to one of them is at least this fraction of the pair's linkage.
_FOLLOW_THRESHOLD = 0.7

# A word counts as shared if its highest affinity outside its group is at least this fraction of its highest inside.
_SHARED_THRESHOLD = 0.85


def cluster_words(texts: DataFrame) -> DataFrame:
    """Cluster the distinct ``words`` of the texts into rows of ``group``, ``word`` and ``weight``.

    A group is identified by one of its words. A word's weight is its mean affinity with the rest of its
    group. Words like "the", which are shared with other groups or weakly linked to their own, are dropped.
    """
    edges = stage(_compute_affinities(texts))
    members = edges.selectExpr("one AS word", "one AS group").distinct()
    links = edges.selectExpr(
        "one", "other", "affinity AS total", "1L AS size", "1L AS other_size"
    )
    while not (merges := stage(_find_merges(links))).isEmpty():
        links = stage(_apply_merges(links, merges))
        members = join_lookup(members, merges, "group").selectExpr(
            "word", "coalesce(target, group) AS group"
        )
    members = stage(members)
    edges = join_lookup(
        join_lookup(edges.withColumnRenamed("one", "word"), members, "word"),
        members.toDF("other", "its"),
        "other",
    )
    word_stats = edges.groupBy("group", "word").agg(
        expr("double(sum(affinity) FILTER (WHERE its = group)) AS total"),
        expr("max(if(its = group, affinity, 0)) AS inside"),
        expr("max(if(its = group, 0, affinity)) AS outside"),
    )
    word_stats = stage(word_stats.filter("total IS NOT NULL"))
    group_stats = word_stats.groupBy("group").agg(
        count("*").alias("size"), avg("total").alias("usual")
    )
    core_words = join_lookup(word_stats, group_stats, "group").filter(
        f"total >= usual / 2 AND outside < {_SHARED_THRESHOLD} * inside"
    )
    return core_words.selectExpr("group", "word", "total / (size - 1) AS weight")


def _compute_affinities(texts: DataFrame) -> DataFrame:
    """Compute the affinity of word pairs that co-occur in at least two texts, with one row per direction.

    Affinities are decimals, so that their sums and tie-breaking do not depend on summation order.
    """
    # Smooth with one extra empty text, so that a word present in every text still has nonzero variance.
    num_texts = texts.count() + 1
    word_positions = texts.select("words", posexplode("words").alias("place", "word"))
    doc_frequencies = stage(
        word_positions.groupBy("word").agg((count("*") / num_texts).alias("share"))
    )
    cooccurrences = word_positions.selectExpr(
        "word", f"explode(slice(words, place + 2, {_COOCCURRENCE_WINDOW})) AS near"
    )
    pairs = cooccurrences.groupBy(
        least("word", "near").alias("one"), greatest("word", "near").alias("other")
    ).count()
    pairs = join_lookup(
        join_lookup(pairs.filter("count > 1"), doc_frequencies.toDF("one", "p"), "one"),
        doc_frequencies.toDF("other", "q"),
        "other",
    )
    correlation = expr(
        f"(count / {num_texts} - p * q) / sqrt(p * (1 - p) * q * (1 - q))"
    )
    significant_pairs = pairs.withColumn("correlation", correlation).filter(
        col("correlation") >= _SIGNIFICANCE / num_texts**0.5
    )
    affinity = "CAST(sqrt(correlation) AS decimal(7,6)) AS affinity"
    return significant_pairs.selectExpr(
        "stack(2, one, other, other, one) AS (one, other)", affinity
    )


def _find_merges(links: DataFrame) -> DataFrame:
    """Find mutual nearest neighbours and the groups that merge with them; return ``group``, ``target`` and ``new_size``."""
    candidates = links.withColumn(
        "link", expr("double(total) / (size * other_size)")
    ).filter(col("link") >= _MIN_LINKAGE)
    nearest = candidates.groupBy("one").agg(
        expr("min(struct(-link AS rank, other, link, size)) AS best")
    )
    nearest = nearest.select("one", "best.*")
    reversed_pairs = nearest.selectExpr("other AS one", "one AS other")
    mutual_pairs = join_lookup(nearest, reversed_pairs, ["one", "other"], "semi")
    mutual_pairs = mutual_pairs.selectExpr(
        "other", "least(one, other) AS target", "link AS couple_link"
    )
    merges = join_lookup(nearest, mutual_pairs, "other", "inner").filter(
        col("link") >= _FOLLOW_THRESHOLD * col("couple_link")
    )
    sizes = merges.groupBy("target").agg(F.sum("size").alias("new_size"))
    return join_lookup(merges, sizes, "target").selectExpr(
        "one AS group", "target", "new_size"
    )


def _apply_merges(links: DataFrame, merges: DataFrame) -> DataFrame:
    for group_column, size_column in (("one", "size"), ("other", "other_size")):
        updates = {
            group_column: coalesce("target", group_column),
            size_column: coalesce("new_size", size_column),
        }
        links = (
            join_lookup(
                links, merges.withColumnRenamed("group", group_column), group_column
            )
            .withColumns(updates)
            .drop("target", "new_size")
        )
    return (
        links.filter("one != other")
        .groupBy("one", "other", "size", "other_size")
        .agg(F.sum("total").alias("total"))
    )
