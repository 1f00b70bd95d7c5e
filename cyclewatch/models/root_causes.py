"""Extract recurring root causes from the free text of analyst notes.

A cause is a group of words that frequently co-occur in notes, regardless of order or phrasing.
Boilerplate such as greetings forms groups too. These are down-weighted: a note usually states only
one cause, whereas boilerplate appears alongside other groups. The method is unsupervised and assumes
nothing about the causes, their number or the language.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
)

from cyclewatch.models.word_groups import cluster_words
from cyclewatch.operators.frames import join_lookup
from cyclewatch.operators.ordering import with_position
from cyclewatch.session import stage
from cyclewatch.sources.warehouse import open_output, read_table

UNCLASSIFIED = "unclassified"

_WORD_PATTERN = r"[\p{L}\p{M}]+"
_SENTENCE_PATTERN = r"\p{L}[^.!?;。\r\n]*"

# Minimum number of a group's words that a text must contain to mention it; a single match may be coincidental.
_MIN_MATCHES = 2

# Number of keywords and typical findings reported per cause.
_TOP_N = 5


def note_root_causes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each recurring root cause with its note, case and code counts and its case outcomes.

    Causes are numbered by descending frequency and labelled with the sentence that most often states
    them. Notes that match no cause are counted under cause 0, 'unclassified'. Writes the words of each
    cause to ``cause_words`` and the cause of each note to ``note_causes``.
    """
    notes = stage(
        read_table(spark, data_dir, "analyst_notes").withColumn(
            "words", _words(col("note"))
        )
    )
    groups = stage(cluster_words(notes))
    note_groups = stage(_assign_notes_to_groups(notes, groups))
    causes = with_position(
        note_groups.groupBy("group").count(), [desc("count"), "group"]
    )
    causes = causes.selectExpr("group", "int(position) AS cause_id")
    notes = notes.join(
        join_lookup(note_groups, causes, "group"), "note_id", "left"
    ).fillna(0, ["cause_id"])
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        cause_words = txn.overwrite(
            "cause_words", join_lookup(groups, causes, "group", "inner").drop("group")
        )
        note_causes = txn.overwrite(
            "note_causes", notes.select("note_id", "anomaly_id", "noted_at", "cause_id")
        )
    metrics = _aggregate_cause_metrics(
        note_causes.result(), read_table(spark, data_dir, "anomaly_cases")
    )
    report = _describe_causes(notes, cause_words.result()).join(
        metrics, "cause_id", "right"
    )
    return report.fillna(UNCLASSIFIED, ["root_cause"]).orderBy(
        desc("note_count"), "cause_id"
    )


def _words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0))


def _assign_notes_to_groups(notes: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each note the highest-scoring ``group`` it mentions, dropping notes that mention none.

    A group's displacement is how many fewer other groups its notes mention than the remaining notes
    do. It is about 1 for a cause, lower for boilerplate and 0 for a greeting present in every note.
    """
    matched_words = join_lookup(
        notes.select("note_id", explode("words").alias("word")), groups, "word", "inner"
    )
    mentions = (
        matched_words.groupBy("note_id", "group")
        .agg(count("*").alias("matches"))
        .filter(f"matches >= {_MIN_MATCHES}")
    )
    mentions = stage(
        mentions.withColumn("in_note", count("*").over(Window.partitionBy("note_id")))
    )
    avg_in_other_notes = (mentions.count() - F.sum("in_note")) / (
        notes.count() - count("*") + 1
    )
    displacement = greatest(
        least(avg_in_other_notes - avg("in_note") + 1, lit(1)), lit(0.1)
    )
    weighted_mentions = join_lookup(
        mentions,
        mentions.groupBy("group").agg(displacement.alias("displacement")),
        "group",
    )
    score = expr("pow(displacement, 3) * ln(1 + matches)")
    return weighted_mentions.groupBy("note_id").agg(
        max_by("group", struct(score, "group")).alias("group")
    )


def _aggregate_cause_metrics(note_causes: DataFrame, cases: DataFrame) -> DataFrame:
    by_case = note_causes.groupBy("cause_id", "anomaly_id").agg(
        count("*").alias("notes"),
        F.min("noted_at").alias("first"),
        F.max("noted_at").alias("last"),
    )
    return (
        by_case.join(
            cases.select("anomaly_id", "code_id", "status"), "anomaly_id", "left"
        )
        .groupBy("cause_id")
        .agg(
            F.sum("notes").alias("note_count"),
            count("status").alias("case_count"),
            count_distinct("code_id").alias("code_count"),
            expr("count_if(status = 'resolved') AS resolved_cases"),
            expr("count_if(status = 'false_positive') AS false_positive_cases"),
            F.min("first").alias("first_noted_at"),
            F.max("last").alias("last_noted_at"),
        )
        .withColumn(
            "confirmed_share",
            expr("try_divide(resolved_cases, resolved_cases + false_positive_cases)"),
        )
    )


def _describe_causes(notes: DataFrame, cause_words: DataFrame) -> DataFrame:
    """Return each cause's highest-weighted words and the most frequent sentences made up mostly of its words."""
    sentences = notes.select(
        "cause_id",
        explode(regexp_extract_all("note", lit(_SENTENCE_PATTERN), 0)).alias(
            "sentence"
        ),
    )
    words = regexp_extract_all(lower("sentence"), lit(_WORD_PATTERN), 0).alias("words")
    sentence_counts = sentences.groupBy("cause_id", words).agg(count("*").alias("uses"))
    matching_sentences = (
        join_lookup(
            sentence_counts.withColumn("word", explode("words")),
            cause_words,
            ["cause_id", "word"],
            "semi",
        )
        .groupBy("cause_id", "words", "uses")
        .count()
        .filter(f"count >= greatest({_MIN_MATCHES}, size(words) / 2) AND uses > 1")
    )
    findings = _top_values_per_cause(
        matching_sentences.withColumn("findings", array_join("words", " ")),
        "findings",
        "uses",
    )
    key_words = _top_values_per_cause(cause_words, "word", "weight")
    return key_words.join(findings, "cause_id", "left").selectExpr(
        "cause_id",
        "coalesce(findings[0], array_join(word, ' ')) AS root_cause",
        "coalesce(array_join(findings, '; '), '') AS findings",
        "array_join(word, ', ') AS key_words",
    )


def _top_values_per_cause(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Collect each cause's top values of ``column`` into an array, ranked by ``order_by`` descending."""
    ranked = df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy("cause_id").orderBy(desc(order_by), column)
        ),
    )
    sorted_values = sort_array(collect_list(struct("rank", column)))[column].alias(
        column
    )
    return ranked.filter(col("rank") <= _TOP_N).groupBy("cause_id").agg(sorted_values)
