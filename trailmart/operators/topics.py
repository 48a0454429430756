"""Look up the site topic of a path in the prefix rules file.

Prefixes are matched literally. If several rules match, the last one in the file takes precedence,
regardless of prefix length.

A naive prefix join would compare every path with every rule. Instead, every leading substring of
a rule's prefix is indexed as a *stem*. A path matches the same rules as its longest indexed stem,
which is found by binary search on prefix length (Waldvogel et al. 1997). Each step is one
equi-join, so prefixes of up to 31 characters need five joins regardless of the number of rules.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.text import extract_field
from trailmart.plans.snapshots import snapshot


def parse_topic_rules(rule_lines_df: DataFrame) -> DataFrame:
    """Return `line_no`, `topic` and `prefix` for each line with at least two fields."""
    rules = rule_lines_df.select(
        "line_no",
        extract_field("line", 1).alias("topic"),
        extract_field("line", 2).alias("prefix"),
    )
    return rules.filter(F.col("prefix").isNotNull())


def with_topic(df: DataFrame, rules: DataFrame, path_col: str = "path") -> DataFrame:
    """Add the `topic` of `path_col` (null if unmatched) and its longest matching `stem`.

    Rows are never duplicated or aggregated, so `df` needs no key and may be a streaming DataFrame.
    """
    stems_df = snapshot(_build_stem_lookup(rules)).toDF("_stem", "_length", "_topic")
    longest_stem = stems_df.orderBy(F.desc("_length")).first()
    num_steps = longest_stem["_length"].bit_length() if longest_stem else 0
    result_df = df.selectExpr("*", "string(NULL) AS topic", "0 AS _reached")
    for step in reversed(range(num_steps)):
        candidate_stem = F.left(F.col(path_col), F.col("_reached") + 2**step)
        result_df = result_df.join(
            stems_df, candidate_stem == F.col("_stem"), "left"
        ).selectExpr(
            *df.columns,
            "coalesce(_topic, topic) AS topic",
            "coalesce(_length, _reached) AS _reached",
        )
    return result_df.withColumn(
        "stem", F.left(F.col(path_col), F.col("_reached"))
    ).drop("_reached")


def join_matching_rules(stems_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `prefix` is a prefix of the row's `stem`."""
    return (
        _with_prefixes(stems_df, "stem", "prefix").join(rules, "prefix").drop("length")
    )


def _build_stem_lookup(rules: DataFrame) -> DataFrame:
    """Return each `stem` with its `length` and the `topic` of the last matching rule, if any."""
    stems_df = _with_prefixes(
        rules.select(F.col("prefix").alias("whole")), "whole", "stem"
    )
    prefix_window = Window.partitionBy("whole").orderBy("length")
    last_matching_rule = F.max(F.struct("line_no", "topic")).over(prefix_window)
    return (
        stems_df.join(rules, F.col("stem") == F.col("prefix"), "left")
        .select("stem", "length", last_matching_rule.topic.alias("topic"))
        .distinct()
    )


def _with_prefixes(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    lengths = F.sequence(F.lit(0), F.length(input_col))
    exploded_df = df.withColumn("length", F.explode(lengths)).filter(
        F.col("length") > 0
    )
    return exploded_df.withColumn(output_col, F.left(F.col(input_col), F.col("length")))
