"""Find the top-k members by interest for each question, avoiding an all-pairs join on popular topics.

An inverted index holds a posting list per topic subset, ranking members by the sum of their weights for that subset.
A member's score for a question is thus their value in the list of their shared topics. Following the threshold
algorithm (Fagin, Lotem and Naor, 2003), a question scans only a prefix of each of its lists, and stops once its k-th
candidate outranks the first unscanned entry of every list. The few remaining questions are retried at a greater depth.
A subset is extended by another topic only if its list is too long to scan in full.

Questions have a ``qid`` and members a ``uid``. Both have distinct, ascending ``topics``; members also have ``weights``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.joins import salted_join, find_hot_keys, union_all
from cohortcast.runtime import materialize, materialize_step, release

DECIMALS = 6
# The initial scan depth as a multiple of the shortlist length, and the factor it grows by on each iteration.
INITIAL_DEPTH = 2
DEPTH_GROWTH_FACTOR = 8
# Above these topic counts there are too many subsets, so pairs are matched via per-topic lists ranked by an upper bound.
WIDE_QUESTION = 24
WIDE_MEMBER = 12
# Upper bound on a member's score for any question whose shared topics start with the list's topics.
_SCORE_UPPER_BOUND = "aggregate(weights, value, (total, w) -> total + greatest(w, 0))"


def _extend_topic_subsets(rows: DataFrame) -> DataFrame:
    """Emit one row per remaining topic, appending it to ``list`` and keeping only the ``topics`` that follow it."""
    exploded = rows.select("*", F.posexplode("topics").alias("last", "topic"))
    updates = {
        name: f"slice({name}, last + 2, size({name}))" for name in ("topics", "weights")
    }
    updates |= {"list": "concat(list, ' ', topic)", "value": "value + weights[last]"}
    return exploded.selectExpr(
        *[f"{updates.get(name, name)} AS {name}" for name in rows.columns]
    )


def _build_subset_indexes(
    questions: DataFrame, members: DataFrame, depth: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Build an inverted index per topic subset size, as pairs of question lookups and posting list entries."""
    base_exprs = "*", "'' AS list"
    readers, entries, levels = (
        questions.selectExpr(*base_exprs),
        members.selectExpr(*base_exprs, "0D AS value"),
        [],
    )
    while True:
        readers = materialize(_extend_topic_subsets(readers))
        # Materializing gives the keys a known size, so Spark can broadcast them instead of shuffling every subset.
        list_keys = materialize(readers.select("list").distinct())
        entries = materialize(
            salted_join(_extend_topic_subsets(entries), list_keys, "list", "semi")
        )
        release(list_keys)
        levels.append((readers, entries.withColumn("hope", F.expr(_SCORE_UPPER_BOUND))))
        long_lists = materialize(
            entries.groupBy("list").count().filter(F.col("count") > depth)
        )
        if long_lists.isEmpty():
            return levels
        readers, entries = (
            salted_join(df, long_lists, "list", "semi") for df in (readers, entries)
        )


def _build_topic_index(
    questions: DataFrame, members: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Build a posting list per topic, where a member's value is an upper bound on their score for any question."""
    list_key = F.expr(f"explode(transform(topics, topic -> concat('{name} ', topic)))")
    entries = members.withColumn(
        "value", F.expr("aggregate(weights, 0D, (total, w) -> total + greatest(w, 0))")
    )
    readers = questions.withColumn("list", list_key)
    entries = entries.withColumn("hope", F.col("value"))
    return readers, salted_join(
        entries.withColumn("list", list_key),
        readers.select("list").distinct(),
        "list",
        "semi",
    )


def _rank_top_entries(
    readers: DataFrame,
    entries: DataFrame,
    members: DataFrame,
    excluded: DataFrame,
    length: int,
    depth: int,
) -> DataFrame:
    """Return each question's top ``choices`` from the first ``depth`` entries of its lists, with a ``final`` flag."""
    rank = F.row_number().over(
        Window.partitionBy("list").orderBy(F.desc("value"), "uid")
    )
    top_entries = entries.withColumn("place", rank).filter(F.col("place") <= depth + 1)
    # If a list's subset was extended, members who share additional topics also appear in a larger subset's list.
    is_extended = F.count("*").over(Window.partitionBy("list")) > INITIAL_DEPTH * length
    top_entries = materialize(
        top_entries.withColumn(
            "hope", F.when(is_extended, F.col("value")).otherwise(F.col("hope"))
        )
    )
    frontier = salted_join(
        readers.drop("asked"),
        top_entries.filter(F.col("place") > depth),
        "list",
        "inner",
    )
    thresholds = materialize(
        frontier.groupBy("qid").agg(F.expr("min((-value AS loss, uid)) AS to_beat"))
    )

    # Prune members whose upper bound is below the best unscanned entry: they cannot appear in a final result.
    lookups = readers.join(
        thresholds.selectExpr("qid", "-to_beat.loss AS bar"), "qid", "left"
    )
    scanned = salted_join(
        lookups,
        top_entries.filter(F.col("place") <= depth),
        "list",
        "inner",
        find_hot_keys(readers, "list"),
    )
    scanned = scanned.filter("bar IS NULL OR hope >= bar")
    candidates = materialize(
        scanned.select("qid", "uid", "asked")
        .distinct()
        .join(excluded, ["qid", "uid"], "anti")
    )
    shared_weights = "array_compact(zip_with(topics, weights, (topic, w) -> IF(array_contains(asked, topic), w, NULL)))"
    loss = f"-round(aggregate(shared, 0D, (total, w) -> total + w), {DECIMALS}) AS loss"
    scored = salted_join(candidates, members, "uid", "inner").selectExpr(
        "qid", "uid", f"{shared_weights} AS shared"
    )
    scored = scored.selectExpr("qid", loss, "uid", "size(shared) AS n_shared")
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("loss", "uid"))
    top_by_question = (
        scored.withColumn("place", rank).filter(F.col("place") <= length).groupBy("qid")
    )
    choices = F.expr(
        "collect_list((place, uid, n_shared, 0 - loss AS interest)) AS choices"
    )
    shortlists = top_by_question.agg(
        choices,
        F.expr(f"max((loss, uid)) FILTER (WHERE place = {length}) AS last_choice"),
    )
    is_final = "to_beat IS NULL OR coalesce(last_choice <= to_beat, false) AS final"
    return shortlists.join(thresholds, "qid", "full").selectExpr(
        "qid", "choices", is_final
    )


def top_members_by_interest(
    questions: DataFrame, members: DataFrame, excluded: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` members per question as ``qid``, ``place``, ``uid``, ``n_shared``, ``interest``.

    Any member who shares a topic is a candidate, regardless of weight, unless the pair is in ``excluded``. Interest
    is the rounded sum of the shared topics' weights, and ties go to the lower ``uid``. The result is exact.
    """
    if length < 1:
        raise ValueError("length must be positive")
    is_wide_question = F.size("topics") > WIDE_QUESTION
    is_wide_member = F.size("topics") > WIDE_MEMBER
    questions = questions.withColumn("asked", F.col("topics"))
    depth = INITIAL_DEPTH * length
    indexes = _build_subset_indexes(
        questions.filter(~is_wide_question), members.filter(~is_wide_member), depth
    )
    indexes.append(
        _build_topic_index(questions.filter(is_wide_question), members, "all members")
    )
    indexes.append(
        _build_topic_index(
            questions.filter(~is_wide_question),
            members.filter(is_wide_member),
            "wide members",
        )
    )
    readers = union_all(df.select("list", "qid", "asked") for df, _ in indexes)
    rounded_cols = [F.round(name, DECIMALS).alias(name) for name in ("value", "hope")]
    entries = union_all(df.select("list", "uid", *rounded_cols) for _, df in indexes)
    excluded = materialize(
        salted_join(excluded.select("qid", "uid"), questions, "qid", "semi").distinct()
    )
    results = []
    while True:
        ranked = materialize_step(
            _rank_top_entries, readers, entries, members, excluded, length, depth
        )
        results.append(ranked.filter("final").select("qid", F.inline("choices")))
        if ranked.filter("NOT final").isEmpty():
            release(excluded)
            return union_all(results)
        readers = materialize(readers.join(ranked.filter("NOT final"), "qid", "semi"))
        depth = DEPTH_GROWTH_FACTOR * depth
        entries = salted_join(
            entries, readers.select("list").distinct(), "list", "semi"
        )
