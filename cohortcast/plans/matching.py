"""Content-based matching jobs: candidate generation and member-question similarity features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import coded
from cohortcast.operators import decoding, history
from cohortcast.operators.history import Timeline
from cohortcast.operators.joins import salted_join, join_lookups
from cohortcast.operators.shortlists import top_members_by_interest
from cohortcast.operators.token_sums import TokenBag, TokenEmbeddings, cosine_similarity
from cohortcast.plans.ingest import read_decoded
from cohortcast.runtime import materialize, repartition_if_small
from cohortcast.sources.schemas import TOKEN_VECTOR_WIDTH
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

# Maps each cosine similarity feature to the (member, question) token columns it compares.
COSINE_PAIRS = {
    "follow_cosine": ("follow_topic", "topic"),
    "inter_cosine": ("inter_topic", "topic"),
    "char_cosine": ("ans_t1", "title_t1"),
    "word_cosine": ("ans_t2", "title_t2"),
}


def _decode_tokens(column: str, prefix: str) -> Column:
    """Parse a token ID list, treating ``-1`` as no tokens so that it is not confused with token ID 0."""
    return coded.parse_id_list(column, prefix, placeholder=False)


def shortlist_members(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, length: int = 10
) -> DataFrame:
    """For each unanswered question, write the top members by topic interest, excluding those already invited.

    A member's ``interest`` is the sum of their weights for the topics that they share with the question.
    """
    questions, members, invites, answers = (
        read_table(spark, input_dir, table)
        for table in ("questions", "members", "invites", "answers")
    )
    unanswered_df = questions.join(answers.select("qid").distinct(), "qid", "anti")
    question_topics = unanswered_df.select(
        "qid",
        F.sort_array(F.array_distinct(_decode_tokens("topic", "T"))).alias("topics"),
    )
    entries = members.select(
        "uid",
        F.sort_array(F.map_entries(coded.parse_weight_map("inter_topic"))).alias(
            "interests"
        ),
    )
    member_interests = entries.selectExpr(
        "uid", "interests.key AS topics", "interests.value AS weights"
    )
    shortlist = top_members_by_interest(
        materialize(question_topics), materialize(member_interests), invites, length
    )
    return Workspace(spark, output_dir).write(
        "shortlist", shortlist.withColumnRenamed("n_shared", "num_inter_shared")
    )


def _build_token_bags(rows: DataFrame, **prefixes: str) -> dict[str, TokenBag]:
    return {
        name: TokenBag(rows, coded.TOKEN_KINDS[prefix], _decode_tokens(name, prefix))
        for name, prefix in prefixes.items()
    }


def embedding_features(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Compute cosine similarity features for each target invitation.

    The question is compared with the member's followed topics, interests and answers within the split's history
    window. Each token list is embedded as the sum of its token vectors. Member vectors are computed once; the short
    question lists are summed only after the join, to avoid shuffling invitations with vectors attached.
    A similarity is null if either side has no vector.
    """
    questions, members, answers, vectors = (
        read_table(spark, input_dir, table)
        for table in ("questions", "members", "answers", "token_vectors")
    )
    embeddings = TokenEmbeddings(
        decoding.token_vectors(repartition_if_small(vectors, "id")), TOKEN_VECTOR_WIDTH
    )
    invites, eval_invites = (
        read_decoded(spark, input_dir, table) for table in ("invites", "invites_eval")
    )
    targets = history.target_invitations(invites, eval_invites, timeline).select(
        "split", "row_id", "qid", "uid"
    )
    targets = materialize(targets)
    member_key = ["split", "uid"]

    target_questions = questions.join(targets.select("qid").distinct(), "qid", "semi")
    question_bags = _build_token_bags(
        target_questions, topic="T", title_t1="SW", title_t2="W"
    )
    question_tokens = materialize(
        target_questions.select(
            "qid", *[bag.tokens.alias(name) for name, bag in question_bags.items()]
        )
    )
    token_kinds = {name: bag.kind for name, bag in question_bags.items()}
    question_lookup = embeddings.shorthands(question_tokens, "qid", token_kinds)

    invitees = materialize(targets.select(*member_key).distinct())
    profiles = invitees.join(members, "uid")
    interests = coded.parse_weight_map("inter_topic")
    dated_answers = salted_join(
        repartition_if_small(answers, "aid"), questions, "qid", "semi"
    ).withColumn("a_day", coded.parse_day("ans_dt"))
    past_answers = salted_join(
        history.explode_by_split(dated_answers, timeline.answer_history, "a_day"),
        invitees,
        member_key,
        "semi",
    )
    interest_bags = {
        "inter_topic": TokenBag(
            profiles, "topic", F.map_keys(interests), F.map_values(interests)
        )
    }
    member_bags = (
        _build_token_bags(profiles, follow_topic="T")
        | interest_bags
        | _build_token_bags(past_answers, ans_t1="SW", ans_t2="W")
    )

    pairs = join_lookups(
        targets,
        (question_lookup, "qid"),
        (embeddings.directions(member_key, member_bags), member_key),
    )
    pairs = pairs.withColumns(
        {
            name: embeddings.spell_out(F.col(name), kind)
            for name, kind in token_kinds.items()
        }
    )
    return pairs.select(
        *targets.columns,
        *[
            cosine_similarity(*columns).alias(name)
            for name, columns in COSINE_PAIRS.items()
        ]
    )


JOBS = (shortlist_members, embedding_features)
