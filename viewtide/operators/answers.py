"""Generate answers from templates, so that every number in an answer comes from its evidence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    format_string,
    lit,
    lower,
    nullifzero,
    regexp_extract,
    regexp_substr,
    when,
)

from viewtide.operators.questions import (
    DETECT_ANOMALY,
    FETCH_TRENDING,
    get_current_evidence,
    with_route,
)
from viewtide.operators.ranking import collect_ranked_list

FALLBACK_ANSWER = (
    "I can tell you what is trending, or which titles lost viewers in the last hour."
)

_DEFAULT_ENTRY_COUNT = 3
_NUMBER_WORDS = [
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
]


def generate_answers(
    questions: DataFrame, leaderboard: DataFrame, log: DataFrame
) -> DataFrame:
    """Generate a short English ``answer`` for each question.

    If a question names a title, the answer covers that title, which is returned as ``subject``. Otherwise
    the answer lists the first few evidence entries, or the number requested (e.g. "top five").
    """
    list_answer = concat(
        _choose_by_intent("Trending now: ", "Latest drops: "),
        array_join(F.slice("mentions", 1, _parse_entry_count()), ", "),
        lit("."),
    )
    not_listed_text = _choose_by_intent(
        " is not in the top ten. ", " is not among the latest drops. "
    )
    subject_position = array_position("titles", col("subject")).cast("int")
    answer = (
        when(col("tool").isNull(), FALLBACK_ANSWER)
        .when(
            col("titles").isNull(),
            _choose_by_intent("Nothing is trending now.", "No drops have been logged."),
        )
        .when(col("subject").isNull(), list_answer)
        .when(subject_position > 0, element_at("sentences", subject_position))
        .otherwise(concat("subject", not_listed_text, list_answer))
    )
    return (
        with_route(questions)
        .join(
            broadcast(_format_evidence(get_current_evidence(leaderboard, log))),
            "intent",
            "left",
        )
        .withColumn(
            "subject", lower(regexp_substr("query_text", lit(r"(?i)\bshow_[0-9]+")))
        )
        .select("question_id", "intent", "tool", "subject", answer.alias("answer"))
    )


def _format_evidence(evidence: DataFrame) -> DataFrame:
    """Return one row per intent, with each title formatted both as a list item and as a sentence."""
    title = coalesce("content_id", lit("an unnamed title"))
    plays_text = concat(
        "play_count", when(col("play_count") == 1, " play").otherwise(" plays")
    )
    drop_text = coalesce(
        concat(lit("down "), "drop_percent", lit("%")), lit("size unknown")
    )
    sentence = _choose_by_intent(
        format_string("%s is number %d, with %s.", title, "position", plays_text),
        format_string("%s dropped in the last hour (%s).", title, drop_text),
    )
    return evidence.groupBy("intent").agg(
        collect_ranked_list(title).alias("titles"),
        collect_ranked_list(
            format_string("%s (%s)", title, _choose_by_intent(plays_text, drop_text))
        ).alias("mentions"),
        collect_ranked_list(sentence).alias("sentences"),
    )


def _choose_by_intent(trending: Column | str, anomaly: Column | str) -> Column:
    return when(col("intent") == FETCH_TRENDING, trending).when(
        col("intent") == DETECT_ANOMALY, anomaly
    )


def _parse_entry_count() -> Column:
    number_pattern = "|".join(["[1-9][0-9]?", *_NUMBER_WORDS])
    pattern = (
        rf"(?i)\b(?:top|last|latest)\s+({number_pattern})\b(?!\s*(?:min|hour|day))"
    )
    count_text = lower(regexp_extract("query_text", pattern, 1))
    count_from_word = nullifzero(array_position(lit(_NUMBER_WORDS), count_text)).cast(
        "int"
    )
    return coalesce(
        count_text.try_cast("int"), count_from_word, lit(_DEFAULT_ENTRY_COUNT)
    )
