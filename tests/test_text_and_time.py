import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import odd_rows, plain
from tests.support import SITE_A, at, make_search_log, make_posts, rows
from wordatlas.functions import clock, ratios, text
from wordatlas.operators.requests import minute_spine, parse_requests
from wordatlas.operators.tokens import post_tokens, split_words, with_count_key

CLASSIC_WORDS = {
    "Running quickly in London!": ["runn", "quick", "london"],
    "education": ["ucation"],
    "singing king": [],
    "happiness": ["happi"],
    "London's context": ["londons", "con"],
    "good - morning": ["goodmorn"],
    "#rain 2022 @bob": ["rainbob"],
    "rain rain": ["rain", "rain"],
    "one\ntwo": ["one\ntwo"],
    "relyd": ["red"],
}
CLEAN_WORDS = {
    "Amazingly - CREDITED pretext": ["amazing", "credit", "pretext"],
    "education\tone\r\ntwo": ["education", "one", "two"],
    "good   morning king": ["good", "morn"],
}
# Synthetic fragments that are likely to hit tokenizer edge cases when concatenated.
TEXT_FRAGMENTS = st.sampled_from(
    [*"aeLdyİß #\n\t\u212a\u00a0", "ing", "ness", "te", "xt", "  ", "rain"]
)


def tokenize_and_check_parity(spark, texts: list, profile: str) -> list[list[str]]:
    """Return each text's tokens, asserting that the Column and DataFrame tokenizers match."""
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(
        1
    )
    arrays = [row[0] or [] for row in df.select(text.words("text", profile)).collect()]
    exploded = [tuple(row) for row in split_words(df, profile).collect()]
    assert exploded == [
        (row_id, word) for row_id, tokens in enumerate(arrays) for word in tokens
    ]
    return arrays


@pytest.mark.parametrize(
    "profile, cases", [("classic", CLASSIC_WORDS), ("clean", CLEAN_WORDS)]
)
def test_tokenizer_profiles(spark, profile, cases):
    assert tokenize_and_check_parity(spark, list(cases), profile) == list(
        cases.values()
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=30, max_size=60
    )
)
def test_tokenizer_matches_reference_on_generated_text(spark, texts):
    texts = texts + odd_rows.TEXTS
    assert tokenize_and_check_parity(spark, texts, "classic") == [
        plain.words(t) for t in texts
    ]
    token_lists = (
        re.sub(r"[^a-z \t-\r]", "", (t or "").lower()).split() for t in texts
    )
    stems = (
        [re.sub("(ly|ed|ing|ness)$", "", token) for token in tokens]
        for tokens in token_lists
    )
    assert tokenize_and_check_parity(spark, texts, "clean") == [
        [s for s in row if len(s) > 2] for row in stems
    ]


def test_unknown_profile_is_rejected(spark):
    with pytest.raises(ValueError, match="profile"):
        text.words("text", "fancy")


def test_count_key_zero_pads_minute(spark):
    posts = make_posts(spark, ("2022-12-20 18:05:09", SITE_A, "Rain"))
    keys = with_count_key(post_tokens(posts)).select("count_key")
    assert rows(keys) == [("rain_u10j72zc7ds5_2022-12-20-18-05",)]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    times = ["1969-12-31 23:59:59.999", "2024-03-10 02:30:00", "2024-12-30 00:09:01"]
    df = spark.createDataFrame([(at(time),) for time in times], "ts timestamp")
    label = clock.minute_label("ts")
    message_time = clock.format_message_time("ts")
    result = df.withColumns(
        {
            "label": label,
            "minute": clock.parse_minute_label(label),
            "written": message_time,
            "second": clock.parse_message_time(message_time),
            "hour": clock.utc_hour("ts"),
            "day": clock.utc_date("ts"),
        }
    )
    for row in rows(result):
        second = row.ts.replace(microsecond=0)
        assert (row.written, row.second) == (str(second), second)
        assert (row.label, row.minute) == (
            f"{second:%Y-%m-%d-%H-%M}",
            second.replace(second=0),
        )
        assert (row.hour, row.day) == (
            second.replace(minute=0, second=0),
            second.date(),
        )


def test_requests_are_parsed_strictly(spark):
    log = make_search_log(
        spark,
        ("2023-12-31-23-59", "2024-01-01-00-01", "#Raining"),
        ("2024-01-01-00-01", "2024-01-01-00-00", "of"),
        ("2024-01-01-00-1", "2024-01-01-00-02", "rain today"),
        ("2023-02-29-00-00", None, None),
    )
    parsed_df = parse_requests(log)
    assert rows(parsed_df.select("valid", "minutes", "term")) == [
        (True, 3, "rain"),
        (False, 0, None),
        (False, 0, None),
        (False, 0, None),
    ]
    assert minute_spine(parsed_df).count() == 3
    assert parse_requests(log, normalize=False).first().term == "#Raining"


def test_ratio_comparisons_are_exact_for_large_counts(spark):
    count = lit(10**17)
    result = spark.range(1).select(
        ratios.lift_meets_threshold(4, count * 4, count, count - 1, count - 1),
        ratios.lift_meets_threshold(4, count * 4 - 1, count, count - 1, count - 1),
        ratios.share_sort_key(count - 1, count)
        < ratios.share_sort_key(count, count + 1),
        ratios.share_sort_key(count, count * 3)
        == ratios.share_sort_key(lit(1), lit(3)),
    )
    assert result.first() == (True, False, True, True)
