"""Job tests on small archives with hand-computed expected results. All tweets and articles are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import log, log10

import pytest

from tests.archives import timestamp_at, lexicon_rows, write_archive
from tests.support import assert_same_rows, rows
from tonewire import JOBS

DAY_1, DAY_2 = date(2024, 3, 1), date(2024, 3, 2)
LOOKUP_TABLES = {
    "positive_lexicon": lexicon_rows(["good", "fine"]),
    "negative_lexicon": lexicon_rows(["bad"]),
    "search_terms": [
        {"term_pos": 0, "term": " Ferry", "topic": "boats"},
        {"term_pos": 1, "term": "old port", "topic": "boats"},
        {"term_pos": 2, "term": "rain"},
    ],
}


def tweets(*deliveries: dict) -> list[dict]:
    """Build tweet rows numbered from 1. Each defaults to a unique tweet ID and a timestamp at minute 0."""
    return [
        {"row_no": n, "tweet_id": n, "created_at": timestamp_at(0), **fields}
        for n, fields in enumerate(deliveries, 1)
    ]


def news(*articles: dict | None) -> list[dict]:
    return [{"response_no": 0, "articles": list(articles)}]


# The sentiment scores are 2, -1 and 0; the last tweet is unscored.
TWEETS = tweets(
    {
        "text": "good fine ferry #Sea https://n/a",
        "user_id": 1,
        "lang": "en",
        "author": {"location": " Oslo "},
    },
    {
        "text": "bad bad ferry #sea #SEA",
        "user_id": 1,
        "lang": "en",
        "author": {"location": "oslo"},
    },
    {
        "text": "good bad ferryman https://n/a",
        "user_id": 2,
        "lang": "en",
        "created_at": timestamp_at(1440),
    },
    {"text": "123 #1"},
)
NEWS = news(
    {
        "url": "https://n/a",
        "source": {"name": "A"},
        "published_at": timestamp_at(5),
        "content": "Good ferry",
        "title": "bad ferry",
    },
    {
        "url": "https://n/b",
        "source": {"name": "B"},
        "published_at": timestamp_at(9),
        "content": "ferry, old port: bad",
    },
    {"url": "https://n/c", "published_at": timestamp_at(9), "content": "sun"},
    None,
)
LABELS = [
    {"tweet_id": n, "label": label}
    for n, label in enumerate(["Positive", "Positive", "Neutral"], 1)
]

EXPECTED = {
    "term_sentiment": [
        ("ferry", 1, 1, 1, 1 / 3),
        ("old port", 0, 0, 0, None),
        ("rain", 0, 0, 0, None),
    ],
    "source_term_tone": [
        ("ferry", "A", 1, 0.0, -1.0),
        ("ferry", "B", 1, -1.0, 0.0),
        ("old port", "B", 1, -1.0, None),
    ],
    "term_context_sentiment": [("ferry", 3, 2, 3, -1 / 3), ("old port", 1, 0, 1, -1.0)],
    "term_news_vs_tweets": [
        ("ferry", DAY_1, 2, 2, 2 / 3, 2 / 3),
        ("ferry", DAY_2, 0, 1, None, 1.0),
        ("old port", DAY_1, 1, 0, 1 / 3, 0.0),
    ],
    "linked_article_reactions": [
        ("https://n/a", "bad ferry", 1, 0, 1, datetime(2024, 3, 1)),
        ("https://n/b", None, 0, 0, 0, None),
        ("https://n/c", None, 0, 0, 0, None),
    ],
    "lexicon_usage": [
        ("positive", "good", 2, 2, 1),
        ("positive", "fine", 1, 1, 0),
        ("negative", "bad", 3, 2, 2),
    ],
    "lexicon_accuracy": [
        ("Positive", 2, 1, 1, 1.0, 0.5, 2 / 3),
        ("Negative", 0, 1, 0, 0.0, None, 0.0),
        ("Neutral", 1, 1, 1, 1.0, 1.0, 1.0),
    ],
    "lexicon_entry_agreement": [
        ("positive", "good", 1, 0, 2 / 3),
        ("positive", "fine", 1, 0, 2 / 3),
        ("negative", "bad", 0, 1, 1 / 3),
    ],
    "strongest_tweets": [
        (DAY_1, "Positive", 1, 1, 2, TWEETS[0]["text"]),
        (DAY_1, "Negative", 1, 2, -1, TWEETS[1]["text"]),
    ],
    "author_sentiment": [(1, None, 1, 1, 0, 0.5, 1), (2, None, 0, 0, 1, 0.0, 0)],
    "positional_index": [
        *(("good", 0, 0, 1, "0"), ("ferry", 0, 0, 2, "1,3"), ("bad", 0, 0, 1, "2")),
        *(
            (word, 0, 1, 1, str(position))
            for position, word in enumerate(["ferry", "old", "port", "bad"])
        ),
        ("sun", 0, 2, 1, "0"),
    ],
    "stream_top_article": [
        ("ferry", 0, 0, 2 / 5, "bad ferry"),
        ("old port", 0, 1, 1 / 6, None),
    ],
    # The first tweet links to the article five minutes before it is published, and the third just within a day.
    "stream_article_reactions": [
        ("https://n/a", datetime(2024, 3, 1, 0, 5), 3, "Neutral")
    ],
    "hashtag_sentiment": [("sea", 1, 1, 0, 0.5, 1)],
    "location_sentiment": [
        ("place", "en", "oslo", 1, 1, 0),
        ("place", "en", None, 0, 0, 1),
        ("lang", "en", None, 1, 1, 1),
        ("all", None, None, 1, 1, 1),
    ],
    "sentiment_shift_words": [
        (DAY_2, "good", 1, 1, 1, 0.5),
        (DAY_2, "fine", 1, 0, 1, -0.5),
        (DAY_2, "bad", -1, 1, 1, -0.5),
    ],
    "ranked_search": [
        ("boats", 1, "https://n/b", 3, (log10(3 / 2) + 2 * log10(3)) / 4),
        ("boats", 2, "https://n/a", 1, 2 * log10(3 / 2) / 4),
    ],
    # Both articles have 4 words and the corpus mean is 3, so the BM25 length normalization is 1.2 * 1.25 = 1.5.
    "bm25_search": [
        (
            "boats",
            1,
            "https://n/b",
            3,
            (log(1 + 1.5 / 2.5) + 2 * log(1 + 2.5 / 1.5)) * 2.2 / 2.5,
        ),
        ("boats", 2, "https://n/a", 1, log(1 + 1.5 / 2.5) * 2 * 2.2 / 3.5),
    ],
    "term_tf_idf": [
        ("ferry", 0, 0, 2 / 5, 0.3, 0.12),
        ("ferry", 0, 1, 1 / 6, 0.3, 0.05),
        ("old port", 0, 1, 1 / 6, 0.6, 0.1),
    ],
    "term_cooccurrence": [("ferry", "old port", 1, 2, 1, 2.0)],
    "topic_share_of_voice": [(DAY_1, "boats", 2, 2, 2 / 3)],
    "indexed_term_search": [("ferry", 3, 2), ("old port", 1, 1)],
    "vocabulary_idf": [
        ("ferry", 3, 2, log10(2)),
        ("bad", 2, 2, log10(2)),
        *((word, 1, 1, log10(4)) for word in ("good", "old", "port", "sun")),
    ],
    "article_keywords": [
        ("https://n/a", 1, "good", log10(3) / 4),
        ("https://n/a", 2, "ferry", log10(1.5) / 2),
        ("https://n/a", 3, "bad", log10(1.5) / 4),
        ("https://n/b", 1, "old", log10(3) / 4),
        ("https://n/b", 2, "port", log10(3) / 4),
        ("https://n/b", 3, "bad", log10(1.5) / 4),
        ("https://n/b", 4, "ferry", log10(1.5) / 4),
        ("https://n/c", 1, "sun", log10(3)),
    ],
    "article_sentiment": [
        (0, 0, 1, 1, "Neutral", "Negative"),
        (0, 1, 0, 1, "Negative", None),
        (0, 2, 0, 0, "Neutral", None),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, tables: dict[str, list[dict]], **options) -> list[tuple]:
        return rows(
            JOBS[name](
                spark, write_archive(tmp_path, **LOOKUP_TABLES | tables), **options
            )
        )

    return run_job


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows_on_sample_archive(run, name):
    assert_same_rows(
        run(name, {"tweets": TWEETS, "news_responses": NEWS, "tweet_labels": LABELS}),
        EXPECTED[name],
    )


def test_headline_windows_include_start_and_exclude_end(run):
    text_by_minute = {
        -361: "good",
        -360: "bad",
        -1: "plain",
        0: "good",
        359: "good fine",
        360: "bad",
    }
    posts = tweets(
        *(
            {"created_at": timestamp_at(minute), "text": f"{text} canada"}
            for minute, text in text_by_minute.items()
        )
    )
    tables = {
        "tweets": posts,
        "news_responses": news(
            {"url": "u", "title": "Canada!", "published_at": timestamp_at(0)}
        ),
    }
    assert run("sentiment_around_headlines", tables) == [
        ("u", "canada", 2, 2, -0.5, 1.5)
    ]


def test_author_influence_redistributes_dangling_node_rank(run):
    edges = [(1, 2), (1, 3), (1, 3), (2, 3), (3, 3)]
    posts = tweets(
        *({"user_id": source, "retweeted_user_id": target} for source, target in edges)
    )
    incoming_rank = {1: 1 / 9, 2: 1 / 9 + 1 / 9, 3: 1 / 9 + 2 / 9 + 1 / 3}
    expected = [
        (user, 0.05 + 0.85 * rank, None) for user, rank in incoming_rank.items()
    ]
    assert_same_rows(run("author_influence", {"tweets": posts}, iterations=1), expected)


def test_positivity_propagates_from_seeds_to_cooccurring_words(run):
    posts = tweets(
        {"text": "good sun"}, {"text": "sun Rain rain"}, {"text": "bad rain"}
    )
    # Iteration 1 scores the tweets 3/4, 1/2 and 1/4, so "sun" gets 5/8. Iteration 2 scores them 13/16, 1/2 and 3/16.
    expected = [
        ("good", True, 1, 1.0),
        ("sun", False, 2, 21 / 32),
        ("rain", False, 2, 11 / 32),
        ("bad", True, 1, 0.0),
    ]
    assert_same_rows(
        run("lexicon_propagation", {"tweets": posts}, iterations=2), expected
    )


def test_naive_bayes_applies_smoothing_counts_repeats_and_ignores_unseen_words(run):
    posts = tweets(
        *(
            {"text": text}
            for text in ("sun sun", "sun rain", "rain", None, "rain rain fog")
        )
    )
    labels = [
        {"tweet_id": n, "label": label}
        for n, label in {1: "Up", 2: "Up", 3: "Down", 5: "Up"}.items()
    ]
    # P(Up) = 2/3, P(sun|Up) = 4/6, P(rain|Up) = 2/6, P(sun|Down) = 1/3, P(rain|Down) = 2/3.
    expected = [
        (1, True, "Up", 8 / 9),
        (2, True, "Up", 2 / 3),
        (3, True, "Down", 1 / 2),
    ]
    expected += [(4, False, "Up", 2 / 3), (5, False, "Down", 2 / 3)]
    assert_same_rows(
        run("naive_bayes_sentiment", {"tweets": posts, "tweet_labels": labels}),
        expected,
    )


def test_lexicon_candidates_are_scored_by_smoothed_frequency_ratio(run):
    posts = tweets(
        *(
            {"text": text}
            for text in ("good sun sun", "good sun", "bad sun fog", "plain sun")
        )
    )
    assert_same_rows(
        run("lexicon_candidates", {"tweets": posts}, min_tweets=2),
        [("sun", 2, 1, (3 / 4) / (2 / 3))],
    )


def test_reach_sums_max_follower_count_per_distinct_retweeter(run):
    follower_counts = [(7, 10), (7, 30), (8, None), (None, 500)]
    retweets = (
        {"retweeted_id": 1, "user_id": user, "author": {"followers_count": n}}
        for user, n in follower_counts
    )
    assert run("retweet_reach", {"tweets": tweets({"text": "bad"}, *retweets)}) == [
        (1, 4, 2, 30, "Negative")
    ]


def test_spikes_use_inclusive_three_sigma_threshold_and_one_week_baseline(run):
    texts_by_hour = {0: ["good", "bad"], 168: ["bad"] * 9, 169: ["bad"]}
    posts = tweets(
        *(
            {"created_at": timestamp_at(60 * hour), "text": text}
            for hour, texts in texts_by_hour.items()
            for text in texts
        )
    )
    actual = [row[1:] for row in sorted(run("negative_spikes", {"tweets": posts}))]
    assert actual == [(2, 1, None, False), (9, 9, 0.5, True), (1, 1, 1.0, False)]


def test_trending_words_use_previous_seven_days_as_baseline(run):
    texts_by_day = {-8: ["sun"], -7: ["fog"], 0: ["fog sun sun", "fog sun good", "fog"]}
    posts = tweets(
        *(
            {"created_at": timestamp_at(1440 * day), "text": text}
            for day, texts in texts_by_day.items()
            for text in texts
        )
    )
    expected = [(DAY_1, 1, "sun", 2, 0, 0.5), (DAY_1, 2, "fog", 3, 1, 1 / 3)]
    assert_same_rows(run("trending_words", {"tweets": posts}, min_tweets=2), expected)


def test_concordance_spans_fields_and_includes_nested_terms(run):
    article = {
        "content": "one two three four five six Dalhousie",
        "title": "University, agribusiness",
    }
    assert sorted(run("term_concordance", {"news_responses": news(article)})) == [
        ("dalhousie university", 0, 0, 6, "two three four five six", "agribusiness"),
        ("university", 0, 0, 7, "three four five six dalhousie", "agribusiness"),
    ]


def test_phrases_do_not_span_fields_and_lift_includes_rare_bigrams(run):
    multi_field_article = {"url": "a", "content": "old port old", "title": "port"}
    articles = news(multi_field_article, {"url": "b", "title": "Old, port; old town"})
    expected = [
        ("old", "port", 2, 2, 2 * 5 / (3 * 2)),
        ("port", "old", 2, 2, 2 * 5 / (2 * 2)),
    ]
    assert_same_rows(
        run("phrase_candidates", {"news_responses": articles}, min_articles=2), expected
    )


def test_unicode_words_preserve_accents_and_non_latin_scripts(run):
    actual = run(
        "unicode_word_counts",
        {"tweets": tweets({"text": "Été2été Да😀ok", "lang": "fr"}, {"text": "OK"})},
    )
    french_rows = [
        ("fr", "été", 2, 1, False),
        ("fr", "да", 1, 1, False),
        ("fr", "ok", 1, 1, True),
    ]
    assert_same_rows(actual, [*french_rows, (None, "ok", 1, 1, True)])


def test_near_miss_spellings_have_edit_distance_one(run):
    posts = tweets(
        {"text": "fferry"},
        {"text": "Fery fery, frery merry ferrys ferry", "tweet_id": 1},
        {"text": "fery efrry ferr fry rrefy goood"},
    )
    tables = {
        "tweets": posts,
        "news_responses": news(
            {"url": "a", "title": "fery ferrry"}, {"title": "berry"}
        ),
    }
    assert sorted(
        run(
            "near_miss_spellings",
            {**tables, "positive_lexicon": lexicon_rows(["good", " Merry", "merry"])},
        )
    ) == [
        ("ferry", "efrry", 1, 0, False),
        ("ferry", "ferr", 1, 0, False),
        ("ferry", "ferrry", 0, 1, False),
        ("ferry", "ferrys", 1, 0, False),
        ("ferry", "fery", 2, 1, False),
        ("ferry", "frery", 1, 0, False),
        ("ferry", "merry", 1, 0, True),
        ("merry", "ferry", 1, 0, True),
    ]


def make_feed_rows(*texts: str | None) -> list[dict]:
    return [
        {"line_no": n, "file_name": "feed", "line": text}
        for n, text in enumerate(texts, 1)
    ]


def test_corpus_size_counts_malformed_lines_and_skips_blank_lines(run):
    tables = {
        "tweets": TWEETS,
        "news_responses": NEWS,
        "tweet_lines": make_feed_rows(
            '{"text": "a"}', '{"text": "cut', "", " \t", None, '{"limit": {}}'
        ),
        "news_lines": make_feed_rows(
            '{"articles": [{}, null]}', '{"articles": [{}', "", '{"articles": null}'
        ),
    }
    assert dict(run("corpus_size", tables)) == {
        "tweets": 4,
        "tweet_lines": 3,
        "news_responses": 4,
        "news_lines": 2,
    }


def test_correlation_peaks_at_lag_one_when_news_leads_by_an_hour(run):
    articles = news(
        {"title": "rain", "published_at": timestamp_at(60)},
        {"title": "ferry", "published_at": timestamp_at(0)},
    )
    posts = tweets(
        {"text": "rain", "created_at": timestamp_at(179)},
        {"text": "sun", "created_at": timestamp_at(180)},
    )
    actual = run("news_tweet_lead_lag", {"tweets": posts, "news_responses": articles})
    # Hourly counts are 0 1 0 0 for news and 0 0 1 0 for tweets. At all other lags, one series is constant.
    correlation_by_lag = {-1: -0.5, 0: -0.333333333, 1: 1.0, 2: -1.0}
    assert_same_rows(
        actual, [("rain", lag, correlation_by_lag.get(lag)) for lag in range(-24, 25)]
    )


def test_each_sentiment_option_changes_only_the_expected_label(run):
    posts = tweets(
        *(
            {"text": text}
            for text in ("http://good", "Tgood,Rbad", "Bad", "good bad bad", "x")
        )
    )
    actual = run("sentiment_option_effects", {"tweets": posts})
    assert sum(row[3] for row in actual) == 16
    assert sorted(row for row in actual if row[1] != row[2]) == [
        ("keyword", "None", "Neutral", 1),
        ("lowercase", "Neutral", "Negative", 1),
        ("occurrences", "Neutral", "Negative", 1),
        ("strip_urls", "Positive", "None", 1),
    ]


def test_weekly_trend_window_uses_calendar_days(run):
    texts = [(0, "good"), (0, "fine"), (6, "bad"), (7, "plain")]
    posts = tweets(
        *({"created_at": timestamp_at(1440 * day), "text": text} for day, text in texts)
    )
    later_rows = [
        (date(2024, 3, 7), 0, 1, 0, -1.0, 1 / 3),
        (date(2024, 3, 8), 0, 0, 1, 0.0, -0.5),
    ]
    assert_same_rows(
        run("daily_sentiment_trend", {"tweets": posts}),
        [(DAY_1, 2, 0, 0, 1.0, 1.0), *later_rows],
    )


def test_replies_link_only_to_existing_earlier_parents(run):
    thread = [
        ("good", 4),
        ("bad", 1),
        ("!", 2),
        ("fine", 3),
        ("123", 0),
        ("plain", 5),
        ("bad", 7),
    ]
    posts = tweets(
        *({"text": text, "in_reply_to_id": parent} for text, parent in thread)
    )
    expected = [(1, 3, 3, "Positive", 1, 1, 0), (5, 1, 1, None, 0, 0, 1)]
    assert sorted(run("reply_thread_sentiment", {"tweets": posts})) == expected


def test_story_groups_transitively_link_articles_sharing_three_keywords(run):
    titles = {"c": "p q r s", "b": "q r s t", "a": "r s t u", "d": "p q x y", "e": None}
    articles = news(*({"url": url, "title": title} for url, title in titles.items()))
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert sorted(run("story_groups", {"news_responses": articles})) == expected


def test_sentiment_stream_reads_only_top_level_text_from_valid_json(run):
    feed = make_feed_rows(
        '{"id": 7, "text": "good fine"}',
        '{"text": "bad"',
        '{"user": {"text": "bad"}}',
        '{"text": "bad"}',
    )
    expected = [(1, 7, 2, "Positive"), (4, None, -1, "Negative")]
    assert sorted(run("stream_tweet_sentiment", {"tweet_lines": feed})) == expected


def test_stream_keeps_latest_tweet_delivery_including_nulls(run):
    posts = tweets(
        {"row_no": 9, "text": "bad"},
        {"tweet_id": 1, "text": "good", "retweet_count": 5},
        {"text": "!"},
    )
    expected = [(1, 9, None, "Negative", 2), (3, 3, None, None, 1)]
    assert sorted(run("stream_current_tweets", {"tweets": posts})) == expected


def test_stream_idf_uses_integer_division_and_counts_null_articles(run):
    articles = news(
        {"title": "Canada agribusiness"}, {"content": "business"}, *[None] * 5
    )
    unmatched_rows = [
        (term, 7, 0, None) for term in ("halifax", "university", "dalhousie university")
    ]
    expected = [("canada", 7, 1, 0.84), ("business", 7, 2, 0.47), *unmatched_rows]
    assert_same_rows(run("stream_idf", {"news_responses": articles}), expected)
