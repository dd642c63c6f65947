"""Builders for small test archives. All text, including the malformed records, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_LINES = {"line_no": _NUMBER, "file_name": _TEXT, "line": _TEXT}
_ARTICLE = {
    "source": pa.struct({"name": _TEXT}),
    "title": _TEXT,
    "description": _TEXT,
    "url": _TEXT,
    "published_at": _TIME,
    "content": _TEXT,
}
SCHEMAS = {
    "tweets": {
        "row_no": _NUMBER,
        "tweet_id": _NUMBER,
        "created_at": _TIME,
        "collected_at": _TIME,
        "user_id": _NUMBER,
        "author": pa.struct(
            {"screen_name": _TEXT, "location": _TEXT, "followers_count": _NUMBER}
        ),
        "text": _TEXT,
        "lang": _TEXT,
        "in_reply_to_id": _NUMBER,
        "retweeted_id": _NUMBER,
        "retweeted_user_id": _NUMBER,
        "retweet_count": _NUMBER,
    },
    "tweet_lines": _LINES,
    "news_lines": _LINES,
    "news_responses": {
        "response_no": _NUMBER,
        "fetched_at": _TIME,
        "articles": pa.list_(pa.struct(_ARTICLE)),
    },
    "documents": {"doc_id": _NUMBER, "text": _TEXT, "source": _TEXT},
    "tweet_labels": {"tweet_id": _NUMBER, "rater": _TEXT, "label": _TEXT},
    "positive_lexicon": {"line": _TEXT},
    "negative_lexicon": {"line": _TEXT},
    "lexicon_edits": {
        "edit_no": _NUMBER,
        "edited_at": _TIME,
        "side": _TEXT,
        "word": _TEXT,
        "added": pa.bool_(),
    },
    "search_terms": {"term_pos": _NUMBER, "term": _TEXT, "topic": _TEXT},
}

POSITIVE_WORDS = [
    "good",
    " great ",
    "good",
    "love",
    "envious",
    "well-known",
    "Nice",
    "a+",
    "not-so-bad",
    "it's",
    "",
    None,
]
NEGATIVE_WORDS = [
    "bad",
    "awful",
    "envious",
    "so bad",
    "known-bad",
    "back\\slash",
    "${sad}",
    "CAT",
    "  ",
    None,
]
TERMS = [
    *(
        "Canada",
        " CANADA ",
        "Halifax",
        "University",
        "Dalhousie University",
        "business",
        "lolo",
        "lo lo",
        "null",
    ),
    *("a", "covid-19", "c.nada", "(bad", "good  day", "nowhere", "", " ", None),
]

# These jobs detect events that are absent from the random data, so they run on ``eventful_tables``.
JOBS_REQUIRING_EVENTS = (
    "stream_copied_texts",
    "stream_mood_changes",
    "hashtag_story_overlaps",
    "near_miss_spellings",
)

_FILLER_WORDS = [
    "".join(syllables)
    for syllables in product(
        ("ba", "ki", "mu", "so", "ve"), ("dan", "lim", "pok", "zu")
    )
]
_TEXT_FRAGMENTS = [
    *(
        "good",
        "great",
        "love",
        "envious",
        "well-known",
        "Nice",
        "bad",
        "bad",
        "awful",
        "awful",
        "not",
        "no",
        "so",
    ),
    *(
        "never",
        "RT",
        "Trust",
        "GREAT",
        "CAT",
        "T",
        "Good",
        "Canada",
        "canada's",
        "Dalhousie",
        "University",
    ),
    *(
        "agribusiness",
        "Halifax",
        "lololo",
        "lo lo lo",
        "#Hot",
        "#hot",
        "#Tag_1",
        "café",
        "слово",
        "😀",
        "top10",
    ),
    *(
        '"quoted"',
        "a,b",
        "back\\",
        "\r\n",
        "\t",
        " ",
        "K",
        "not-so-bad",
        "well-known-bad",
    ),
]
_DEGENERATE_TEXTS = [None, "", "a", "😀", "12345 !!!", "RT", "  "]
_MALFORMED_LINES = [
    None,
    "",
    " \t",
    "null",
    "5",
    "[]",
    "{}",
    "{,}",
    "{'id': 1}",
    '{"id": 1} tail',
    '{"id": 1}{"id": 2}',
]


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows. Missing columns are null, and missing tables are empty."""
    for table_name in SCHEMAS:
        append_table_file(archive_dir, table_name, tables.get(table_name, []))
    return str(archive_dir)


def append_table_file(
    archive_dir: Path | str, table_name: str, rows: list[dict]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(archive_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def lexicon_rows(words: list[str | None]) -> list[dict]:
    """Convert a word list to lexicon table rows."""
    return [{"line": word} for word in words]


def awkward_tables(seed: int = 0, size: int = 600) -> dict[str, list[dict]]:
    """Generate skewed random rows for every table. A third share the same user, retweeted tweet, URL or text."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def skewed_int(stop: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(stop)

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-(10**11), 10**11), count)

    def make_timestamp() -> datetime | None:
        return maybe_null(
            timestamp_at(
                30 * skewed_int(100) + rng.choice([0, 0, 0, 1e-6 / 60, 14_400])
            )
        )

    def make_text(max_fragments: int) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(_DEGENERATE_TEXTS)
        return " ".join(
            rng.choices(
                _TEXT_FRAGMENTS + _FILLER_WORDS, k=rng.randint(1, max_fragments)
            )
        )

    def make_tweet_text() -> str | None:
        body = make_text(14)
        return (
            f"{body} https://news.example/{skewed_int(90)}"
            if body and rng.random() < 0.3
            else body
        )

    def make_tweet_id(index: int) -> int:
        return (index - 20) * (10**12 + 1)

    def make_tweet(row_no: int) -> dict:
        index = rng.randrange(size)
        is_retweet = rng.random() < 0.4
        location = rng.choice(["Oslo", " oslo ", "", " ", "Lima", None])
        return {
            "row_no": row_no,
            "tweet_id": make_tweet_id(index),
            "created_at": make_timestamp(),
            "collected_at": make_timestamp(),
            "user_id": maybe_null(skewed_int(30)),
            "author": maybe_null(
                {
                    "screen_name": make_text(1),
                    "location": location,
                    "followers_count": maybe_null(skewed_int(99)),
                }
            ),
            "text": make_tweet_text(),
            "lang": maybe_null(rng.choice(["en", "EN", "fr"])),
            "in_reply_to_id": maybe_null(
                make_tweet_id(index - rng.choice([1, 1, 1, 2, 0, -1, index]))
            ),
            "retweeted_id": make_tweet_id(skewed_int(size)) if is_retweet else None,
            "retweeted_user_id": maybe_null(skewed_int(40)) if is_retweet else None,
            "retweet_count": maybe_null(skewed_int(3)),
        }

    def make_article() -> dict | None:
        duplicate_fields = {
            "title": "Canada wins",
            "description": "mudan kizu vepok",
            "content": "solim bazu good",
        }
        fields = (
            duplicate_fields
            if rng.random() < 1 / 3
            else {
                "title": make_text(4),
                "description": make_text(8),
                "content": make_text(25),
            }
        )
        url = maybe_null(f"https://news.example/{skewed_int(90)}")
        return maybe_null(
            {
                "source": maybe_null({"name": maybe_null(f"s{skewed_int(5)}")}),
                "url": url,
                "published_at": make_timestamp(),
                **fields,
            }
        )

    def make_articles() -> list | None:
        return maybe_null([make_article() for _ in range(rng.randrange(9))])

    def to_noisy_json(record: dict) -> str | None:
        valid_json = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        return rng.choices(
            [
                valid_json,
                valid_json[: rng.randrange(len(valid_json))],
                rng.choice(_MALFORMED_LINES),
            ],
            [8, 1, 1],
        )[0]

    def make_tweet_line() -> str | None:
        tweet_id = make_tweet_id(skewed_int(2 * size))
        created_at = rng.choice(
            [
                "Fri Mar 01 15:35:50 +0000 2024",
                "Fri Feb 30 01:00:00 +0000 2024",
                "just now",
                None,
            ]
        )
        tweet = {
            "id": maybe_null(tweet_id),
            "text": make_tweet_text(),
            "created_at": created_at,
            "user": maybe_null({"id": 7}),
            "retweet_count": 2,
        }
        return to_noisy_json(
            {"delete": {"status": {"id": tweet_id}}} if rng.random() < 0.1 else tweet
        )

    def make_news_line() -> str | None:
        published_at = rng.choice(
            ["2024-03-22T18:18:36Z", "2024-13-01T00:00:00Z", "2024-03-22", None]
        )
        articles = make_articles()
        raw_articles = articles and [
            article and {**article, "published_at": None, "publishedAt": published_at}
            for article in articles
        ]
        return to_noisy_json({"status": "ok", "articles": raw_articles})

    def make_raw_table(make_line, count: int) -> list[dict]:
        return [
            {"line_no": n, "file_name": f"file{skewed_int(3)}", "line": make_line()}
            for n in sample_ids(count)
        ]

    def make_document(doc_id: int) -> dict:
        body = f"{make_text(9)} {rng.choice(['best', 'thin', 'of the', 'ananan'])}"
        return {"doc_id": doc_id, "text": maybe_null(body), "source": make_text(1)}

    def make_lexicon_edit(edit_no: int) -> dict:
        word = rng.choice(
            ["good", " good", "bad", "envious", "badan", "Good", "", None]
        )
        side = rng.choice(["positive", "negative", "positive", "negative", "Positive"])
        return {
            "edit_no": edit_no,
            "edited_at": timestamp_at(300 * skewed_int(9)),
            "side": side,
            "word": word,
            "added": skewed_int(2) == 1,
        }

    labels = ["Positive", "Negative", "Neutral", None]
    return {
        "tweets": [make_tweet(n) for n in sample_ids(size)],
        "tweet_lines": make_raw_table(make_tweet_line, size // 2),
        "news_lines": make_raw_table(make_news_line, size // 10),
        "news_responses": [
            {
                "response_no": n,
                "fetched_at": make_timestamp(),
                "articles": make_articles(),
            }
            for n in sample_ids(size // 10)
        ],
        "documents": [make_document(n) for n in sample_ids(size // 10)],
        "tweet_labels": [
            {
                "tweet_id": make_tweet_id(skewed_int(size)),
                "rater": maybe_null(f"r{skewed_int(4)}"),
                "label": rng.choice(labels),
            }
            for _ in range(size)
        ],
        "positive_lexicon": lexicon_rows(POSITIVE_WORDS),
        "negative_lexicon": lexicon_rows(NEGATIVE_WORDS),
        "lexicon_edits": [make_lexicon_edit(n) for n in sample_ids(40)],
        "search_terms": [
            {"term_pos": n, "term": term, "topic": maybe_null(f"topic {skewed_int(4)}")}
            for n, term in zip(
                sample_ids(len(TERMS + _FILLER_WORDS)), TERMS + _FILLER_WORDS
            )
        ],
    }


def eventful_tables(seed: int = 0, size: int = 600) -> dict[str, list[dict]]:
    """Extend ``awkward_tables`` with duplicated text, a sentiment shift, a hashtag mentioned in the news, and typos."""
    tables = awkward_tables(seed, size)
    event_tweets = [
        (7 * n, f"RT @u{n}: greta  awfull #Canada https://news.example/{n}")
        for n in range(12)
    ]
    event_tweets += [(6000 + 60 * hour, "good Halifax") for hour in range(50)] + [
        (9000, "bad Halifax")
    ] * 40
    for n, (minute, text) in enumerate(event_tweets):
        timestamps = {
            "created_at": timestamp_at(minute),
            "collected_at": timestamp_at(minute + (90 if n % 5 == 4 else 1)),
        }
        tables["tweets"].append(
            {
                "row_no": 10**11 + n,
                "tweet_id": n // 2,
                "user_id": n % 4,
                "text": text,
                **timestamps,
            }
        )
    return tables
