"""Persisted table of scored tweets, with incremental relabelling after lexicon edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    lit,
    map_values,
    size,
    sort_array,
    struct,
)

from tonewire.archive import Archive
from tonewire.catalog import job
from tonewire.functions.text import has_tokens
from tonewire.operators.lexicon import SIDES, Lexicon
from tonewire.operators.ordering import get_latest_records
from tonewire.operators.sentiment import (
    DEFAULT_RULES,
    bag_of_words,
    is_usable,
    score_tokens,
)
from tonewire.sources.loads import LoadLog
from tonewire.sources.storage import (
    resolve_output_dir,
    read_text_file,
    read_table,
    write_note,
    write_table,
)

_LABEL_SCHEMA = "positive_words array<string>, negative_words array<string>, score bigint, polarity string"
_LABEL_COLUMNS = ("positive_words", "negative_words", "score", "polarity")
_SCORES_SCHEMA = (
    f"row_no bigint, tweet_id bigint, bag map<string, bigint>, {_LABEL_SCHEMA}"
)
_LABEL_UPDATES_SCHEMA = (
    f"row_no bigint, tweet_id bigint, old_polarity string, edition int, {_LABEL_SCHEMA}"
)


class ScoreStore:
    """Manages ``scored_tweets`` (each delivery's bag of words and matches) and its versioned scoring lexicon.

    Storing bags of words makes relabelling cheap: no text is reread or retokenized. Edits never rewrite the base
    table. Each lexicon version appends only its label updates to ``relabelled``, and ``scores`` merges them on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._note = f"{folder}/scoring_lexicon/_edition"
        self._lexicons = LoadLog(
            spark, f"{folder}/scoring_lexicon", "side string, word string"
        )
        self._new_labels = LoadLog(spark, f"{folder}/relabelled", _LABEL_UPDATES_SCHEMA)

    def build(self, deliveries: DataFrame, lexicon: Lexicon) -> None:
        """Score the deliveries and overwrite the stored scores."""
        tokenized_df = deliveries.withColumn("tokens", DEFAULT_RULES.tokens("text"))
        bags_df = tokenized_df.select(
            "row_no", "tweet_id", bag_of_words("tokens").alias("bag"), "tokens"
        )
        write_note(self._spark, self._note, "0")
        write_table(_label_tokens(bags_df, lexicon), self._folder, "scored_tweets")
        self._lexicons.append(0, lexicon.entries)

    def scores(self) -> DataFrame:
        """Return the stored bags of words with their current labels."""
        base_df = read_table(
            self._spark, f"{self._folder}/scored_tweets", _SCORES_SCHEMA
        )
        version = self._edition()
        if version == 0:
            return base_df
        updates_df = get_latest_records(
            self._new_labels.read_loads(range(1, version + 1)), ["row_no"], ["edition"]
        )
        joined_df = base_df.join(
            updates_df.select("row_no", struct(*_LABEL_COLUMNS).alias("new")),
            "row_no",
            "left",
        )
        return joined_df.withColumns(
            {name: coalesce(f"new.{name}", name) for name in _LABEL_COLUMNS}
        ).drop("new")

    def lexicon(self) -> Lexicon:
        """Return the lexicon version used for the current labels."""
        return Lexicon(self._lexicons.read_loads([self._edition()]))

    def apply_edits(self, edits: DataFrame) -> DataFrame:
        """Apply lexicon edits, relabel the affected rows, and return those whose polarity changed.

        The result has columns ``(row_no, tweet_id, old_polarity, new_polarity)``.
        The new version is committed only after all its data is written, so an interrupted run is safe to retry.
        """
        old_lexicon = self.lexicon()
        version = self._edition() + 1
        self._lexicons.append(version, old_lexicon.edited(edits).entries)
        new_lexicon = Lexicon(self._lexicons.read_loads([version]))
        tokens_df = self.scores().selectExpr(
            "row_no",
            "tweet_id",
            "polarity AS old_polarity",
            f"{version} AS edition",
            "map_keys(bag) AS tokens",
        )
        lexicon_diff = Lexicon(
            old_lexicon.entries.subtract(new_lexicon.entries).union(
                new_lexicon.entries.subtract(old_lexicon.entries)
            )
        )
        has_changed_word = size("positive_words") + size("negative_words") > 0
        affected_df = (
            lexicon_diff.match(tokens_df, "tokens")
            .filter(has_changed_word)
            .select(*tokens_df.columns)
        )
        self._new_labels.append(version, _label_tokens(affected_df, new_lexicon))
        write_note(self._spark, self._note, str(version))

        changed_df = self._new_labels.read_loads([version]).filter(
            col("old_polarity") != col("polarity")
        )
        return changed_df.select(
            "row_no", "tweet_id", "old_polarity", col("polarity").alias("new_polarity")
        )

    def _edition(self) -> int:
        return int(
            read_text_file(self._spark, self._note)
            or max(self._lexicons.load_ids(), default=0)
        )


def _label_tokens(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score the ``tokens`` column and replace it with the label columns."""
    match_columns = (
        sort_array(array_distinct(f"{side}_words")).alias(f"{side}_words")
        for side in SIDES
    )
    return score_tokens(rows, lexicon).select(
        *rows.drop("tokens").columns, *match_columns, "score", "polarity"
    )


@job
def scored_tweets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every usable delivery, write the table for downstream joins, and return a flattened view of it."""
    archive = Archive(spark, data_dir)
    store = ScoreStore(spark, resolve_output_dir(spark, output_dir))
    store.build(archive.tweets().filter(is_usable()), archive.lexicon())
    token_count = aggregate(
        map_values("bag"), lit(0).cast("bigint"), lambda total, n: total + n
    )
    return store.scores().select(
        "row_no",
        "tweet_id",
        token_count.alias("token_count"),
        size("bag").cast("bigint").alias("distinct_tokens"),
        *(array_join(f"{side}_words", " ").alias(f"{side}_words") for side in SIDES),
        "score",
        "polarity",
    )


@job
def rescore_after_lexicon_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and store the archive, apply the lexicon edits, and return the deliveries whose polarity changed."""
    archive = Archive(spark, data_dir)
    store = ScoreStore(spark, resolve_output_dir(spark, output_dir))
    store.build(archive.tweets().filter(has_tokens("text")), archive.lexicon())
    return store.apply_edits(archive.table("lexicon_edits"))
