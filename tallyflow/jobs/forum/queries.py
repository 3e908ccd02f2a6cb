"""Forum jobs that run on the ``forum_posts`` table, configured by ``word_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.jobs.cricket.rivalry import get_match_days
from tallyflow.jobs.forum import posts, topics, vocabulary
from tallyflow.operators import terms
from tallyflow.plans.sizing import repartition_if_small
from tallyflow.plans.staging import scratch_path
from tallyflow.sources.tables import WordLists, read_table, read_word_lists

TOP_TERMS_PER_COMMUNITY = 20
MIN_TERM_FREQUENCY = 0.001


def _read_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "forum_posts")


def _read_tokenised_posts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, WordLists]:
    word_lists = read_word_lists(spark, sf_dir)
    posts_df = repartition_if_small(_read_posts(spark, sf_dir), "post_id")
    return vocabulary.with_tokens(posts_df, "selftext", word_lists), word_lists


def _export_and_read_posts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, WordLists]:
    word_lists = read_word_lists(spark, sf_dir)
    output = scratch_path(spark, "top-posts")
    posts.export_top_posts(_read_posts(spark, sf_dir), word_lists.keywords, output)
    return posts.read_exported_posts(spark, output), word_lists


def export_keyword_top_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return the 100 highest-scoring posts for each search keyword.

    Matching is case-insensitive on the title or body, and a post may match several keywords.
    """
    keywords = read_word_lists(spark, sf_dir).keywords
    return posts.export_top_posts(
        _read_posts(spark, sf_dir), keywords, scratch_path(spark, "top-posts")
    )


def exported_posts_word_cloud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word cloud terms and weights for the exported posts.

    Keeps the 200 most frequent terms after removing URLs, numbers and stop words and merging
    plurals.
    """
    exported_df, word_lists = _export_and_read_posts(spark, sf_dir)
    return vocabulary.word_cloud(
        vocabulary.with_tokens(exported_df, "post_text", word_lists), word_lists
    )


def preview_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five oldest posts.

    The preview is deterministic regardless of the table's physical layout.
    """
    return posts.preview(_read_posts(spark, sf_dir))


def clean_post_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean all posts for analysis.

    Removes URLs, trims whitespace, fills in a placeholder for deleted authors and formats the
    timestamp.
    """
    return posts.clean_posts(_read_posts(spark, sf_dir))


def keyword_monthly_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate mentions by search keyword and month.

    Counts all matching posts, not just the exported top posts.
    """
    return posts.aggregate_monthly_mentions(
        _read_posts(spark, sf_dir), read_word_lists(spark, sf_dir).keywords
    )


def rivalry_post_buzz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count posts that match a keyword before, on and after each rivalry match day."""
    match_days_df = get_match_days(read_table(spark, sf_dir, "cricket_matches"))
    return posts.count_posts_around_matches(
        _read_posts(spark, sf_dir),
        read_word_lists(spark, sf_dir).keywords,
        match_days_df,
    )


def community_daily_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate post bodies by community and day."""
    return posts.concat_daily_text(
        _read_posts(spark, sf_dir), read_word_lists(spark, sf_dir).missing_marks
    )


def community_daily_text_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate post bodies by community and day in numbered chunks, to handle any volume."""
    missing_markers = read_word_lists(spark, sf_dir).missing_marks
    return posts.chunk_daily_text(_read_posts(spark, sf_dir), missing_markers)


def word_cloud_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word cloud term's display spelling, so proper nouns stay capitalised."""
    posts_df = repartition_if_small(_read_posts(spark, sf_dir), "post_id")
    return vocabulary.select_display_spellings(
        posts_df, "selftext", read_word_lists(spark, sf_dir)
    )


def post_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each term's occurrences and the number of posts that contain it."""
    tokenised_df, word_lists = _read_tokenised_posts(spark, sf_dir)
    counts_df = terms.count_terms_and_texts(tokenised_df, word_lists.stop_words)
    return counts_df.withColumnRenamed("text_count", "post_count")


def post_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the collocations (bigrams) that a word cloud should show as single phrases."""
    tokenised_df, word_lists = _read_tokenised_posts(spark, sf_dir)
    return terms.find_collocations(
        tokenised_df, word_lists.stop_words, vocabulary.PHRASE_SCORE_THRESHOLD
    )


def forum_phrase_cloud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a word cloud from all posts, treating collocations as single terms."""
    return vocabulary.phrase_cloud(*_read_tokenised_posts(spark, sf_dir))


def community_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent terms in each community, with their weights."""
    tokenised_df, word_lists = _read_tokenised_posts(spark, sf_dir)
    counts_df = terms.count_terms(tokenised_df, word_lists.stop_words, ["community"])
    top_terms_df = terms.top_terms(counts_df, TOP_TERMS_PER_COMMUNITY, ["community"])
    return top_terms_df.select(
        "community", "term_rank", "term", "occurrences", "weight"
    )


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find terms with a relative frequency of at least 0.1%, without counting every term."""
    tokenised_df, word_lists = _read_tokenised_posts(spark, sf_dir)
    return terms.frequent_terms(tokenised_df, word_lists.stop_words, MIN_TERM_FREQUENCY)


def post_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each post's dominant topic and that topic's top words."""
    tokenised_df, word_lists = _read_tokenised_posts(spark, sf_dir)
    assignments_df, _ = topics.assign_topics(tokenised_df, word_lists.stop_words)
    return assignments_df
