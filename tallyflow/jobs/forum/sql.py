"""DuckDB SQL equivalents of the forum jobs."""

from tallyflow.jobs.cricket.sql import MATCH_DAYS
from tallyflow.operators.profile_sql import MISSING_MARKERS_SQL, describe_sql

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_URL_PATTERN = f"'(http|www)[^{_WHITESPACE_CHARS}]+'"
_STOP_WORDS = "(SELECT term FROM word_lists WHERE list_name = 'stop')"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def _remove_urls_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {_URL_PATTERN}, '', 'g')"


def _tokenise_sql(table: str, text_col: str) -> str:
    """Build a subquery of each token (``term``) and its position (``place``), keeping stop words."""
    return rf"""(
        SELECT post_id, community, place, ltrim(run, '''') AS written,
            regexp_replace(lower(ltrim(run, '''')), '''s$', '') AS term
        FROM (
            SELECT post_id, community, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
            FROM (
                SELECT *, regexp_extract_all({_remove_urls_sql(text_col)}, '[\pL\pN_'']+') AS runs
                FROM {table} WHERE {text_col} NOT IN {MISSING_MARKERS_SQL}
            )
        )
        WHERE NOT regexp_full_match(term, '\p{{Nd}}*')
    )"""


_POSTS_CTE = f"""
WITH posts AS (
    SELECT *, make_timestamp(created_utc * 1000000) AS posted, coalesce(selftext, '') AS body
    FROM forum_posts
), hits AS (
    SELECT DISTINCT term AS keyword, posts.* FROM posts JOIN word_lists
        ON contains(lower(title), lower(term)) OR contains(lower(selftext), lower(term))
    WHERE list_name = 'keyword'
), exported AS (
    SELECT keyword,
        row_number() OVER (PARTITION BY keyword ORDER BY score DESC, post_id)::INTEGER AS post_rank,
        post_id, title, {_trim_sql("body")} AS post_text, url, coalesce(author, 'None') AS author,
        strftime(posted, '%Y-%m-%d %H:%M:%S') AS date_posted, score, community
    FROM hits QUALIFY post_rank <= 100
)
"""

_ALL_TOKENS = _tokenise_sql("forum_posts", "selftext")

TOP_POSTS = f"{_POSTS_CTE} SELECT * FROM exported"

EXPORT_PROFILE = _POSTS_CTE + describe_sql(
    "exported",
    numeric=["score"],
    text=["title", "post_text", "url", "author", "date_posted", "community"],
    marks=MISSING_MARKERS_SQL,
)

_WORD_CLOUD_SQL = """merged AS (
    SELECT if(term LIKE '%s' AND term NOT LIKE '%ss' AND term[:-2] IN (SELECT term FROM words),
            term[:-2], term) AS term,
        sum(uses)::BIGINT AS occurrences
    FROM words GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY occurrences DESC, term)::INTEGER AS term_rank,
    occurrences / max(occurrences) OVER () AS weight
FROM merged QUALIFY term_rank <= 200
"""

WORD_CLOUD = f"""{_POSTS_CTE}, words AS (
    SELECT term, 1 AS uses FROM {_tokenise_sql("exported", "post_text")} WHERE term NOT IN {_STOP_WORDS}
), {_WORD_CLOUD_SQL}"""

PREVIEW = """
SELECT row_number() OVER (ORDER BY created_utc, post_id)::INTEGER AS row_no,
    post_id, title, author, created_utc, score
FROM forum_posts QUALIFY row_no <= 5
"""

CLEANED_POSTS = f"""{_POSTS_CTE}
SELECT post_id, {_trim_sql(_remove_urls_sql("body"))} AS clean_text,
    len(regexp_extract_all(body, {_URL_PATTERN}))::INTEGER AS link_count,
    coalesce(author, 'None') AS author, strftime(posted, '%Y-%m-%d %H:%M:%S') AS date_posted
FROM posts
"""

MONTHLY_MENTIONS = f"""{_POSTS_CTE}
SELECT keyword, date_trunc('month', posted)::DATE AS month_start, count(*) AS post_count,
    count(DISTINCT author) AS authors, count(DISTINCT community) AS communities,
    sum(score)::BIGINT AS total_score
FROM hits GROUP BY ALL
"""

POSTS_AROUND_MATCHES = f"""{_POSTS_CTE}
SELECT match_day,
    count(DISTINCT post_id) FILTER (posted::DATE < match_day) AS posts_before,
    count(DISTINCT post_id) FILTER (posted::DATE = match_day) AS posts_on_day,
    count(DISTINCT post_id) FILTER (posted::DATE > match_day) AS posts_after
FROM ({MATCH_DAYS}) LEFT JOIN hits ON posted::DATE BETWEEN match_day - 3 AND match_day + 3
GROUP BY match_day
"""

DAILY_TEXT = f"""{_POSTS_CTE}
SELECT community, posted::DATE AS post_day, count(*) AS post_count,
    string_agg(stripped, ' ' ORDER BY created_utc, post_id) AS joined_text
FROM (SELECT *, {_trim_sql("body")} AS stripped FROM posts)
WHERE stripped <> '' AND stripped NOT IN {MISSING_MARKERS_SQL} GROUP BY ALL
"""

TERM_COUNTS = f"""
SELECT term, count(*) AS occurrences, count(DISTINCT post_id) AS post_count
FROM {_ALL_TOKENS} WHERE term NOT IN {_STOP_WORDS} GROUP BY term
"""

COMMUNITY_TERMS = f"""
SELECT community,
    row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, term)::INTEGER AS term_rank,
    term, count(*) AS occurrences, count(*) / max(count(*)) OVER (PARTITION BY community) AS weight
FROM {_ALL_TOKENS} WHERE term NOT IN {_STOP_WORDS}
GROUP BY community, term QUALIFY term_rank <= 20
"""

COLLOCATIONS = f"""
WITH neighbours AS (
    SELECT term AS first_word, lead(term) OVER (PARTITION BY post_id ORDER BY place) AS second_word
    FROM {_ALL_TOKENS}
), pairs AS (
    SELECT first_word, second_word, count(*) AS occurrences,
        sum(count(*)) OVER (PARTITION BY first_word)::DOUBLE AS r,
        sum(count(*)) OVER (PARTITION BY second_word)::DOUBLE AS c,
        sum(count(*)) OVER ()::DOUBLE AS n
    FROM neighbours
    WHERE second_word IS NOT NULL
        AND first_word NOT IN {_STOP_WORDS} AND second_word NOT IN {_STOP_WORDS}
    GROUP BY first_word, second_word
), cells AS (
    SELECT first_word, second_word, occurrences,
        unnest([occurrences, r - occurrences, c - occurrences, n - r - c + occurrences]) AS seen,
        unnest([r * c, r * (n - c), (n - r) * c, (n - r) * (n - c)]) / n AS expected
    FROM pairs WHERE occurrences * n > r * c
)
SELECT first_word, second_word, occurrences, 2 * sum(seen * ln(seen / expected)) AS score
FROM cells WHERE seen > 0 GROUP BY ALL HAVING score > 30
"""

PHRASE_CLOUD = f"""
WITH phrases AS ({COLLOCATIONS}), words AS (
    SELECT term, sum(occurrences) AS uses
    FROM (
        SELECT term, 1 AS occurrences FROM {_ALL_TOKENS} WHERE term NOT IN {_STOP_WORDS}
        UNION ALL SELECT first_word || ' ' || second_word, occurrences FROM phrases
        UNION ALL SELECT first_word, -occurrences FROM phrases
        UNION ALL SELECT second_word, -occurrences FROM phrases
    )
    GROUP BY term HAVING uses > 0
), {_WORD_CLOUD_SQL}"""

DISPLAY_SPELLINGS = f"""
WITH words AS (
    SELECT *, regexp_replace(written, '''[sS]$', '') AS spelling
    FROM {_ALL_TOKENS} WHERE term NOT IN {_STOP_WORDS}
), marked AS (
    SELECT *,
        term LIKE '%s' AND term NOT LIKE '%ss' AND term[:-2] IN (SELECT term FROM words) AS cut
    FROM words
), spellings AS (
    SELECT if(cut, term[:-2], term) AS word, if(cut, spelling[:-2], spelling) AS shown,
        count(*) AS uses, min([post_id, place]) AS first_use
    FROM marked GROUP BY word, shown
)
SELECT word AS term, first(shown ORDER BY uses DESC, first_use) AS display_term,
    max(uses) AS display_count, count(*) AS spelling_count, sum(uses)::BIGINT AS occurrences
FROM spellings GROUP BY word
"""
