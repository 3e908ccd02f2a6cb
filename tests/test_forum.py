"""Tests for exporting and importing forum posts."""

from itertools import groupby

from tallyflow.jobs.forum import posts, queries
from tallyflow.sources.tables import read_table
from tests import plain_python
from tests.builders import read_exported_csv
from tests.compare import assert_rows_equal, collect_rows


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tables, tmp_path):
    posts_df = read_table(spark, tables("odd"), "forum_posts")
    posts.export_top_posts(posts_df, ["bat"], str(tmp_path))
    top_posts_df = posts.export_top_posts(
        posts_df, ["CRICKET", "\\", "\\"], str(tmp_path), per_keyword=20
    )

    header, records = read_exported_csv(tmp_path / "posts")
    assert header == list(posts.EXPORT_HEADERS.values())
    expected = collect_rows(top_posts_df.select(*posts.EXPORT_HEADERS))
    assert len(expected) == 40
    assert_rows_equal(records, [tuple(map(str, row)) for row in expected])
    assert_rows_equal(posts.read_exported_posts(spark, str(tmp_path)), expected)


def test_daily_text_chunks_concatenate_to_full_text(spark, data_dir):
    posts_df = read_table(spark, data_dir, "forum_posts")
    null_markers = plain_python.missing_marks(data_dir)
    chunks = sorted(
        collect_rows(
            posts.chunk_daily_text(posts_df, list(null_markers), part_bytes=16)
        )
    )
    daily_groups = [
        (key, list(group)) for key, group in groupby(chunks, lambda chunk: chunk[:2])
    ]
    concatenated = [
        (*key, sum(c[3] for c in group), " ".join(c[4] for c in group))
        for key, group in daily_groups
    ]

    assert_rows_equal(queries.community_daily_text(spark, data_dir), concatenated)
    assert_rows_equal(
        queries.community_daily_text_parts(spark, data_dir).drop("part_no"),
        concatenated,
    )
    assert len(chunks) > len(daily_groups) or all(
        post_count == 1 for _, _, post_count, _ in concatenated
    )
