"""Test that span deduplication keeps only first occurrences and leaves other text unchanged."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm.span_dedup import SpanRule, remove_repeated_spans
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

PASSAGE = generate_text("passage", 60)
WORD_STRATEGY = st.integers(0, 300).map("w{}".format)


def run_span_dedup(spark, *texts: str) -> list[str]:
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    return [text for (text,) in collect_rows(deduped_df.select("text"))]


def generate_unpunctuated_text(seed: object, num_words: int) -> str:
    return " ".join(generate_text(seed, num_words).replace(".", "").split())


def test_three_sentence_spans_match_brute_force(spark, no_broadcasts):
    rng = Random(1)
    sentence_pool = [
        f"Sentence number {n}{rng.choice(['. ', '! ', '?  ', '.) '])}" for n in range(9)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(25)) for _ in range(60)]

    seen, expected = set(), []
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(span)
        deduped_text = "".join(
            text
            for index, text in enumerate(sentences)
            if index not in duplicate_indices
        )
        expected.append(
            (doc_id, deduped_text, sum(map(len, sentences)) - len(deduped_text))
        )

    docs_df = make_documents_df(
        spark, [(n, "".join(sentences)) for n, sentences in enumerate(corpus)][::-1]
    )
    deduped_df = remove_repeated_spans(
        docs_df, SpanRule(sentences=3, least_words=1, ample_words=999)
    )
    assert_rows_equal(deduped_df.drop("removed"), expected)


def test_keeps_frequent_passage_only_in_first_document(spark):
    unique_parts = [
        (f"{generate_text(n, 30)}\n", generate_text(-n - 1, 20)) for n in range(90)
    ]
    whitespace_variant = PASSAGE.replace(" ", " \t")
    passages_by_doc = {
        n: f"{whitespace_variant if n else PASSAGE}\n" for n in range(0, 90, 3)
    }
    texts = [
        prefix + passages_by_doc.get(n, "") + suffix
        for n, (prefix, suffix) in enumerate(unique_parts)
    ]
    assert run_span_dedup(spark, *texts) == [
        texts[0],
        *(prefix + suffix for prefix, suffix in unique_parts[1:]),
    ]


def test_keeps_short_sentences_but_deduplicates_long_ones_and_unspaced_scripts(spark):
    short_text = "Yes. No. Thank you. All rights reserved. "
    long_sentence = PASSAGE.replace(".", "").replace("\n", " ") + ". "
    unspaced = "".join(f"这是为测试编造的第{n}个比较长的句子。" for n in range(4))
    texts = [
        short_text,
        short_text,
        long_sentence,
        f"Intro. {long_sentence}Outro.",
        unspaced,
        f"前言。{unspaced}",
    ]
    assert run_span_dedup(spark, *texts) == [
        short_text,
        short_text,
        long_sentence,
        "Intro. Outro.",
        unspaced,
        "前言。",
    ]


@given(
    st.lists(WORD_STRATEGY, min_size=51, max_size=51),
    *[st.lists(WORD_STRATEGY, max_size=20)] * 4,
)
@settings(deadline=None, database=None, derandomize=True)
def test_51_word_overlap_yields_common_span_in_run_on_sentences(
    shared, prefix_a, suffix_a, prefix_b, suffix_b
):
    texts = " ".join(prefix_a + shared + suffix_a), " ".join(
        prefix_b + shared + suffix_b
    )
    digests_a, digests_b = (
        {digest for *_, digest in SpanRule().spans(text)} for text in texts
    )
    assert digests_a & digests_b


@pytest.mark.parametrize("sentence_words", [2, 8, 15, 30, 80])
def test_51_word_overlap_yields_common_span_regardless_of_sentence_boundaries(
    sentence_words,
):
    rng = Random(sentence_words)

    def generate_words(count: int) -> str:
        separators = rng.choices(
            [" ", ". ", "\n"], [2 * sentence_words - 2, 1, 1], k=count
        )
        return "".join(
            f"w{rng.randrange(10**6)}{separator}" for separator in separators
        )

    for _ in range(500):
        shared = generate_words(51).rstrip()
        texts = (
            f"{generate_words(rng.randrange(60))}{shared}{separator}{generate_words(rng.randrange(60))}"
            for separator in " \n"
        )
        digests_a, digests_b = (
            {digest for *_, digest in SpanRule().spans(text)} for text in texts
        )
        assert digests_a & digests_b


def test_removes_only_repeated_words_when_passage_starts_and_ends_mid_sentence(spark):
    ending = generate_unpunctuated_text("ending", 30).split()
    beginning = generate_unpunctuated_text("beginning", 25).split()
    passage = f"{' '.join(ending)}. {' '.join(beginning)}"
    unique_parts = [
        (generate_unpunctuated_text(n, 12), generate_unpunctuated_text(-n, 12))
        for n in (1, 2)
    ]
    texts = [f"{prefix} {passage} {suffix}." for prefix, suffix in unique_parts]
    prefix, suffix = unique_parts[1]
    assert run_span_dedup(spark, *texts) == [
        texts[0],
        f"{prefix} {' '.join(ending[:5])} {suffix}.",
    ]


def test_removes_passage_from_middle_of_unpunctuated_text(spark):
    passage = generate_unpunctuated_text("quoted", 200)
    unique_parts = [
        (generate_unpunctuated_text(n, 80), generate_unpunctuated_text(-n, 80))
        for n in range(1, 6)
    ]
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in unique_parts]
    first, *rest, unrelated = run_span_dedup(
        spark, *texts, generate_unpunctuated_text("unrelated", 500)
    )

    assert (first, unrelated) == (
        texts[0],
        generate_unpunctuated_text("unrelated", 500),
    )
    for (prefix, suffix), text in zip(unique_parts[1:], rest, strict=True):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) <= 160 + 30


def test_keeps_first_occurrence_of_repeats_within_a_document(spark):
    repeated_text = generate_text("verse", 40)
    tail = generate_text("tail", 30)
    texts = ["la " * 100_000, f"{f'{repeated_text} ' * 500}{tail} {repeated_text}"]
    assert run_span_dedup(spark, *texts) == ["la ", f"{repeated_text} {tail} "]


def test_run_on_sentence_is_not_a_duplicate_of_its_own_clauses(spark):
    text = generate_unpunctuated_text("once", 60)
    rule = SpanRule(least_words=60, ample_words=60)
    assert_rows_equal(
        remove_repeated_spans(make_documents_df(spark, [(1, text)]), rule),
        [(1, text, [], 0)],
    )


@pytest.mark.parametrize(
    "wrong", [{"sentences": 0}, {"clause_words": 0}, {"run_on_words": 3}]
)
def test_rejects_invalid_span_rules(wrong):
    with pytest.raises(ValueError):
        SpanRule(**wrong)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    repeated_text = generate_text("echo", 40)
    rows = [
        *[(n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        *[(10, PASSAGE, PASSAGE)] * 2,
        *[(11, f"🙂. {PASSAGE}", "🙂. ")] * 2,
        (11, "Same id, other text.", "Same id, other text."),
        (12, f"{long_text} {PASSAGE}", f"{long_text} "),
        (13, f"{repeated_text} {repeated_text}", f"{repeated_text} "),
        (None, PASSAGE, ""),
    ]
    docs_df = make_documents_df(
        spark, [row[:2] for row in rows], "found", "rank", "removed"
    )
    deduped_df = remove_repeated_spans(docs_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "found", "rank"),
        [(doc_id, text, "extra", "extra") for doc_id, _, text in rows],
    )
    removed_spans = collect_rows(deduped_df.filter("text = '🙂. '").select("removed"))
    assert removed_spans == [([{"start": 3, "end": 3 + len(PASSAGE)}],)] * 2


def test_empty_input_produces_no_rows(spark):
    assert run_span_dedup(spark) == []
