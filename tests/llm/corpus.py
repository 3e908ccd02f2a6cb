"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.compare import collect_rows

SYLLABLES = "ba de ki lo mu na pe ri so tu vé wö".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Ünï çödé 漢字 🙂 x", "a\0b"]
# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ("grolch", "fnazzle", "zorkhead", "quibnit")
LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def random_word(rng: Random) -> str:
    """Generate a word from random syllables."""
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text with ten words per sentence and five sentences per line."""
    rng = Random(str(seed))
    separators = {0: ".\n", 10: ". ", 20: ". ", 30: ". ", 40: ". "}
    return "".join(
        random_word(rng) + separators.get(n % 50, " ") for n in range(1, num_words + 1)
    ).rstrip()


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"{random_word(rng)}x"
    return " ".join(words)


def is_toxic(example_id: int) -> bool:
    """Return whether the example with this ID contains toxic words."""
    return example_id % 6 == 0


def make_toxicity_example(example_id: int) -> str:
    """Generate a text for training or evaluating the toxicity classifier."""
    rng = Random(example_id)
    words = generate_text(example_id, rng.randint(5, 300)).split(" ")
    for _ in range(rng.randint(1, 4) * is_toxic(example_id)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with ``extra_columns`` set to "extra" to test name collisions."""
    docs_df = make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    return docs_df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Tokenize each text without chunking and append ``end_id``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def validate_and_count_sequences(packed_df: DataFrame, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, *span in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
