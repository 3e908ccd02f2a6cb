"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon behind the features is learned from the labelled documents, so it works in any language
they cover. Training features are computed out of fold: each document uses a lexicon variant fitted
without its fold. Otherwise target leakage would make the trees rely on words that the lexicon has
merely memorised. One fold is also held out from tree training and used for calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.names import column
from tallyflow.llm.batches import (
    ColumnBatch,
    select_id_and_text,
    configure_worker_imports,
    list_array,
    map_text_chunks,
    iter_chunk_slices,
    sanitize_text,
)
from tallyflow.llm.toxicity_features import FEATURES, Lexicon, normalize_words
from tallyflow.llm.words import shingle_sets, split_words
from tallyflow.plans.staging import ScratchTables, cached

NUM_FOLDS = 5
CALIBRATION_FOLD = 0
FULL_LEXICON_VARIANT = NUM_FOLDS
# A term's toxic rate is taken at its lower confidence bound, this many standard errors down.
CONFIDENCE_Z_SCORE = 3.0
TRAINING_ROWS_PER_TASK = 25_000
# The calibration curve has flat segments. Blending in the raw score breaks ties within them.
RAW_SCORE_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Only ``prior`` is set if the training folds lacked either class."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's full text is toxic.

        The score depends only on the text, so identical texts get the same score; null is treated
        as empty text. There is no shuffle: duplicate rows are kept and empty input stays empty.
        Other columns are preserved, except that an existing ``score`` column is replaced.
        """
        passthrough_cols = [name for name in docs.columns if name.lower() != "score"]
        return self._scored(docs, passthrough_cols).select("row.*", "score")

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return (
            self._scored(docs, docs.columns)
            .filter(F.col("score") < threshold)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        df = docs.select(
            F.struct(*map(column, passthrough_cols)).alias("row"),
            sanitize_text().alias("text"),
        )
        if self.trees is None:
            return df.withColumn("score", F.lit(self.prior))
        features_df = _with_features(df, self.lexicon, F.lit(FULL_LEXICON_VARIANT))
        calibrated_df = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        return calibrated_df.withColumn(
            "score", F.expr(f"score + {RAW_SCORE_WEIGHT}D * (raw - score)")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    lexicon_size: int = 50_000,
    num_trees: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` documents are sampled by a hash of their id, and the lexicon keeps the
    top ``lexicon_size`` terms by weight; these limits bound all broadcast and collected data. Null
    ids and labels are ignored, an id with both labels is toxic, and texts are deduplicated.
    """
    sample_df = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )
    with ScratchTables(docs.sparkSession) as scratch:
        labelled_df = select_id_and_text(docs).join(F.broadcast(sample_df), "doc_id")
        examples_df = scratch.add(_assign_folds(labelled_df, seed))
        counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold, label, count in (
            examples_df.groupBy("fold", "label").count().collect()
        ):
            counts[fold, label] = count
        prior = float(counts[:, 1].sum() / max(counts.sum(), 1))
        if not np.delete(counts, CALIBRATION_FOLD, axis=0).sum(axis=0).all():
            return ToxicityModel(prior)

        lexicon = _fit_lexicon(examples_df, prior, lexicon_size)
        features_df = (
            _with_features(examples_df, lexicon, F.col("fold"))
            .select("doc_id", "fold", "label", "features")
            .repartition(int(counts.sum()) // TRAINING_ROWS_PER_TASK + 1, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        with cached(features_df):
            is_holdout = F.col("fold") == CALIBRATION_FOLD
            classifier = GBTClassifier(
                maxIter=num_trees,
                maxDepth=max_depth,
                stepSize=0.3,
                minInstancesPerNode=3,
                seed=seed,
            )
            gbt_model = classifier.setMaxBins(128).fit(features_df.filter(~is_holdout))
            calibration = _calibrate(
                _with_raw_score(features_df.filter(is_holdout), gbt_model)
            )
    return ToxicityModel(prior, lexicon, gbt_model, calibration)


def _assign_folds(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Keep one example per duplicate cluster and label, and assign each cluster a ``fold``.

    The cluster key (``family``) is the minimum shingle hash, which all exact duplicates and most
    near-duplicates share. Without deduplication, copies of one toxic text would make every rare
    word in it look toxic.
    """

    def add_cluster_key(docs: pa.RecordBatch) -> ColumnBatch:
        min_hashes = [
            shingles[:1].tobytes() for shingles in shingle_sets(docs["text"], width=5)
        ]
        return {**dict(zip(docs.column_names, docs.columns)), "family": min_hashes}

    keyed_df = map_text_chunks(
        labelled_df,
        add_cluster_key,
        "doc_id long, text string, label int, family binary",
    )
    fold = F.pmod(F.xxhash64("family", F.lit(seed)), F.lit(NUM_FOLDS)).cast("int")
    return (
        keyed_df.groupBy("family", "label")
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("first.*", "label", fold.alias("fold"))
    )


def _count_terms(docs: pa.RecordBatch) -> ColumnBatch:
    """Compute each term's document frequency per ``cell``, defined as ``2 * fold + label``."""
    vocabulary, codes, rows = split_words(docs["text"])
    normalized, stems, _ = normalize_words(vocabulary)
    terms = pa.concat_arrays([normalized, stems]).dictionary_encode()
    term_codes = terms.indices.to_numpy().astype(np.int64).reshape(2, -1)[:, codes]
    term_doc_keys, _ = np.unique(term_codes * len(docs) + rows, return_counts=True)
    cell_by_row = 2 * docs["fold"].to_numpy() + docs["label"].to_numpy()
    term, row = np.divmod(term_doc_keys, len(docs))
    term_cell_keys, counts = np.unique(
        term * 2 * NUM_FOLDS + cell_by_row[row], return_counts=True
    )
    term, cell = np.divmod(term_cell_keys, 2 * NUM_FOLDS)
    return {"term": terms.dictionary.take(term), "cell": cell, "uses": counts}


def _fit_lexicon(examples_df: DataFrame, prior: float, max_terms: int) -> Lexicon:
    """Weight each term by how far the lower confidence bound of its toxic rate exceeds the prior."""

    def compute_weight(variant: int) -> Column:
        doc_count = F.when(F.expr("cell div 2") != variant, F.col("uses")).otherwise(
            0.0
        )
        toxic = F.sum(doc_count * (F.col("cell") % 2))
        total = F.sum(doc_count)
        # Lower bound of the Wilson score interval.
        margin = CONFIDENCE_Z_SCORE * F.sqrt(
            F.try_divide(toxic * (total - toxic), total) + CONFIDENCE_Z_SCORE**2 / 4
        )
        lower_bound = (toxic + CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
            total + CONFIDENCE_Z_SCORE**2
        )
        return F.greatest((lower_bound - prior) / (1 - prior), F.lit(0.0))

    entries = (
        map_text_chunks(examples_df, _count_terms, "term string, cell int, uses long")
        .groupBy("term")
        .agg(
            F.array(*map(compute_weight, range(FULL_LEXICON_VARIANT + 1))).alias(
                "weights"
            )
        )
        .filter("array_max(weights) > 0")
        .orderBy(F.array_max("weights").desc(), "term")
        .take(max_terms)
    )
    weights = np.array([entry.weights for entry in entries]).reshape(
        -1, FULL_LEXICON_VARIANT + 1
    )
    return Lexicon(pa.array([entry.term for entry in entries], pa.string()), weights.T)


def _with_features(df: DataFrame, lexicon: Lexicon, variant: Column) -> DataFrame:
    configure_worker_imports(df.sparkSession)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, variants: pa.Array) -> pa.Array:
        matrices = [
            lexicon.features(texts[chunk], variants[chunk].to_numpy())
            for chunk in iter_chunk_slices(texts)
        ]
        values = np.concatenate([np.empty((0, len(FEATURES))), *matrices]).ravel()
        return list_array(values, np.arange(len(texts) + 1) * len(FEATURES))

    # Stop the optimizer from duplicating this expensive UDF call into a filter on the score.
    features_udf = extract_features.asNondeterministic()
    return df.withColumn("features", array_to_vector(features_udf("text", variant)))


def _with_raw_score(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _calibrate(scored_df: DataFrame) -> IsotonicRegressionModel:
    # Anchor points at (0, 0) and (1, 1) keep the curve defined and increasing with few examples.
    anchors_df = scored_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS raw", "int(id) AS label"
    )
    # Most examples share the same raw score, so pre-aggregate them to reduce the shuffle.
    by_raw_score = scored_df.select("raw", "label").union(anchors_df).groupBy("raw")
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="examples", predictionCol="score"
    )
    return isotonic.fit(
        by_raw_score.agg(F.avg("label").alias("label"), F.count("*").alias("examples"))
    )
