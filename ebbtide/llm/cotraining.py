"""Document quality classification with co-training (Blum and Mitchell 1998).

One classifier uses only a document's text, and the other only its page metadata. Both are first fit
on the labelled documents. In each round they score unlabelled documents, and each adds a sample of
high-confidence pseudo-labels to the other's training set. Confidence is calibrated on ground-truth
labels, so an uninformative view produces no pseudo-labels. The final score treats the calibrated
views as independent evidence: their log-odds are summed, and the prior is counted once.

Hashed word features capture writing style but dilute the few highly predictive words, such as
insults. The text view therefore also counts *keywords* (``cues``): terms that co-occur with a label
far more often than expected by chance. Every keyword contributes to pooled log-odds features, and
the strongest also get a dedicated feature.

Spark reads each text once to materialize a compact table of views, then scores and samples from it.
Only the keywords and training examples are collected to the driver: up to ``max_labelled`` examples,
plus ``pseudo_labels`` per view and round.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from ebbtide.llm import arrays, logistic
from ebbtide.llm.arrays import ArrowColumn
from ebbtide.llm.logistic import LinearModel
from ebbtide.llm.quality_rules import compute_measures
from ebbtide.llm.words import WordIndex
from ebbtide.sources.scratch import stored

VIEWS = ("text", "metadata")
WORD_BUCKETS = 128
METADATA_BUCKETS = 128
# Number of keywords that get a dedicated feature in addition to the pooled keyword features.
KEYWORD_SLOTS = 96
# Minimum G-test statistic for a keyword. About one unrelated term in 100,000 reaches it by chance.
MIN_KEYWORD_EVIDENCE = 20
# SQL expressions for categorical features. If a URL is available, add its host and path depth.
METADATA_EXPRS = ("source", "lang", "floor(log2(n_chars))")
# (numerator, denominator) pairs of text metrics.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_RIDGE_PENALTIES = {"text": 0.02, "metadata": 1.0}
_NUM_TEXT_FEATURES = len(_RATIO_FEATURES) + WORD_BUCKETS + KEYWORD_SLOTS + 4
# Lowercase ASCII letters and replace punctuation with spaces before splitting a text into terms.
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


@dataclass(frozen=True)
class CoTrainingSettings:
    """Training set size limits, and the confidence threshold and sample weight for pseudo-labels."""

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.97
    pseudo_weight: float = 0.25
    seed: int = 0


DEFAULT_SETTINGS = CoTrainingSettings()


class Keyword(NamedTuple):
    """A term's hash and the log odds ratio of the label with versus without the term."""

    term: int
    log_odds: float


@dataclass(frozen=True)
class QualityModel:
    """Each view's calibrated classifier, the prior log-odds, and each view's pseudo-label count."""

    classifiers: Mapping[str, LinearModel]
    prior: float
    taught_by: Mapping[str, int]

    def score(self) -> Column:
        """Return the probability of label 1, combining both view columns of a views table."""
        text_log_odds, metadata_log_odds = (
            _log_odds(view, self.classifiers[view]) for view in VIEWS
        )
        return _sigmoid(text_log_odds + metadata_log_odds - self.prior)


def select_keywords(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str,
    settings: CoTrainingSettings = DEFAULT_SETTINGS,
) -> list[Keyword]:
    """Return terms whose G statistic for ``label`` reaches ``MIN_KEYWORD_EVIDENCE``, strongest first.

    Keywords are learned from the full texts of the labelled examples that seed :func:`co_train`.
    Examples are deduplicated by text and label, and rows that share an id count as one document.
    Returns no keywords if there are fewer than two classes.
    """
    distinct_texts_df = (
        docs_df.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(stored(_known(docs_df, labels, label, settings))), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    texts_df = stored(distinct_texts_df)
    count_exprs = F.count_if(F.col("label") == 1).alias("ones"), F.count("*").alias(
        "documents"
    )
    totals = texts_df.select("doc_id", "label").distinct().agg(*count_exprs).first()
    num_positive = F.col("ones")
    num_docs = F.col("documents")
    g_statistic = 2 * (
        _log_likelihood(num_positive, num_docs)
        + _log_likelihood(totals.ones - num_positive, totals.documents - num_docs)
        - _log_likelihood(F.lit(totals.ones), F.lit(totals.documents))
    )
    log_odds_present = _smoothed_log_odds(num_positive, num_docs)
    log_odds_absent = _smoothed_log_odds(
        totals.ones - num_positive, totals.documents - num_docs
    )
    keywords_df = (
        texts_df.select(
            "doc_id", "label", F.explode(_extract_distinct_terms("text")).alias("term")
        )
        .distinct()
        .groupBy("term")
        .agg(*count_exprs)
        .filter(g_statistic >= MIN_KEYWORD_EVIDENCE)
        .select(-g_statistic, "term", log_odds_present - log_odds_absent)
    )
    return [
        Keyword(term, log_odds) for _, term, log_odds in sorted(keywords_df.collect())
    ]


def extract_views(
    docs_df: DataFrame,
    metadata_exprs: Sequence[str] = METADATA_EXPRS,
    cues: Sequence[Keyword] = (),
) -> DataFrame:
    """Materialize ``doc_id`` and both feature views for each row; other columns are ignored.

    The text view holds hashed word frequencies, quality metric ratios and counts of the keywords in
    ``cues``, computed over the full text. All are 0 for a null or empty text. The metadata view holds
    hashed categories, with null as its own category. A model must be scored on views built with the
    same ``metadata_exprs`` and ``cues`` it was trained on.
    """
    hashes = (F.xxhash64(F.lit(expr), F.expr(expr)) for expr in metadata_exprs)
    categories = F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes))
    views = docs_df.select(
        F.col("doc_id").cast("long"),
        _build_text_view("text", cues).alias("text"),
        categories.cast("array<int>").alias("metadata"),
    )
    return stored(views)


def co_train(
    views: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: CoTrainingSettings = DEFAULT_SETTINGS,
) -> QualityModel:
    """Co-train a model on ``labels``, a DataFrame with ``doc_id`` and a 0/1 ``label`` column.

    Null, non-binary and conflicting labels are treated as missing. Examples are deduplicated by id,
    and by text view and label. Each unlabelled document is a pseudo-label candidate in exactly one
    round. Without labels, all scores are 0.5.
    """
    sample_key = _draw(settings)
    labelled_df = stored(_known(views, labels, label, settings))
    unlabelled_df = views.join(F.broadcast(labelled_df), "doc_id", "left_anti").dropna(
        subset="doc_id"
    )
    examples = _deduplicate_examples(
        _collect_examples(views, labelled_df.withColumn("teacher", F.lit("labels")))
    )
    num_labelled = examples.num_rows
    num_positive = int(examples["label"].to_numpy().sum())

    classifiers = _fit_views(examples, num_labelled, settings)
    for round_index in range(settings.exchanges):
        pool_df = unlabelled_df.filter(
            F.pmod(sample_key, F.lit(settings.exchanges)) == round_index
        )
        pseudo_labelled = _collect_examples(
            views, _sample_pseudo_labels(pool_df, classifiers, sample_key, settings)
        )
        examples = pa.concat_tables(
            [examples, pseudo_labelled], promote_options="default"
        )
        classifiers = _fit_views(examples, num_labelled, settings)
    label_sources = examples["teacher"].to_pylist()
    prior = math.log((num_positive + 1) / (num_labelled - num_positive + 1))
    return QualityModel(
        classifiers, prior, {view: label_sources.count(view) for view in VIEWS}
    )


def score_views(
    views: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    **flag_models: QualityModel,
) -> DataFrame:
    """Return ``doc_id``, the combined ``score``, ``kept`` and each view's probability of label 1.

    Each additional model, passed as ``NAME=model``, adds ``NAME_score`` and ``is_NAME`` columns.
    """
    score = model.score()
    columns = {"score": score, "kept": score >= threshold}
    for view, classifier in model.classifiers.items():
        columns[f"{view}_score"] = _sigmoid(_log_odds(view, classifier))
    for name, flag_model in flag_models.items():
        probability = flag_model.score()
        columns |= {
            f"{name}_score": probability,
            f"is_{name}": probability >= threshold,
        }
    return views.withColumns(columns).drop(*VIEWS)


def _draw(settings: CoTrainingSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), "doc_id")


def _known(
    docs_df: DataFrame, labels: DataFrame, label: str, settings: CoTrainingSettings
) -> DataFrame:
    """Sample up to ``max_labelled`` labelled documents, excluding those with conflicting labels."""
    return (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("int").alias("given")
        )
        .filter(F.col("given").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min("given") == F.max("given"), F.min("given")).alias("label"))
        .dropna()
        .join(docs_df.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
        .orderBy(_draw(settings), "doc_id")
        .limit(settings.max_labelled)
    )


def _log_likelihood(num_positive: Column, num_docs: Column) -> Column:
    """Compute the Bernoulli log-likelihood of the labels at their observed positive rate."""
    positive_term, negative_term = (
        F.when(count > 0, count * F.log(count / num_docs)).otherwise(0.0)
        for count in (num_positive, num_docs - num_positive)
    )
    return positive_term + negative_term


def _smoothed_log_odds(num_positive: Column, num_docs: Column) -> Column:
    """Compute log-odds with a pseudocount of 0.5 per class to keep the result finite."""
    return F.log((num_positive + 0.5) / (num_docs - num_positive + 0.5))


def _tokenize_terms(texts: ArrowColumn) -> WordIndex:
    data, bounds = arrays.to_byte_buffer(texts)
    return WordIndex(
        arrays.to_binary_array(
            np.frombuffer(_TERM_TRANSLATION_TABLE, np.uint8).take(data), bounds
        )
    )


@F.arrow_udf(ArrayType(LongType()))
def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    def deduplicate_terms(terms: WordIndex) -> pa.Array:
        indices = np.sort(
            arrays.group(arrays.salt_hashes(terms.hashes, terms.owners))[1]
        )
        hashes = terms.hashes[indices].view(np.int64)
        return arrays.to_list_array(hashes, np.searchsorted(indices, terms.bounds))

    return pa.concat_arrays(
        [
            deduplicate_terms(_tokenize_terms(texts[chunk]))
            for chunk in arrays.iter_chunk_slices(texts)
        ]
    )


def _build_text_view(text: Column | str, cues: Sequence[Keyword]) -> Column:
    @F.arrow_udf(BinaryType())
    def featurize(texts: pa.Array) -> pa.Array:
        feature_chunks = [
            _extract_text_features(texts[chunk], cues)
            for chunk in arrays.iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(feature_chunks)

    return featurize(text)


def _extract_text_features(texts: ArrowColumn, cues: Sequence[Keyword]) -> pa.Array:
    words = WordIndex(texts)
    metrics = compute_measures(words)
    buckets = (words.hashes % WORD_BUCKETS).view(np.int64)
    ratios = np.column_stack(
        [
            *(
                metrics[numerator] / np.maximum(metrics[denominator], 1)
                for numerator, denominator in _RATIO_FEATURES
            ),
            _bucket_counts(words, buckets, WORD_BUCKETS)
            / np.maximum(words.counts, 1)[:, None],
        ]
    )
    features = np.hstack(
        [
            np.sqrt(ratios),
            np.log1p(_extract_keyword_features(_tokenize_terms(texts), cues)),
        ]
    )
    bounds = np.arange(len(texts) + 1) * _NUM_TEXT_FEATURES
    return arrays.to_binary_array(features.astype(np.float16).ravel(), bounds)


def _extract_keyword_features(terms: WordIndex, cues: Sequence[Keyword]) -> np.ndarray:
    """Return each text's counts of the top ``KEYWORD_SLOTS`` keywords, plus four pooled features.

    The first pooled feature sums those counts, so rare keywords share statistical strength. The rest
    cover all keywords: the summed log-odds for the label, the summed log-odds against it, and the
    maximum log-odds, which cannot be diluted by many weak keywords.
    """
    hashes = pa.array([keyword.term for keyword in cues], pa.int64())
    matches = pc.index_in(terms.hashes.view(np.int64), hashes)
    slots = np.minimum(matches.fill_null(KEYWORD_SLOTS).to_numpy(), KEYWORD_SLOTS)
    counts = _bucket_counts(terms, slots, KEYWORD_SLOTS + 1)[:, :KEYWORD_SLOTS]
    text_indices = terms.owners[np.asarray(matches.is_valid())]
    log_odds = np.array([keyword.log_odds for keyword in cues])[
        matches.drop_null().to_numpy()
    ]
    sums = (
        np.bincount(text_indices, np.maximum(weights, 0), len(counts))
        for weights in (log_odds, -log_odds)
    )
    max_log_odds = np.zeros(len(counts))
    np.maximum.at(max_log_odds, text_indices, log_odds)
    return np.column_stack([counts, counts.sum(axis=1), *sums, max_log_odds])


def _bucket_counts(
    words: WordIndex, buckets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Count each text's words per bucket, returning a matrix with ``num_buckets`` columns."""
    num_texts = len(words.counts)
    counts = np.bincount(
        words.owners * np.int64(num_buckets) + buckets,
        minlength=num_texts * num_buckets,
    )
    return counts.reshape(num_texts, num_buckets)


def _features(view: str, column: ArrowColumn) -> np.ndarray:
    """Decode a stored view column into a feature matrix."""
    if view == "text":
        return (
            arrays.to_byte_buffer(column)[0]
            .view(np.float16)
            .reshape(-1, _NUM_TEXT_FEATURES)
        )
    features = np.zeros((len(column), METADATA_BUCKETS), np.float32)
    row_indices = np.repeat(
        np.arange(len(column)), np.asarray(pc.list_value_length(column))
    )
    features[row_indices, np.asarray(pc.list_flatten(column))] = 1
    return features


def _log_odds(view: str, classifier: LinearModel) -> Column:
    @F.arrow_udf(DoubleType())
    def predict_log_odds(column: pa.Array) -> pa.Array:
        return pa.array(classifier.log_odds(_features(view, column)))

    return predict_log_odds(view)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _sample_pseudo_labels(
    pool_df: DataFrame,
    classifiers: Mapping[str, LinearModel],
    sample_key: Column,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Sample up to ``pseudo_labels`` high-confidence predictions from each view."""
    scored_df = stored(
        pool_df.withColumns(
            {view: _log_odds(view, classifiers[view]) for view in VIEWS}
        )
    )
    log_odds_threshold = math.log(settings.confidence / (1 - settings.confidence))
    sample_dfs = (
        scored_df.filter(F.abs(view) >= log_odds_threshold)
        .select("doc_id", (F.col(view) > 0).cast("int").alias("label"))
        .withColumn("teacher", F.lit(view))
        .orderBy(sample_key, "doc_id", "label")
        .limit(settings.pseudo_labels)
        for view in VIEWS
    )
    return reduce(DataFrame.union, sample_dfs)


def _collect_examples(views: DataFrame, sample_df: DataFrame) -> pa.Table:
    """Collect the views for a bounded sample of ``doc_id``, ``label`` and ``teacher`` rows.

    The result is sorted so that its order is deterministic.
    """
    keys = ["teacher", "doc_id", "label"]
    joined_df = views.join(F.broadcast(sample_df), "doc_id")
    deduplicated_df = joined_df.groupBy(*keys).agg(
        F.min(F.struct(*VIEWS)).alias("views")
    )
    return (
        deduplicated_df.select(*keys, "views.*")
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )


def _deduplicate_examples(examples: pa.Table) -> pa.Table:
    """Keep the first example per text and label, since duplicates cause leakage in calibration."""
    indexed = examples.append_column("row", pa.array(np.arange(examples.num_rows)))
    first_rows = indexed.group_by(["text", "label"], use_threads=False).aggregate(
        [("row", "min")]
    )
    return examples.take(np.sort(first_rows["row_min"].to_numpy()))


def _fit_views(
    examples: pa.Table, num_labelled: int, settings: CoTrainingSettings
) -> dict[str, LinearModel]:
    """Fit each view's classifier on the ground-truth labels and the other view's pseudo-labels.

    The first ``num_labelled`` examples must be the ground-truth ones.
    """
    classifiers = {}
    for view in VIEWS:
        train_set = examples.filter(pc.not_equal(examples["teacher"], view))
        weights = np.where(
            np.arange(train_set.num_rows) < num_labelled, 1.0, settings.pseudo_weight
        )
        features = _features(view, train_set[view])
        labels = train_set["label"].to_numpy()
        classifiers[view] = logistic.fit_calibrated(
            features, labels, weights, num_labelled, _RIDGE_PENALTIES[view]
        )
    return classifiers
