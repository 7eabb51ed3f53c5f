"""Passage-level toxicity scoring, so that a short toxic passage is not diluted by a long document.

Each word is scored by its log-odds of appearing in toxic versus clean text, smoothed with a Dirichlet prior. One linear
scan finds all maximal-scoring passages. In clean text of ``n`` words, the expected number of passages scoring above
``s`` is ``rate * n * exp(-decay * s)``, so the top score follows an extreme-value (Gumbel) distribution (Karlin and
Altschul, 1990). This gives each passage a p-value. A document's evidence is the sum of the negative log p-values, which
Platt scaling converts to the probability that the document is toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medlattice.functions.columns import prevent_filter_pushdown
from medlattice.llm.banding import LshBanding
from medlattice.llm.batches import slices
from medlattice.llm.documents import text_or_empty
from medlattice.llm.segments import (
    SCAN_TYPE,
    STEM_LENGTHS,
    STEM_MARKER,
    Lexicon,
    lower_case_words,
)
from medlattice.llm.shingles import band_hashes
from medlattice.operators.bounded import broadcast_if_small, collect_bounded
from medlattice.operators.sampling import stable_sample
from medlattice.sources.scratch import materialize, scratch_scope

CUTOFF = 0.3

_NUM_FOLDS = 5
_DEDUP_BANDING = LshBanding(bands=6, rows=2)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity model.

    - ``max_rows``: labelled ids are downsampled by hash to about this many, which bounds the broadcast size.
    - ``max_terms``: maximum lexicon size. All significant terms are sent to each task, so exceeding it is an error.
    - ``prior``: the Dirichlet pseudo-count per term, split between the classes in proportion to their size.
    - ``min_log_odds`` and ``min_significance`` (a G statistic): thresholds for including a term in the lexicon.
    - ``neutral``: the score of out-of-vocabulary words. Lower values give shorter passages.
    """

    max_rows: int = 200_000
    max_terms: int = 1_000_000
    prior: float = 0.25
    min_log_odds: float = 2.5
    min_significance: float = 15.0
    neutral: float = -0.03


@dataclass(frozen=True)
class NullDistribution:
    """The distribution of high passage scores in clean text."""

    rate: float
    decay: float

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return the negative log probability that clean text of this length has a passage scoring this high."""
        log_expected = F.log(self.rate * n_words) - self.decay * log_odds
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self, scan: Column) -> Column:
        surprisals = F.transform(
            scan["passages"],
            lambda passage: self.surprise(passage["log_odds"], scan["n_words"]),
        )
        return F.log1p(F.aggregate(surprisals, F.lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def probability(self, scan: Column) -> Column:
        return 1 / (
            1 + F.exp(-self.intercept - self.slope * self.chance.evidence(scan))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF, alpha: float = 0.05
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages``.

    The score depends only on the text, and ``predicted`` is 1 if it is at least ``cutoff``. ``passages`` lists those
    significant at level ``alpha``, with ``start`` and ``end`` (word offsets, end exclusive), ``log_odds`` and
    ``p_value``. Null and empty texts have no passages and get the model's minimum score.
    """
    scan = F.col("scan")

    def with_p_value(passage: Column) -> Column:
        return passage.withField(
            "p_value",
            F.exp(-model.chance.surprise(passage["log_odds"], scan["n_words"])),
        )

    passages = F.filter(
        F.transform(scan["passages"], with_p_value),
        lambda passage: passage["p_value"] <= alpha,
    )
    return (
        docs.select("doc_id", _scan_passages(model.lexicon))
        .select(
            "doc_id", model.probability(scan).alias("score"), passages.alias("passages")
        )
        .select(
            "doc_id",
            "score",
            (F.col("score") >= cutoff).cast("int").alias("predicted"),
            "passages",
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Return the rows that score below ``cutoff``, preserving all columns. Requires no shuffle."""
    scanned = docs.select(F.struct("*").alias("row"), _scan_passages(model.lexicon))
    return scanned.where(model.probability(F.col("scan")) < cutoff).select("row.*")


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and other label values are ignored, and an id with conflicting labels counts as toxic. Exact and near
    duplicates count once; otherwise every word of a heavily duplicated text would look toxic. The null distribution and
    Platt scaling are fitted on out-of-fold scores. If there are no toxic examples, every text scores near 0.
    """
    examples = _select_training_examples(docs, labels, training.max_rows)
    cv_lexicon = _fit_lexicon(examples, training)
    scans = materialize(
        examples.select("toxic", _scan_passages(cv_lexicon, F.col("fold"))),
        "toxicity-scans",
    )
    null_dist = _fit_null_distribution(scans.where("toxic = 0"), training.min_log_odds)
    evidence = F.round(null_dist.evidence(F.col("scan")), 2).alias("evidence")
    histogram = (
        scans.select(evidence, "toxic")
        .groupBy("evidence")
        .agg(F.count("*"), F.sum("toxic"))
        .collect()
    )
    lexicon = cv_lexicon._replace(log_odds=cv_lexicon.log_odds[:, [_NUM_FOLDS]])
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_platt_scaling(np.array(sorted(histogram)).reshape(-1, 3)),
    )


def _scan_passages(lexicon: Lexicon, fold: Column | None = None) -> Column:
    @F.arrow_udf(from_arrow_type(SCAN_TYPE))
    def find_passages(texts: pa.Array, folds: pa.Array) -> pa.Array:
        row_slices = slices(pc.binary_length(texts))
        return pa.concat_arrays(
            [lexicon.scan(texts[rows], folds[rows].to_numpy()) for rows in row_slices]
        )

    return prevent_filter_pushdown(
        find_passages(text_or_empty(), F.lit(0) if fold is None else fold)
    ).alias("scan")


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text``, ``toxic`` and ``fold`` for labelled documents that rank first in all their MinHash buckets."""
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    is_sampled = stable_sample("doc_id", min(1, max_rows / (doc_labels.count() or 1)))
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(doc_labels.where(is_sampled)), "doc_id"
    )
    sort_key = F.struct(
        F.xxhash64("doc_id", "text"), F.monotonically_increasing_id().alias("row_no")
    ).alias("lot")
    bands = band_hashes(F.col("text"), 5, _DEDUP_BANDING).alias("bands")
    labelled = materialize(
        labelled.select(sort_key, "text", "toxic", bands), "toxicity-examples"
    )
    min_keys = (
        labelled.select("lot", F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("lot").alias("lot"))
    )
    deduped_ids = (
        min_keys.groupBy("lot.row_no")
        .count()
        .where(F.col("count") == _DEDUP_BANDING.bands)
        .drop("count")
    )
    deduped_ids = broadcast_if_small(
        materialize(deduped_ids, "toxicity-originals"), max_rows
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    return labelled.select("lot.row_no", "text", "toxic", fold).join(
        deduped_ids, "row_no", "left_semi"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for examples in (
            batch[rows] for rows in slices(pc.binary_length(batch["text"]), 1 << 22)
        ):
            words = lower_case_words(examples["text"])
            encoded = words.values.dictionary_encode()
            doc_idx = np.repeat(np.arange(len(examples)), np.diff(words.offsets))
            doc_words = (
                pa.table({"owner": doc_idx, "word": encoded.indices})
                .group_by(["owner", "word"], False)
                .aggregate([])
            )
            doc_words = (
                pa.table(examples.drop_columns("text"))
                .take(doc_words["owner"])
                .append_column("word", doc_words["word"])
            )
            counts = doc_words.group_by(["word", "fold", "toxic"], False).aggregate(
                [([], "count_all")]
            )
            yield from counts.set_column(
                0, "word", encoded.dictionary.take(counts["word"])
            ).to_batches()


def _fit_lexicon(examples: DataFrame, training: TrainingConfig) -> Lexicon:
    """Fit a lexicon with one log-odds column per held-out fold, plus a final column fitted on all examples."""
    typed_examples = examples.select(
        "text", F.col("fold").cast("int"), F.col("toxic").cast("int")
    )
    doc_freqs = typed_examples.mapInArrow(
        _count_document_frequencies,
        "word string, fold int, toxic int, count_all bigint",
    )
    count_filters = {
        f"n_{fold}_{label}": (F.col("fold") != fold) & (F.col("toxic") == label)
        for fold in range(_NUM_FOLDS + 1)
        for label in (0, 1)
    }
    sums = [
        F.sum(F.when(condition, F.col("count_all")).otherwise(0)).alias(name)
        for name, condition in count_filters.items()
    ]
    words = materialize(doc_freqs.groupBy("word").agg(*sums), "toxicity-words")
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in count_filters]
    totals = words.agg(*sums).first()
    stems = [
        F.when(
            F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit(STEM_MARKER))
        )
        for n in STEM_LENGTHS
    ]
    terms = (
        words.select("*", F.explode(F.array("word", *stems)).alias("term"))
        .dropna()
        .groupBy("term")
        .agg(*sums)
    )

    def score_term(fold: int) -> Column:
        clean_col, toxic_col = (f"n_{fold}_{label}" for label in (0, 1))
        toxic_share = (totals[toxic_col] + 1) / (
            totals[clean_col] + totals[toxic_col] + 2
        )
        log_odds, significance = _log_odds(
            F.col(clean_col), F.col(toxic_col), toxic_share, training.prior
        )
        is_significant = (F.abs(log_odds) >= training.min_log_odds) & (
            significance >= training.min_significance
        )
        return F.when(is_significant, log_odds)

    term_scores = terms.select(
        "term",
        prevent_filter_pushdown(F.array(*map(score_term, range(_NUM_FOLDS + 1)))).alias(
            "log_odds"
        ),
    )
    significant_terms = term_scores.where(F.array_max("log_odds").isNotNull())
    rows = sorted(
        collect_bounded(significant_terms, training.max_terms, "significant terms")
    )
    log_odds = np.array([row.log_odds for row in rows], float).reshape(
        -1, _NUM_FOLDS + 1
    )
    return Lexicon([row.term for row in rows], log_odds, training.neutral)


def _log_odds(
    n_clean: Column, n_toxic: Column, toxic_share: float, prior: float
) -> tuple[Column, Column]:
    """Return a term's posterior log-odds under a class-neutral prior, and the G statistic of its counts."""
    scaled = [(n_clean, n_clean / (1 - toxic_share)), (n_toxic, n_toxic / toxic_share)]
    g_terms = [
        F.when(count > 0, count * F.log(rate / (n_clean + n_toxic))).otherwise(0)
        for count, rate in scaled
    ]
    return F.log((scaled[1][1] + prior) / (scaled[0][1] + prior)), 2 * (
        g_terms[0] + g_terms[1]
    )


def _fit_null_distribution(
    clean_scans: DataFrame, min_score: float
) -> NullDistribution:
    """Fit the exponential tail of passage scores. A pseudo-count of one keeps the fit defined on small samples."""
    total = F.aggregate("scan.passages.log_odds", F.lit(0.0), lambda acc, x: acc + x)
    metrics = (
        F.col("scan.n_words"),
        F.size("scan.passages"),
        total.cast("decimal(20,6)"),
    )
    n_words, n_passages, score_sum = clean_scans.agg(
        *[F.zeroifnull(F.sum(metric)) for metric in metrics]
    ).first()
    decay = (n_passages + 1) / (float(score_sum) - n_passages * min_score + 1)
    return NullDistribution(
        (n_passages + 1) / (n_words + 1) * math.exp(min(decay, 1) * min_score),
        min(decay, 1),
    )


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, from rows of (evidence, example count, toxic count).

    Platt's smoothed targets keep the coefficients finite when the evidence separates the classes perfectly.
    """
    evidence, counts, toxic_counts = histogram.T
    n_toxic = toxic_counts.sum()
    n_clean = (counts - toxic_counts).sum()
    if not n_toxic:
        return -math.log(n_clean + 100), 0.0
    targets = toxic_counts * (n_toxic + 1) / (n_toxic + 2) + (counts - toxic_counts) / (
        n_clean + 2
    )
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-3 * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (targets - counts * probs)
        ).clip(-2, 2)
    if weights[1] < 0:
        return math.log(targets.sum() / (counts - targets).sum()), 0.0
    return float(weights[0]), float(weights[1])
