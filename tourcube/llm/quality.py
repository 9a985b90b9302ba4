"""Document quality filtering using robust outlier detection per language and source."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.batches import slice_text_batches
from tourcube.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tourcube.llm.text_statistics import COUNT_COLUMNS, compute_text_counts

# Maps each feature expression to its standard deviation floor. Log and square root transforms
# stabilise the variance of the ratios. The floor prevents a small value from being flagged as an
# outlier when the feature is zero for most documents.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_marks / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_echo_words / n_words)": 0.05,
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, and outlier detection settings for the documents that pass them.

    Each model is fitted to the most concentrated `support` fraction of its group. A (language,
    source) group with fewer than `min_group` documents falls back to the language model, then to
    the corpus-wide model. The distance threshold gives a false positive rate of `false_alarms` on
    normally distributed vectors. Ratios are noisy for short texts, so the squared distance is
    weighted by `n_words / (n_words + steady_words)`.
    """

    min_words: int = 10
    max_repeat_pct: int = 20
    support: float = 0.6
    min_group: int = 50
    false_alarms: float = 1e-5
    steady_words: int = 20


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Score each row and return its `doc_id`, counts, `base_failed`, `distance` and `kept`.

    Counts come from `compute_text_counts`. A row with too few words or too many words in repeated
    n-grams fails the base rules and has a null Mahalanobis `distance`. Models are fitted to all
    remaining rows.

    Null and empty texts fail the base rules, and long texts are not truncated. A null `lang` or
    `source` is treated as a regular value. Every input row is counted once and produces one output
    row, including duplicates and rows with a null id. Rows exactly at the distance threshold are
    kept. Empty input produces no rows, and other columns are ignored.
    """
    with frames.working_tables(docs.sparkSession) as materialise:
        metrics = materialise(_with_quality_metrics(docs, frames.doc_id(), rules))
        scored = _score_rows(
            metrics, materialise(_fit_group_models(metrics, rules, materialise)), rules
        )
        return frames.materialise(
            scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept")
        )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` keeps, preserving all columns.

    Metrics are computed twice, which is cheaper than shuffling the texts to join them to scores.
    """
    with frames.working_tables(docs.sparkSession) as materialise:
        metrics = materialise(_with_quality_metrics(docs, frames.doc_id(), rules))
        models = frames.materialise(_fit_group_models(metrics, rules, materialise))
    metrics = _with_quality_metrics(docs, F.struct("*").alias("doc"), rules)
    return _score_rows(metrics, models, rules).filter("kept").select("doc.*")


def _with_quality_metrics(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    """Return `passthrough` with each row's `groups`, counts, `base_failed` and feature `vector`."""

    def compute_counts(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        counts = [
            pa.record_batch(compute_text_counts(batch["text"])) for batch in slices
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in counts])

    counts_udf = frames.nondeterministic_udf(
        compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    metrics = docs.select(
        passthrough,
        _group_keys().alias("groups"),
        counts_udf(frames.sanitise_text()).alias("n"),
    )
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_pct * n_words
    )
    vector = F.when(~base_failed, F.array(*map(F.expr, STATISTICS)))
    metrics = metrics.select("*", "n.*").drop("n")
    return metrics.withColumns({"base_failed": base_failed, "vector": vector})


def _fit_group_models(
    metrics: DataFrame, rules: QualityRules, materialise: frames.Materialiser
) -> DataFrame:
    """Fit the reference group's outlier model for each distinct `groups` hierarchy."""
    vectors = metrics.filter("NOT base_failed").select(
        F.explode("groups").alias("group"), "vector"
    )
    reference_groups = materialise(
        _select_reference_groups(metrics, vectors, rules.min_group)
    )
    vectors = materialise(vectors.join(reference_groups, "group", "left_semi"))
    return reference_groups.join(
        fit_mcd(vectors, list(STATISTICS.values()), rules.support, materialise), "group"
    )


def _score_rows(
    metrics: DataFrame, models: DataFrame, rules: QualityRules
) -> DataFrame:
    weight = F.try_divide("n_words", F.col("n_words") + rules.steady_words)
    threshold = chi_square_quantile(1 - rules.false_alarms, len(STATISTICS)) ** 0.5
    return (
        metrics.join(models, "groups", "left")
        .withColumn("distance", F.sqrt(squared_distance(len(STATISTICS)) * weight))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= threshold))
    )


def _group_keys() -> Column:
    """Build hashed group keys at the (language, source), language and corpus levels."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    levels = F.array(lang, source), F.array(lang), F.array().cast("array<string>")
    return F.array(*(F.xxhash64(F.to_json(level)) for level in levels))


def _select_reference_groups(
    metrics: DataFrame, vectors: DataFrame, min_group_size: int
) -> DataFrame:
    """Select the first large enough `group` in each `groups` array, falling back to the last."""
    hierarchies = metrics.select("groups").distinct()
    levels = hierarchies.select(
        "groups", F.posexplode("groups").alias("level", "group")
    )
    eligible = levels.join(vectors.groupBy("group").count(), "group").filter(
        (F.col("count") >= min_group_size) | (F.col("level") == F.size("groups") - 1)
    )
    return eligible.groupBy("groups").agg(F.min_by("group", "level").alias("group"))
