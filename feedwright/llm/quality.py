"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021). Labelled documents are split by hash. In the design split,
each stratum's good documents give every rule a mean and standard deviation. A document's severity is its maximum
z-score across the rules, and the candidate cutoffs are a fixed grid of severities.

On the holdout split, each candidate gets an exact binomial upper bound on its false rejection rate. The significance
level is divided among the strata (Bonferroni correction), and each stratum's candidates are tested from the loosest
cutoff down to the first failure (fixed-sequence testing). The guarantee therefore holds for all certified cutoffs
simultaneously, so the one with the fewest holdout errors can be selected without invalidating it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.frames import unique_column_name, with_lookup
from feedwright.operators.joins import stage_for_join
from feedwright.scratch import stage, stage_with_metrics


class Rule(NamedTuple):
    """A SQL ``measure`` over the text signals, where higher is worse. ``least_spread`` is a floor on its stddev."""

    name: str
    measure: str
    least_spread: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_words)", 0.01),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.05),
    Rule("long_words", "try_divide(word_chars, n_words)", 0.5),
    Rule("short_words", "-try_divide(word_chars, n_words)", 0.5),
    Rule("shouting", "try_divide(n_upper_words, n_words)", 0.03),
    Rule("few_letters", "1 - try_divide(n_letter_words, n_words)", 0.03),
)

# Geometric grid of z-scores from 64 down to 2, with four steps per halving.
CANDIDATE_CUTOFFS = tuple(2 ** (step / 4) for step in range(24, 3, -1))


@dataclass(frozen=True)
class QualityPolicy:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The guarantee covers texts that pass the base rules: at least ``min_words`` words, of which at most
    ``max_repeat_percent`` percent are repeats. One in ``design_every`` labelled documents goes to the design split.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeat_percent: int = 50
    design_every: int = 5
    rules: Sequence[Rule] = RULES
    stratum: str = "lang"

    def measures(self) -> Column:
        """Return an array column with each rule's measure."""
        return F.array(*(F.expr(rule.measure).cast("double") for rule in self.rules))

    def base_failed(self) -> Column:
        """Return whether a text fails the base rules, which apply regardless of the cutoffs."""
        word_count = F.col("n_words")
        return (word_count < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    key: str = "doc_id",
) -> DataFrame:
    """Calibrate on the output of ``with_text_signals``, returning one row per ``stratum`` with a certified ``cutoff``.

    ``labels`` has the join key and ``quality`` (1 for good, 0 for bad). Each output row also has the rules' ``scales``,
    the holdout's total and rejected counts of ``good`` and ``bad`` documents, and ``false_rejection_bound``.
    Null is its own stratum. Null keys and labels are ignored. Duplicate keys count once, as bad if any of their
    labels is bad. Among tied cutoffs the median is selected, which leaves a margin on both sides.
    """
    features = F.struct(
        F.col(policy.stratum).alias("stratum"), policy.measures().alias("measures")
    )
    eligible = signals.filter(~policy.base_failed()).select(
        F.col(key).alias("key"), features.alias("of")
    )
    deduped_labels = (
        labels.groupBy(F.col(key).alias("key"))
        .agg((F.min("quality") > 0).alias("good"))
        .dropna()
    )
    labelled = deduped_labels.join(
        eligible.groupBy("key").agg(F.min("of").alias("of")), "key"
    )
    in_design = F.pmod(F.xxhash64("key"), F.lit(policy.design_every)) == 0
    labelled = stage(
        labelled.select("of.*", "good", in_design.alias("in_design")), "quality-labels"
    )

    scales = stage(
        _fit_scales(labelled.filter(F.col("in_design") & F.col("good")), policy.rules),
        "quality-scales",
    )
    holdout = with_lookup(
        labelled.filter(~F.col("in_design")),
        scales,
        {"stratum": F.col("stratum")},
        ["scales"],
    )
    severity = F.array_max(_standardize_measures(F.col("measures"), F.col("scales")))
    certified = _certified_cutoffs(
        holdout.withColumn("severity", severity).dropna(subset="severity"), policy
    )
    cutoffs = with_lookup(
        _select_min_error_cutoffs(certified),
        scales,
        {"stratum": F.col("stratum")},
        ["scales"],
    )
    return stage_for_join(cutoffs, "quality-cutoffs")[0]


def apply_quality_rules(
    signals: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` (the worst violation) and ``kept`` to the output of ``with_text_signals``.

    Null and empty texts fail the base rules. Only the base rules apply to a stratum without a certified cutoff, and a
    severity equal to the cutoff passes. Duplicate rows are preserved, and existing columns with these three names
    are overwritten.
    """
    limits_col = unique_column_name(signals, "limits")
    limits = cutoffs.select("stratum", F.struct("scales", "cutoff").alias(limits_col))
    joined = with_lookup(
        signals, limits, {"stratum": F.col(policy.stratum)}, [limits_col]
    )
    z_scores = _standardize_measures(policy.measures(), F.col(limits_col)["scales"])
    worst_rule = F.get(
        F.lit([rule.name for rule in policy.rules]),
        F.array_position(z_scores, F.array_max(z_scores)) - 1,
    )
    failed_rule = F.when(
        F.array_max(z_scores) > F.col(limits_col)["cutoff"], worst_rule
    )
    flagged = joined.withColumns(
        {"base_failed": policy.base_failed(), "failed_rule": failed_rule}
    ).drop(limits_col)
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate at which P(X <= ``failures``) equals ``alpha``."""
    if failures >= trials:
        return 1.0
    # Terms below the observed count decay faster than a normal tail, so skip those negligible in double precision.
    counts = np.arange(failures, max(failures - 50 - 12 * math.isqrt(failures), 0), -1)
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    low, high = failures / trials, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        pmf = math.exp(
            log_binom_coeff
            + failures * math.log(rate)
            + (trials - failures) * math.log1p(-rate)
        )
        tail_ratio = np.cumprod(
            counts / (trials - counts + 1) * (1 - rate) / rate
        ).sum()
        low, high = (rate, high) if pmf * (1 + tail_ratio) > alpha else (low, rate)
    return high


def _fit_scales(good_docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def fit_scale(measure: Column, rule: Rule) -> Column:
        stddev = F.greatest(F.stddev(measure), F.lit(rule.least_spread))
        return F.struct(
            F.round(F.avg(measure), 9).alias("centre"),
            F.round(stddev, 9).alias("spread"),
        )

    scales = (fit_scale(F.col("measures")[i], rule) for i, rule in enumerate(rules))
    return good_docs.groupBy("stratum").agg(F.array(*scales).alias("scales"))


def _standardize_measures(measures: Column, scales: Column) -> Column:
    return F.zip_with(
        measures,
        scales,
        lambda measure, scale: (measure - scale["centre"]) / scale["spread"],
    )


def _certified_cutoffs(holdout: DataFrame, policy: QualityPolicy) -> DataFrame:
    is_good = F.col("good")
    is_rejected = F.col("severity") > F.col("cutoff")
    grouped = holdout.withColumn(
        "cutoff", F.explode(F.lit(list(CANDIDATE_CUTOFFS)))
    ).groupBy("stratum", "cutoff")
    counts = grouped.agg(
        F.count_if(is_good).alias("good"),
        F.count_if(~is_good).alias("bad"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )
    counts, metrics = stage_with_metrics(
        counts,
        "quality-trials",
        strata=F.count_if(F.col("cutoff") == CANDIDATE_CUTOFFS[0]),
    )
    alpha = (1 - policy.confidence) / max(metrics["strata"], 1)

    @F.arrow_udf("double")
    def compute_upper_bounds(failures: pa.Array, trials: pa.Array) -> pa.Array:
        outcomes = zip(failures.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(*outcome, alpha) for outcome in outcomes],
            pa.float64(),
        )

    bounds = counts.withColumn(
        "false_rejection_bound", compute_upper_bounds("good_rejected", "good")
    )
    running_max = F.max("false_rejection_bound").over(
        Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    )
    return (
        bounds.withColumn("so_far", running_max)
        .filter(F.col("so_far") <= policy.max_false_rejection)
        .drop("so_far")
    )


def _select_min_error_cutoffs(certified: DataFrame) -> DataFrame:
    error_count = F.col("good_rejected") + F.col("bad") - F.col("bad_rejected")
    ranked = certified.withColumn(
        "rank", F.rank().over(Window.partitionBy("stratum").orderBy(error_count))
    )
    tied_cutoffs = F.sort_array(
        F.collect_list(F.struct(*certified.drop("stratum").columns))
    )
    median = tied_cutoffs[F.floor(F.count("*") / 2)]
    return (
        ranked.filter(F.col("rank") == 1)
        .groupBy("stratum")
        .agg(median.alias("best"))
        .select("stratum", "best.*")
    )
