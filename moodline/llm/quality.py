"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). Each rule has a grid of cutoffs from lenient
to strict. A training split of the labelled documents selects each rule's maximum useful step on
that grid. The holdout split tests, per stratum, how many steps all rules together may take: a step
is allowed if the exact binomial upper bound on its false rejection rate is within the limit. Steps
use fixed-sequence testing, which needs no multiple-testing correction, and a Bonferroni correction
is applied across strata.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.frames import (
    ScratchTable,
    prepare_python_tasks,
    store,
    uniform_hash,
    temp_column_name,
)
from moodline.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
N_STEPS = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a text if the ratio of its `part` metric to its `whole` metric is too high."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoff(self, n_steps: Column) -> Column:
        """Return the maximum allowed ratio after `n_steps` steps, or null (no limit) at step 0."""
        return F.when(n_steps > 0, self.lenient - (n_steps - 1) * self._step)

    def steps_passed(self) -> Column:
        """Return the number of cutoffs in the grid that a row passes."""
        ratio = F.coalesce(F.try_divide(self.part, self.whole), F.lit(0.0))
        n_passed = F.floor((self.lenient - ratio) / self._step) + 1
        return F.least(F.greatest(n_passed, F.lit(0)), F.lit(N_STEPS))

    @property
    def _step(self) -> float:
        return (self.lenient - self.strict) / (N_STEPS - 1)


RULES = (
    Rule("symbols", "n_symbols", "word_chars", lenient=0.5, strict=0.01),
    Rule("capitals", "n_upper_words", "n_words", lenient=0.95, strict=0.15),
    Rule("letterless", "n_letterless_words", "n_words", lenient=0.95, strict=0.15),
    Rule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.95, strict=0.25),
    Rule("repeated_runs", "n_repeat_words", "n_words", lenient=0.3, strict=0.1),
)


@dataclass(frozen=True)
class Policy:
    """Calibration settings: the false rejection guarantee and the strata it applies to.

    With probability `confidence`, the rules reject at most `max_false_rejection` of the good
    documents that pass the base checks, for all values of the `stratum` column simultaneously. This
    assumes that each stratum's labelled documents are an independent sample of it.
    """

    rules: tuple[Rule, ...] = RULES
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_share: float = 0.75


def fails_base_checks() -> Column:
    """Return whether a text's metrics show it is too short or repetitive to evaluate further."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


@dataclass(frozen=True)
class Thresholds:
    """Calibrated cutoffs that satisfy a policy.

    Attributes:
        useful_steps: The maximum step on the cutoff grid, by rule name.
        strata: For each `stratum`, the `n_steps` allowed, the number of good holdout documents
            (`n_good`), how many of those are rejected (`n_rejected`), and the resulting
            `risk_bound`.
    """

    policy: Policy
    useful_steps: dict[str, int]
    strata: ScratchTable

    def table(self) -> DataFrame:
        """Return the strata with a cutoff column for each rule, null where the rule is unused."""
        cutoffs = {
            rule.name: rule.cutoff(
                F.least("n_steps", F.lit(self.useful_steps[rule.name]))
            )
            for rule in self.policy.rules
        }
        return self.strata.rows.withColumns(cutoffs)

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add `base_failed`, the `broken_rules` array and `kept` to the output of `measure_texts`.

        A ratio equal to its cutoff passes. A stratum with too few labels for any guarantee gets
        only the base checks. Duplicate rows are kept, and existing columns with these three names
        are overwritten.
        """
        join_key = temp_column_name()
        steps_col = temp_column_name()
        steps = self.strata.rows.select(F.xxhash64("stratum"), "n_steps").toDF(
            join_key, steps_col
        )
        lookup = ScratchTable(steps, self.strata.n_rows).for_join()

        def flag_violation(rule: Rule) -> Column:
            n_steps = F.least(
                F.coalesce(steps_col, F.lit(0)), F.lit(self.useful_steps[rule.name])
            )
            return F.when(rule.steps_passed() < n_steps, rule.name)

        violations = F.array_compact(F.array(*map(flag_violation, self.policy.rules)))
        return (
            metrics.join(
                lookup, F.xxhash64(self.policy.stratum) == F.col(join_key), "left"
            )
            .withColumns(
                {"base_failed": fails_base_checks(), "broken_rules": violations}
            )
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .drop(join_key, steps_col)
        )


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: Policy = Policy()
) -> Thresholds:
    """Calibrate cutoffs from text `metrics` and `labels`, where a `quality` above 0 means good.

    The inputs are joined on `doc_id`. Null ids and null labels are ignored. A document with several
    labels is good if any of them is. Duplicate rows count once, and null is its own stratum.
    Without labels, no rule is used.
    """
    is_good = (F.max("quality") > 0).alias("is_good")
    doc_labels = (
        labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(is_good)
    )
    passed = F.array(*(F.min(rule.steps_passed()) for rule in policy.rules)).alias(
        "passed"
    )
    eligible = metrics.where(~fails_base_checks())
    documents = eligible.groupBy("doc_id", F.col(policy.stratum).alias("stratum")).agg(
        passed
    )
    labelled = materialize(documents.join(doc_labels, "doc_id"))
    is_held_out = uniform_hash("doc_id") < policy.holdout_share
    useful_steps = _select_useful_steps(labelled.where(~is_held_out), len(policy.rules))
    strata = _certify_strata(
        labelled.where(is_held_out & F.col("is_good")), useful_steps, policy
    )
    rule_names = (rule.name for rule in policy.rules)
    return Thresholds(policy, dict(zip(rule_names, useful_steps)), store(strata))


def _select_useful_steps(train_docs: DataFrame, n_rules: int) -> list[int]:
    """Return each rule's median step among those with the fewest errors, or 0 if no step helps."""
    gains = (
        train_docs.select(
            F.posexplode("passed"), F.when(F.col("is_good"), -1).otherwise(1)
        )
        .toDF("rule_no", "n_passed", "gain")
        .groupBy("rule_no", "n_passed")
        .sum("gain")
    )
    gain_by_step = np.zeros((n_rules, N_STEPS + 1))
    for rule_idx, n_passed, gain in gains.where(F.col("n_passed") < N_STEPS).collect():
        gain_by_step[rule_idx, n_passed + 1 :] += gain
    best_steps = (np.flatnonzero(row == row.max()) for row in gain_by_step)
    return [int(steps[len(steps) // 2]) if steps[0] else 0 for steps in best_steps]


def _certify_strata(
    good_docs: DataFrame, useful_steps: list[int], policy: Policy
) -> DataFrame:
    """Run the fixed-sequence test on each stratum's histogram of steps passed by good documents."""
    passed = F.col("passed")
    by_rule = (
        F.when(passed[i] < max_steps, passed[i])
        for i, max_steps in enumerate(useful_steps)
    )
    n_passed = F.least(F.lit(N_STEPS), *by_rule).alias("n_passed")
    histograms = materialize(good_docs.groupBy("stratum", n_passed).count())
    alpha = (1 - policy.confidence) / max(
        histograms.select("stratum").distinct().count(), 1
    )

    def certify_stratum(histogram: pd.DataFrame) -> pd.DataFrame:
        n_good = histogram["count"].sum()
        certified = {"n_steps": 0, "n_rejected": 0, "risk_bound": 0.0}
        for n_steps in range(1, max(useful_steps) + 1):
            n_rejected = histogram["count"][histogram["n_passed"] < n_steps].sum()
            bound = clopper_pearson_upper_bound(n_rejected, n_good, alpha)
            if bound > policy.max_false_rejection:
                break
            certified = {
                "n_steps": n_steps,
                "n_rejected": n_rejected,
                "risk_bound": bound,
            }
        return histogram[["stratum"]].head(1).assign(n_good=n_good, **certified)

    prepare_python_tasks(good_docs.sparkSession)
    stratum_ddl = f"stratum {good_docs.schema['stratum'].dataType.simpleString()}"
    schema = f"{stratum_ddl}, n_steps int, n_good bigint, n_rejected bigint, risk_bound double"
    return histograms.groupBy("stratum").applyInPandas(certify_stratum, schema)


def clopper_pearson_upper_bound(n_failures: int, n_trials: int, alpha: float) -> float:
    """Return the failure rate at which at most `n_failures` occur with probability `alpha`."""
    if n_failures >= n_trials:
        return 1.0
    counts = np.arange(n_failures + 1)
    log_binom = np.cumsum(np.log(np.r_[1, (n_trials - counts[:-1]) / counts[1:]]))
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binom
            + counts * math.log(rate)
            + (n_trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high
