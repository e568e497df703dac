"""A quality classifier built from a sparse set of interpretable rules (RuleFit: Friedman and Popescu, 2008)."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from viewtide.llm.lasso import fit_lasso
from viewtide.llm.text_statistics import STATISTICS, compute_text_statistics
from viewtide.session import cached, materialize

_BRANCH_PATTERN = re.compile(
    r"^  (?P<depth> *)(?:If|Else) \(feature (?P<feature>\d+) (?P<test><=|>) (?P<value>\S+)\)$",
    re.M,
)
_EXAMPLES_PER_TASK = 10_000
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic regression model over rules.

    ``weights`` maps each rule, a SQL predicate on the text statistics, to its log-odds coefficient.
    ``dataclasses.asdict`` produces a JSON-serializable dict from which the model can be reconstructed.
    """

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the probability of label 1 as a native Spark column expression."""
        terms = (
            when(expr(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


@dataclass(frozen=True)
class RuleFit:
    """Estimator that trains a :class:`RuleEnsemble`.

    Candidate rules are the decision paths of a random forest with ``trees`` trees of at most ``depth`` levels, and
    the ``lasso`` (L1) penalty selects a sparse subset. Both stages are fitted on at most ``max_examples`` labelled
    rows, sampled by a hash of their ids.
    """

    trees: int = 20
    depth: int = 3
    lasso: float = 0.001
    max_examples: int = 50_000
    seed: int = 7

    def fit(
        self,
        statistics: DataFrame,
        labels: DataFrame,
        features: Sequence[str] = STATISTICS,
    ) -> RuleEnsemble:
        """Fit a model on ``statistics`` joined to ``labels`` on ``doc_id``, using rows with a ``label`` of 0 or 1."""
        with cached(self._examples(statistics, labels)) as sample:
            count, positives = sample.agg(
                F.count("*"), count_if(col("label") == 1)
            ).first()
            prior = RuleEnsemble(
                math.log((positives + 1) / (count - positives + 1)), {}
            )
            if positives in (0, count):
                return prior
            examples = sample.repartition(math.ceil(count / _EXAMPLES_PER_TASK))
            rules = self._candidate_rules(examples, features)
            return self._weighted(examples, rules) if rules else prior

    def _examples(self, statistics: DataFrame, labels: DataFrame) -> DataFrame:
        valid_labels = labels.filter(col("label").isin(0, 1))
        hash_bucket = pmod(xxhash64("doc_id", lit(self.seed)), _SAMPLING_BUCKETS)
        sample = valid_labels.filter(
            hash_bucket
            <= _SAMPLING_BUCKETS * self.max_examples / max(valid_labels.count(), 1)
        )
        consistent_labels = (
            sample.groupBy("doc_id")
            .agg(avg("label").alias("label"))
            .filter(col("label").isin(0, 1))
        )
        return (
            statistics.join(consistent_labels, "doc_id")
            .orderBy(hash_bucket, *statistics.columns)
            .limit(self.max_examples)
        )

    def _candidate_rules(
        self, examples: DataFrame, features: Sequence[str]
    ) -> list[str]:
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=128,
            subsamplingRate=0.7,
            seed=self.seed,
        ).fit(
            examples.select(
                "label", array_to_vector(array(*features)).alias("features")
            )
        )
        return sorted(
            {
                rule
                for tree in forest.trees
                for rule in tree_paths(tree.toDebugString, features)
            }
        )

    def _weighted(self, examples: DataFrame, rules: list[str]) -> RuleEnsemble:
        """Fit the rule weights on the driver with an L1 penalty.

        Examples are aggregated by matched rules and label, so at most ``max_examples`` rows are collected.
        """
        rule_matches = array(*map(expr, rules)).alias("met")
        patterns, labels, counts = map(
            np.array,
            zip(*sorted(examples.groupBy(rule_matches, "label").count().collect())),
        )
        intercept, weights = fit_lasso(patterns, labels, counts, self.lasso)
        return RuleEnsemble(
            intercept,
            {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, rule_fit: RuleFit = RuleFit()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id`` and ``score`` from 0 to 1.

    A score depends only on the statistics of the full text, and null text is scored as empty. Labels that are null,
    have no matching document, or conflict for the same id are ignored. If either class has no examples, all rows get
    the smoothed prior for label 1, which is 0.5 when there are no examples at all. Every row is scored, including
    duplicate rows and rows with a null id. Empty input produces no rows.
    """
    statistics = materialize(compute_text_statistics(docs))
    return statistics.select(
        "doc_id", rule_fit.fit(statistics, labels).score().alias("score")
    )


def tree_paths(debug_string: str, features: Sequence[str]) -> Iterator[str]:
    """Parse a Spark tree's ``toDebugString`` output and yield the decision path to each node as a SQL predicate."""
    path = []
    for branch in _BRANCH_PATTERN.finditer(debug_string):
        path[len(branch["depth"]) :] = [
            (features[int(branch["feature"])], branch["test"], float(branch["value"]))
        ]
        tightest_bounds = {(feature, op): value for feature, op, value in path}
        yield " AND ".join(
            f"{feature} {op} {value!r}D"
            for (feature, op), value in sorted(tightest_bounds.items())
        )
