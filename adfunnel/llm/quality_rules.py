"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root to a node is a rule, a
conjunction of thresholds on statistics such as the share of capitals. A logistic regression with a
lasso penalty weighs the rules and drops most of them; what is left becomes one Spark column
expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import fresh_names, written

#: Most labelled documents that the model learns from; a hash of their ids chooses them.
MAX_LABELLED = 20_000
TREES = 16
DEPTH = 3
PENALTY = 0.002
#: Tasks for each step of the training, whose data are small.
SAMPLE_PARTS = 4


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics by name, none of which depends on the length of the text as such. Null counts as
    empty; shares of an empty text are 0. Variety is the logarithm of the number of different parts
    by that of all parts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = chars - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    lines = F.split(text, "\n")
    # Most characters are small letters and spaces; the other shares are counted on what is left.
    rest = F.regexp_replace(text, r"[\p{Ll}\p{M} ]+", "")
    share = lambda dropped: F.length(F.regexp_replace(rest, dropped, "")) / chars
    return {
        "word_chars": chars / words,
        "doubled_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S{1,60}) (?=\1(?!\S))")) / words,
        "line_variety": F.log(F.size(F.array_distinct(lines)) + 1) / F.log(F.size(lines) + 1),
        "capitals": share(r"[^\p{Lu}]+"),
        "digits": share(r"[^0-9]+"),
        "symbols": share(r"[\p{L}0-9\s.,]+"),
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold, as (statistic, whether at most, value), and the rule's weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        holds = F.lit(True)
        for name, at_most, value in self.conditions:
            holds = holds & (statistics[name] <= value if at_most else statistics[name] > value)
        return holds


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, from a struct of the statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(described: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """The path to every node of a decision tree, from Spark's description of it. Of several bounds on
    the same side of a statistic only the tightest stays."""
    rules, path = set(), []
    for line in described.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, names[int(found[2])], found[3] == "<=", float(found[4])))
            tightest: dict[tuple[str, bool], float] = {}
            for _, name, at_most, value in path:
                known = tightest.get((name, at_most), value)
                tightest[name, at_most] = min(known, value) if at_most else max(known, value)
            rules.add(tuple(sorted((n, m, v) for (n, m), v in tightest.items())))
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> RuleEnsemble:
    """Learn from the documents that `labels` marks 1 (good) or 0.

    At most `max_labelled` labels are used. Ids that are null or carry both labels are left out. If
    there are no documents of both kinds, the model has no rules and scores all documents alike.
    """
    agreed = (labels.where(labels[id_col].isNotNull() & labels[label_col].isNotNull())
              .groupBy(F.col(id_col).alias("id"))
              .agg(F.min(label_col).cast("double").alias("label"), F.max(label_col).alias("most"))
              .where("label = most").select("id", "label"))
    sample = agreed.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    statistics = text_statistics(F.col("text"))
    rows = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .join(F.broadcast(sample), "id")
            .select("label", F.array(*statistics.values()).alias("statistics")))
    rows = written(rows, "quality-sample").coalesce(SAMPLE_PARTS)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble((), 6.0 if 0.0 not in counts else -6.0)

    names = list(statistics)
    known = rows.select("label", "statistics", array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=1).fit(known)
    found = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
    held = F.struct(*[F.col("statistics")[i].alias(n) for i, n in enumerate(names)])
    ruled = (known.select("label", held.alias("s"))
             .select("label", array_to_vector(F.array(*[Rule(r).column(F.col("s")).cast("double") for r in found]))
                     .alias("features")).persist())
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=20).fit(ruled)
    ruled.unpersist()
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(tuple(Rule(r, w) for r, w in zip(found, weights) if w), float(lasso.intercept))


def _statistics(docs: DataFrame, text_col: str) -> Column:
    return F.struct(*[c.alias(n) for n, c in text_statistics(docs[text_col]).items()])


def with_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> tuple[DataFrame, str]:
    """`docs` with its score in one more column, and that column's name. Null texts are scored as empty ones."""
    score, held = fresh_names(docs, "score", "statistics")
    return docs.withColumn(held, _statistics(docs, text_col)).withColumn(score, model.score(F.col(held))).drop(held), score


def drop_low_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """Documents that score at least one half, null and empty texts among them. Repeated rows stay repeated."""
    # The lambda binds the statistics, which a plain filter would compute again for every rule that reads them.
    return docs.where(F.transform(F.array(_statistics(docs, text_col)), model.score)[0] >= 0.5)
