"""Rule-based quality filtering as a short-circuit cascade, using only DataFrame functions.

A document is dropped by the first rule that rejects it, and the remaining rules are skipped. Each
rule's cost and selectivity are profiled on a sample, and the rules are ordered by rejections per
unit cost. The order affects run time, but never which documents are kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, java_method, lit, struct, when

from eventmart.llm.columns import evaluate_once, sanitize_text, with_struct_fields
from eventmart.llm.text_measures import TextMeasures, with_text_measures

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named predicate on text measures that rejects a document when true."""

    name: str
    rejects: Callable[[TextMeasures], Column]


@dataclass(frozen=True)
class RuleOutcome:
    """Profiling statistics for sampled documents that share the same combination of rule results.

    Attributes:
        documents: Number of documents in the group.
        rejected: Whether each rule rejects these documents.
        nanoseconds: Total evaluation time of each rule across these documents.
    """

    documents: int
    rejected: Sequence[bool]
    nanoseconds: Sequence[int]


def max_percent_rule(name: str, numerator: str, percent: int, denominator: str) -> Rule:
    """Build a rule that rejects texts where one measure exceeds ``percent`` percent of another."""
    return Rule(name, lambda doc: 100 * doc[numerator] > percent * doc[denominator])


# Baseline filters for any corpus: reject very short and highly repetitive texts.
BASE_RULES = (
    Rule("few_words", lambda doc: doc["n_words"] < 20),
    max_percent_rule("repeated_passages", "n_repeat_words", 30, "n_words"),
)
RULES = (
    *BASE_RULES,
    Rule("short_words", lambda doc: doc["word_chars"] < 2 * doc["n_words"]),
    Rule("long_words", lambda doc: doc["word_chars"] > 15 * doc["n_words"]),
    max_percent_rule("symbols", "n_symbols", 30, "n_words"),
    max_percent_rule("capitals", "n_capitals", 50, "word_chars"),
    max_percent_rule("digits", "n_digits", 50, "word_chars"),
    max_percent_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Order the rules using about ``sample_rows`` rows, then :func:`run_cascade` on all rows."""
    return run_cascade(
        docs,
        order_rules_by_efficiency(rules, profile_rules(docs, rules, sample_rows)),
        report,
    )


def drop_rejected(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with only their original columns."""
    nested = docs.select("text", struct("*").alias("row"))
    return apply_rules(nested, rules).filter("kept").select("row.*")


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first rule to reject the row) without a shuffle.

    The measures named in ``report`` are also added as columns. They are computed for every row and
    reused by the rules.

    Each row is evaluated independently on its full text, so ids may be null or duplicated. Null or
    empty text has word and character counts of 0. A value exactly at a rule's threshold passes.
    Existing columns with the output names are replaced, other columns pass through, and empty input
    returns no rows.
    """

    def evaluate_rules(doc: TextMeasures) -> Column:
        # ``coalesce`` short-circuits: Spark stops evaluating at the first non-null argument.
        rejections = (when(rule.rejects(doc), rule.name) for rule in rules)
        rejected_by = coalesce(*rejections, lit(None).cast("string"))
        return struct(
            *(doc[name].alias(name) for name in report),
            rejected_by.alias("rejected_by"),
        )

    def measure_and_evaluate(doc: TextMeasures) -> Column:
        return evaluate_once(
            array(*(doc[name] for name in report)),
            lambda values: evaluate_rules(
                replace(doc, known={name: values[i] for i, name in enumerate(report)})
            ),
        )

    evaluated = with_struct_fields(
        docs, with_text_measures(sanitize_text(), measure_and_evaluate)
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleOutcome]:
    """Run and time every rule on each document in a random sample."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(predicate: Column) -> Column:
        # Struct fields are evaluated in order, so the two timestamps measure only this rule.
        return struct(
            nano_time().alias("began"),
            predicate.alias("rejects"),
            nano_time().alias("ended"),
        )

    def time_all_rules(doc: TextMeasures) -> Column:
        return array(*(time_rule(rule.rejects(doc)) for rule in rules))

    if not rules:
        return []
    sample = docs.select("text").sample(
        sample_rows / max(docs.count(), sample_rows), seed=0
    )
    trials = [col("trials")[i] for i in range(len(rules))]
    outcomes = (
        sample.select(
            with_text_measures(sanitize_text(), time_all_rules).alias("trials")
        )
        .groupBy(col("trials.rejects"))
        .agg(
            F.count("*"),
            array(*(F.sum(trial["ended"] - trial["began"]) for trial in trials)),
        )
    )
    return [
        RuleOutcome(count, rejected, times)
        for rejected, count, times in outcomes.collect()
    ]


def order_rules_by_efficiency(
    rules: Sequence[Rule], outcomes: Sequence[RuleOutcome]
) -> list[Rule]:
    """Greedily order rules by rejections per unit cost on documents that pass the earlier rules.

    Rules made redundant by earlier ones therefore go last, in order of increasing cost.
    """

    def efficiency(index: int) -> tuple[float, int]:
        rejections = sum(
            outcome.documents for outcome in outcomes if outcome.rejected[index]
        )
        cost = max(1, sum(outcome.nanoseconds[index] for outcome in outcomes))
        return rejections / cost, -cost

    remaining, ordered = list(range(len(rules))), []
    while remaining:
        best = max(remaining, key=efficiency)
        remaining.remove(best)
        ordered.append(rules[best])
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return ordered
