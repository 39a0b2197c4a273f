from collections import Counter

import pytest
from pyspark.sql.functions import assert_true

from eventmart.llm import quality_rules, queries
from eventmart.llm.quality_rules import RULES, RuleOutcome, Rule
from eventmart.llm.queries_sql import JUDGE_BY_RULES_SQL
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.rows import collect_rows

# Synthetic low-quality texts, keyed by the first rule that rejects each one.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": generate_text(4).replace(" ", "x" * 15 + " "),
    "symbols": generate_text(5).replace(" ", "** "),
    "capitals": generate_text(6).upper(),
    "digits": " ".join(map(str, range(1000, 1040))),
    "repeated_lines": "\n".join(
        f"{generate_text(seed, 20)}\nagain\nagain\nagain" for seed in range(5)
    ),
}
BOUNDARY_TEXTS = [
    generate_text(1, 20),
    f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
]
REPETITIVE_TEXTS = ["a " * 8, "a " * 9, "a b " * 20_000, "x\n \nx\n \nx \n\n\nx\r\nx"]


def test_rules_reject_low_quality_texts_and_accept_boundary_cases(spark):
    docs = corpora.documents(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), *BOUNDARY_TEXTS])
    )
    results = collect_rows(
        quality_rules.run_cascade(docs, RULES), "doc_id", "rejected_by"
    )
    assert [rule for _, rule in results] == [*LOW_QUALITY_TEXTS, None, None]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda doc: assert_true(doc["n_words"] >= 20).isNotNull()
    )
    docs = corpora.documents(spark, [(1, "short"), (2, generate_text(1))])
    result = quality_rules.run_cascade(docs, [RULES[0], raising_rule])
    assert collect_rows(result, "doc_id", "kept") == [(1, False), (2, True)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "same_as_cheap", "idle")]
    outcomes = [
        RuleOutcome(30, [True, False, False, False], [3000, 30, 60, 3]),
        RuleOutcome(10, [False, True, True, False], [1000, 10, 20, 1]),
        RuleOutcome(60, [False] * 4, [6000, 60, 120, 6]),
    ]
    ordered = [
        rule.name for rule in quality_rules.order_rules_by_efficiency(rules, outcomes)
    ]
    assert ordered == ["cheap", "dear", "idle", "same_as_cheap"]


def test_profiling_ranks_cheaper_equivalent_rule_first(spark):
    expensive = Rule("dear", lambda doc: doc["n_repeat_words"] + doc["n_words"] > 0)
    cheap = Rule("cheap", lambda doc: doc["n_words"] > 0)
    docs = corpora.documents(spark, [(0, ""), *[(1, generate_text(1, 50_000))] * 10])
    outcomes = quality_rules.profile_rules(docs, [expensive, cheap])
    assert {outcome.documents: outcome.rejected for outcome in outcomes} == {
        1: [False, False],
        10: [True, True],
    }
    assert quality_rules.order_rules_by_efficiency([expensive, cheap], outcomes) == [
        cheap,
        expensive,
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.EDGE_CASE_ROWS)
    )
    filtered = quality_rules.drop_rejected(docs)
    expected = [
        row for row in corpora.EDGE_CASE_ROWS if len((row[1] or "").split()) >= 20
    ]
    assert Counter(collect_rows(filtered, "doc_id", "text")) == Counter(expected)
    assert filtered.dtypes == docs.dtypes
    corpora.assert_columns_preserved(filtered)
    evaluated = quality_rules.run_cascade(docs, RULES, report=["n_words"])
    corpora.assert_columns_preserved(
        evaluated, replaced=["kept", "rejected_by", "n_words"]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            *corpora.EDGE_CASE_TEXTS[:-1],
            *LOW_QUALITY_TEXTS.values(),
            *BOUNDARY_TEXTS,
            *REPETITIVE_TEXTS[:2],
            REPETITIVE_TEXTS[3],
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_query_matches_reference_sql(spark, tmp_path, texts):
    folder = corpora.write_corpus(
        tmp_path, documents=corpora.make_documents_table(enumerate(texts))
    )
    result = queries.judge_by_rules(spark, folder)
    corpora.assert_matches_sql(result, folder, "documents", JUDGE_BY_RULES_SQL)


def test_overlapping_windows_count_each_word_once(spark):
    docs = corpora.documents(spark, enumerate(REPETITIVE_TEXTS))
    metrics = quality_rules.run_cascade(
        docs, [], report=["n_repeat_words", "n_dup_lines"]
    )
    counts = collect_rows(metrics, "doc_id", "n_repeat_words", "n_dup_lines")
    assert counts == [(0, 0, 0), (1, 9, 0), (2, 40_000, 0), (3, 0, 2)]


def test_query_matches_reference_sql_on_corpus(spark, shop_data):
    result = queries.judge_by_rules(spark, shop_data)
    corpora.assert_matches_sql(result, shop_data, "documents", JUDGE_BY_RULES_SQL)
