import random
from collections import Counter

import pytest

from playmart.llm import queries
from playmart.llm.corpus import read_table
from playmart.llm.quality_rules import (
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(rows):
    for doc_id, text, *_ in rows:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        yield (
            *(doc_id, len(tokens), len("".join(tokens))),
            sum(character in "#*$%&|<>" for character in text or ""),
            *(len(lines) - len(set(lines)), len(repeated_positions)),
            len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
        )


def test_quality_verdicts_match_reference_metrics_and_unseen_labels(spark, datasets):
    verdicts_df = queries.quality_verdicts(spark, datasets["medium"])
    expected = reference_quality_metrics(
        read_table(spark, datasets["medium"]).collect()
    )
    assert_same_rows(verdicts_df.select(BASE_COLUMNS).collect(), expected)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, datasets["medium"], "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_metrics_match_reference_for_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "é|\t", "\n", " \r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*random_texts, "w " * 100_000], start=100)
    )
    verdicts_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS).collect(), reference_quality_metrics(rows)
    )
    assert verdicts_df.filter("kept IS NULL OR NOT p_good BETWEEN 0 AND 1").isEmpty()


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(
    cluster_spark,
):
    clean = [generate_text(n) for n in range(80)]
    unpunctuated = [
        generate_text(n).replace(".\n", "\n").rstrip(".") for n in range(80, 90)
    ]
    # Deliberately corrupted.
    corrupted = [generate_text(n).replace(" ", "#$% ") for n in range(90, 100)]
    corrupted += [generate_text(n).upper().replace(" ", "!! ") for n in range(100, 110)]
    rows = [
        *enumerate(clean + unpunctuated + corrupted),
        (0, clean[0]),
        (1, corrupted[0]),
        (None, None),
    ]
    docs = with_clashing_columns(documents(cluster_spark, [*rows, (None, clean[1])]))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (0,),
        *((n,) for n in range(90)),
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [generate_text(n, 10 + n) for n in range(300)] + [
        "这 是 一 个 编 造 的 测 试 句 子 而 已 。"
    ]
    assert evaluate_quality(documents(spark, texts)).filter("NOT kept").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
