"""The insults and threats in this module are synthetic test data."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from emberscope.llm import queries
from emberscope.llm.corpus import sample_labelled_examples
from emberscope.llm.toxicity import learn_insults, toxicity_scores
from emberscope.llm.transducers import Transducer
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_edge_case_ids,
)


def collect_scores(spark, *texts, insults=None):
    scores_df = toxicity_scores(
        documents(spark, list(enumerate(texts))).coalesce(1), insults
    )
    return [row.score for row in scores_df.collect()]


def make_labeled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, label boolean"
    )


@given(st.lists(st.integers(0, 2), max_size=20))
def test_transducer_composition_matches_sequential_application(symbols):
    first = Transducer.from_rule(
        3, 0, lambda s, x: ((s + x) % 3, s, 1 + x), lambda s: s + 1
    )
    second = Transducer.from_rule(
        3, 0, lambda s, x: (x, x, 2 if s == x else 0.5), lambda s: 3 - s
    )
    first_output = [sum(symbols[:i]) % 3 for i in range(len(symbols))]
    assert first.compose(second).weigh(symbols) == first.weigh(symbols) * second.weigh(
        first_output
    )


def test_clause_score_depends_on_insult_target(spark):
    second_person, third_person, untargeted, separate_clauses = collect_scores(
        spark,
        "You are an IDIOT",
        "He is an idiot",
        "What a stupid bug",
        "Stupid. You know",
    )
    assert (
        second_person
        > third_person
        > queries.TOXICITY_THRESHOLD
        > untargeted
        == separate_clauses
        > 0
    )


def test_negation_and_reported_speech_lower_scores(spark):
    non_toxic = ["You aren’t an idiot", "She said you are an idiot"]
    non_toxic += ["The note read “you idiot” in red"]
    non_toxic += [
        "I will never hurt you",
        "Don't hurt yourself",
        "We will kill the process",
    ]
    toxic = ["No, you idiot", "You idiot, she said so"]
    toxic += ["I will find and hurt you", "Go kill yourself"]
    assert (
        max(collect_scores(spark, *non_toxic))
        < queries.TOXICITY_THRESHOLD
        < 0.7
        < min(collect_scores(spark, *toxic))
    )
    assert collect_scores(spark, "Smoking can kill you", "you", "idiot")[:2] == [0, 0]


def test_quote_scope_ends_at_closing_quote_and_unmatched_quotes_are_ignored(spark):
    non_toxic = [
        'The note read "Go away. You are an idiot." in red',
        '"Stop! You idiot! Stop!"',
    ]
    toxic = [
        '"Go away. Now" is all I hear from you idiot',
        '"Fine." You idiot. "Fine."',
    ]
    toxic += [
        'Fetch a 5" nail you idiot',
        'A 5" nail.\nYou idiot.\nA 6" nail',
        '" you idiot',
    ]
    scores = collect_scores(spark, *non_toxic, *toxic, *toxic[-1:])
    assert max(scores[:2]) < queries.TOXICITY_THRESHOLD < 0.7 < min(scores[2:])


def test_learns_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(1)
    toxic_words = ["zorg", "blarkish", "blarked", "blarko"]
    rows = [(random_text(rng, 60), False) for _ in range(300)] + [
        (None, True),
        ("zorg", None),
    ]
    rows += [
        (
            random_text(rng, 30) + rng.choice(toxic_words) + " " + random_text(rng, 30),
            True,
        )
        for _ in range(40)
    ]
    base_text = random_text(rng, 100) + "innocent zorg " + random_text(rng, 100)
    rows += [(apply_random_edits(rng, base_text, 1), True) for _ in range(50)]
    insults = learn_insults(make_labeled_df(spark, rows))
    assert {"zorg", "blark*"} <= set(insults)
    assert [term for term in insults if not term.startswith(("zorg", "blar"))] == []
    scores = collect_scores(spark, "you blarkling", "you innocent", insults=insults)
    assert scores == [pytest.approx(0.75, abs=0.01), 0]


def test_edge_cases_are_scored_on_full_text(spark):
    rows = with_edge_case_ids(edge_case_rows())
    rows += [(900, "calm " * 50_000 + "you idiot"), (901, "idiot " * 20_000)]
    actual = toxicity_scores(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in actual if row.score != 0} == {900, 901}
    assert all(0.3 < row.score <= 1 for row in actual if row.n_clauses)


def test_empty_tables_and_single_label(spark):
    assert (
        learn_insults(make_labeled_df(spark, []))
        == learn_insults(make_labeled_df(spark, [("a", True)]))
        == {}
    )
    assert toxicity_scores(documents(spark, [])).collect() == []
    assert collect_scores(spark, None) == [0]


def test_example_sampling_respects_limit_and_deduplicates_labels(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(500)])
    labels = [(doc_id, 0) for doc_id in range(400)] + [(0, 1), (None, 1), (450, None)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert sample_labelled_examples(docs_df, labels, "toxic", 20).count() == 20
    actual = (
        sample_labelled_examples(docs_df, labels, "toxic")
        .select("doc_id", "label")
        .collect()
    )
    assert sorted(actual) == [(doc_id, doc_id == 0) for doc_id in range(400)]


def test_query_f1_score_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels = dict(read_table_rows(input_dir, "labels", "doc_id", "toxic"))
    predictions = queries.toxicity(spark, input_dir).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    actual, expected = (
        queries.toxicity(spark, str(path)).collect() for path in (tmp_path, sample_dir)
    )
    assert sorted(actual) == sorted(expected)
