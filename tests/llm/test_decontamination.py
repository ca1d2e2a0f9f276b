import random
import re
from itertools import groupby

import pytest

from orderloom.llm import queries, queries_sql
from orderloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, physical_plan, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_with_spans(text):
    matches = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""))
    return [match[0].encode().lower() for match in matches], [
        match.span() for match in matches
    ]


def contamination_by_brute_force(text, items, window):
    words, spans = tokenize_with_spans(text)
    hit_indices, item_ids = set(), set()
    for item_id, item_text in items:
        item_words = tokenize_with_spans(item_text)[0]
        ngram_size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_indices |= set(range(start, start + ngram_size))
            item_ids |= {str(item_id)} if item_id is not None else set()
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_indices.__contains__)
        if is_hit
    ]
    return (
        len(words),
        len(hit_indices),
        sorted(item_ids),
        [(spans[run[0]][0], spans[run[-1]][1]) for run in runs],
    )


@pytest.mark.parametrize("max_automaton_text", [10**6, 120])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, max_automaton_text
):
    rng = random.Random(1)

    def generate_text(max_words):
        words = rng.choices(
            ["a", "A", "ab", "b", "é", "É", "7", "語"], k=rng.randint(2, max_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", "-", "_'"]) for word in words
        )

    items = [
        *((n * 7, generate_text(9)) for n in range(12)),
        (7, generate_text(9)),
        (None, "b b"),
        (98, None),
        (99, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(40) for _ in range(150))]
    input_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    contamination_df = find_contamination(
        input_df, benchmark, window=4, max_automaton_text=max_automaton_text
    )
    assert "Exchange" not in physical_plan(contamination_df)
    expected = [contamination_by_brute_force(text, items, 4) for text in texts]
    assert [row[1:] for row in contamination_df.orderBy("doc_id").collect()] == expected

    clean_df = drop_contaminated(
        input_df, benchmark, window=4, max_automaton_text=max_automaton_text
    )
    assert "Exchange" not in physical_plan(clean_df)
    assert to_multiset(clean_df) == to_multiset(
        [row for row in collect_tuples(input_df) if not expected[row[0]][1]]
    )


def test_finds_question_and_answer_spans_in_long_text(spark):
    # A synthetic benchmark item.
    benchmark = create_df(
        spark,
        [("q", "Which river runs by Köln?", "The Rhine")],
        "item_id string, ask string, answer string",
    )
    text = f"{random_text(random.Random(2), 400_000)} 😀 WHICH river -- runs\nby Köln. No, bathe Rhine; THE  rhine!"
    (result,) = find_contamination(
        documents(spark, [(1, text)]), benchmark, ["ask", "answer"]
    ).collect()
    assert [text[start:end] for start, end in result.spans] == [
        "WHICH river -- runs\nby Köln",
        "THE  rhine",
    ]
    assert (result.n_hit, result.item_ids) == (7, ["q"])
    assert (
        drop_contaminated(
            documents(spark, [(1, text)]), benchmark, ["ask", "answer"]
        ).count()
        == 0
    )


def test_only_contaminated_documents_are_dropped(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (2, "a Secret answer here"),
        (None, "secret answer"),
        (3, None),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    benchmark = create_df(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    assert to_multiset(drop_contaminated(input_df, benchmark)) == to_multiset(
        input_df.filter("doc_id IN (1, 3)")
    )
    assert to_multiset(
        drop_contaminated(input_df, create_df(spark, [], ITEMS_SCHEMA))
    ) == to_multiset(input_df)
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0


def test_keeps_clean_row_with_same_id_as_contaminated_row(spark):
    clean_rows = [(1, "clean"), (None, "also clean"), (None, None)]
    contaminated_rows = [(1, "secret answer"), (None, "secret answer")]
    clean_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        create_df(spark, [(1, "secret answer")], ITEMS_SCHEMA),
    )
    assert to_multiset(clean_df) == to_multiset(clean_rows)


def test_benchmark_overlap_query_matches_reference_sql(spark, medium_dir):
    overlap = queries.benchmark_overlap(spark, medium_dir)
    assert to_multiset(overlap) == to_multiset(
        run_corpus_sql(medium_dir, queries_sql.BENCHMARK_OVERLAP)
    )
    assert not overlap.filter("contaminated").isEmpty()
