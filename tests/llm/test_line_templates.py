import random
import re
from collections import Counter, defaultdict

import pytest

from orderloom.llm import queries
from orderloom.llm.line_templates import TemplateTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples


def texts_by_brute_force(rows, tree):
    def tokenize(line):
        tokens = re.findall(r"[^ \t-\r]+", line)
        masked = [
            "<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens
        ]
        return masked if set(masked) != {"<*>"} else tokens

    def build_token_keys(line):
        tokens = tokenize(line)
        return [
            (len(tokens), *tokens[: tree.depth], position, token)
            for position, token in enumerate(tokens)
        ]

    lines = [
        (doc_id, line)
        for doc_id, text in rows
        for line in (text or "").split("\n")
        if tokenize(line)
    ]
    support = Counter(key for _, line in lines for key in build_token_keys(line))
    doc_ids_by_template = defaultdict(set)
    template_by_line = {}
    for doc_id, line in lines:
        token_keys = build_token_keys(line)
        max_wildcards = (
            max(len(token_keys) - tree.depth, 0)
            * (100 - tree.similarity_percent)
            // 100
        )
        min_support = sorted(map(support.get, token_keys))[max_wildcards]
        template_by_line[line] = tuple(
            key[-1] if support[key] >= min_support else "<*>" for key in token_keys
        )
        doc_ids_by_template[template_by_line[line]].add(doc_id)

    def should_keep_line(doc_id, line):
        doc_ids = doc_ids_by_template[template_by_line.get(line)]
        min_documents = 2 if len(tokenize(line)) > 50 else tree.min_documents
        return len(doc_ids) < min_documents or doc_id == min(doc_ids)

    return [
        (
            n,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep_line(n, line)
            ),
        )
        for n, text in rows
    ]


@pytest.mark.parametrize("max_leaf_bytes", [8 << 20, 1500, 0])
def test_small_and_split_leaves_match_brute_force(spark, max_leaf_bytes):
    rng = random.Random(1)
    tokens = ["a", "a", "a", "b", "b", "c", "é", "v2", "x@y", "<*>"]

    def generate_line():
        sampled_tokens = rng.choices(tokens, k=rng.randint(0, 8))
        return rng.choice(["", " "]) + "".join(
            token + rng.choice("   \t") for token in sampled_tokens
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "\n".join(generate_line() for _ in range(rng.randint(1, 9)))
                    for _ in range(200)
                ),
            ]
        )
    )
    tree = TemplateTree(min_documents=3, max_leaf_bytes=max_leaf_bytes)
    expected = texts_by_brute_force(rows, tree)
    assert to_multiset(
        tree.drop_recurring_lines(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(expected)
    assert 20 < len(set(expected) & set(rows)) < 150


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = random.Random(2)
    bodies = [
        f"Posted by {random_text(rng, 7)}\n\n{n} {n * n}\n{random_text(rng, 40)}"
        for n in range(8)
    ]
    # A synthetic footer with a different name, date and count in each document.
    footers = [
        f"Posted by {random_text(rng, 1)} on 2024-03-0{n} with {n} replies today"
        for n in range(8)
    ]
    input_df = documents(spark, [(n, f"{bodies[n]}\n{footers[n]}") for n in range(8)])
    template = "Posted by <*> on <*> with <*> replies today"
    assert collect_tuples(TemplateTree().recurring_templates(input_df)) == [
        (template, 8, 8, 0)
    ]
    expected = [
        (0, f"{bodies[0]}\n{footers[0]}", 5, 0),
        *((n, bodies[n], 5, 1) for n in range(1, 8)),
    ]
    assert to_multiset(TemplateTree().drop_recurring_lines(input_df)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_leaf_bytes", [8 << 20, 0])
def test_deduplicates_long_lines_shared_by_two_or_more_documents(spark, max_leaf_bytes):
    rng = random.Random(4)
    shared_by_two, shared_by_three, above_threshold, at_threshold, unshared = (
        random_text(rng, num_words) for num_words in (60, 60, 51, 50, 60)
    )
    passages = (
        [shared_by_two] * 2
        + [shared_by_three] * 3
        + [above_threshold] * 4
        + [at_threshold] * 4
        + [f"{unshared}\n{unshared}"]
    )
    bodies = [random_text(rng, 200) for _ in passages]
    rows = [(n, f"{bodies[n]}\n{passage}") for n, passage in enumerate(passages)]
    expected = [(n, bodies[n] if n in (1, 3, 4, 6, 7, 8) else text) for n, text in rows]
    tree = TemplateTree(max_leaf_bytes=max_leaf_bytes)
    input_df = documents(spark, rows)
    assert to_multiset(
        tree.drop_recurring_lines(input_df).select("doc_id", "text")
    ) == to_multiset(expected)
    assert to_multiset(tree.recurring_templates(input_df)) == to_multiset(
        [
            (shared_by_two, 2, 2, 0),
            (shared_by_three, 3, 3, 2),
            (above_threshold, 4, 4, 5),
        ]
    )


def test_cleaning_preserves_columns_and_handles_null_or_duplicate_ids_and_long_documents(
    spark,
):
    long_text = "\n".join(["share this", random_text(random.Random(3), 2)] * 30_000)
    rows = [
        (None, "share this"),
        (1, "share this"),
        (2, "own\nshare this"),
        (2, "share this\nother"),
        (3, long_text),
    ]
    rows += [(4, None), (5, "twice"), (5, "twice")]
    expected = [
        (None, "share this"),
        (2, "own"),
        (2, "other"),
        (3, long_text.replace("share this\n", "")),
        *rows[-3:],
    ]
    cleaned_df = TemplateTree(min_documents=2).clean_documents(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(cleaned_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert TemplateTree().drop_recurring_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_tuples(
        queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    cleaned_df = queries.without_template_lines(spark, medium_dir)
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        texts_by_brute_force(rows, TemplateTree())
    )
    assert not cleaned_df.filter("n_dropped_lines > 0").isEmpty()
