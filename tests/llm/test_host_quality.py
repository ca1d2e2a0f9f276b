import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

from orderloom.llm import queries, queries_sql
from orderloom.llm.host_quality import (
    MEASURES,
    fit_prior,
    extract_host,
    evaluate_document_quality,
    filter_by_quality,
    compute_text_measures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, settings, collect_tuples, values

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def measures_by_brute_force(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_measures_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "a\t", "\n"], k=rng.randint(1, 40)))
        for _ in range(300)
    ]
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *repetitive_texts,
        "a a a",
        "a a a a",
        random_text(rng, 200_000),
        "ha " * 50_000,
    ]
    measures_df = compute_text_measures(documents(spark, enumerate(texts)))
    assert collect_tuples(measures_df.orderBy("doc_id").select(*MEASURES)) == list(
        map(measures_by_brute_force, texts)
    )
    assert not uses_python_udf(measures_df)


def test_each_quality_rule_flags_expected_documents(spark):
    rng = random.Random(2)
    cases = [
        (random_text(rng, 50), ()),
        (random_text(rng, 49), ("too_short",)),
        (None, ("too_short",)),
        (f"{'buy it now ' * 10}{random_text(rng, 30)}", ()),
        (f"{'buy it now ' * 10}{random_text(rng, 29)}", ("repetitive",)),
        (random_text(rng, 60).replace(" ", " | "), ("symbols",)),
        (random_text(rng, 90) + "\nmenu" * 4, ("duplicate_lines",)),
        (
            " ".join(random_text(rng, 9).replace(" ", "") for _ in range(60)),
            ("word_length",),
        ),
    ]
    quality_df = evaluate_document_quality(
        create_df(
            spark,
            [(n, text, None) for n, (text, _) in enumerate(cases)],
            SOURCED_DOCUMENTS_SCHEMA,
        )
    )
    expected = [
        (failed_rules, None, False, not failed_rules) for _, failed_rules in cases
    ]
    result_columns = ("failed_rules", "host_failure_rate", "host_rejected", "kept")
    assert (
        collect_tuples(quality_df.orderBy("doc_id").select(*result_columns)) == expected
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_rejects_entire_spam_host_but_not_host_with_single_failure(
    spark, broadcast_bytes
):
    rng = random.Random(3)
    hosts = {f"ok{n}.example": (18, 2) for n in range(20)} | {
        "spam.example": (3, 37),
        "tiny.example": (0, 1),
    }
    pages = [
        (host, n < num_valid)
        for host, (num_valid, num_invalid) in hosts.items()
        for n in range(num_valid + num_invalid)
    ]
    rows = [
        (n, random_text(rng, 60 if is_valid else 5), f"https://www.{host}/{n}")
        for n, (host, is_valid) in enumerate(pages)
    ]
    rows += [rows[0], (None, random_text(rng, 60), None)]
    input_df = with_conflicting_columns(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    ).withColumn("kept", lit("theirs"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        quality_df = evaluate_document_quality(input_df)
        failure_rates = dict(
            collect_tuples(quality_df.select("host", "host_failure_rate").distinct())
        )
        assert quality_df.count() == len(rows)
        assert set(values(quality_df.filter("host_rejected"), "host")) == {
            "spam.example"
        }
        assert (
            failure_rates["ok0.example"]
            < failure_rates["tiny.example"]
            < 0.6
            < failure_rates["spam.example"]
            < 37 / 40
        )
        expected_df = input_df.filter(
            (length("text") > 100) & ~col("source").contains("spam").eqNullSafe(True)
        )
        assert to_multiset(filter_by_quality(input_df)) == to_multiset(expected_df)


def test_fit_prior_recovers_failure_rate_distribution(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 200) for _ in range(3000)]

    def fit_simulated_prior(sample_failure_rate):
        hosts = [
            (size, rng.binomialvariate(size, sample_failure_rate())) for size in sizes
        ]
        return fit_prior(create_df(spark, hosts, "documents long, failures long"))

    beta_prior = fit_simulated_prior(lambda: rng.betavariate(2, 6))
    assert (beta_prior.mean, 1 / beta_prior.dispersion - 1) == pytest.approx(
        (0.25, 8), rel=0.1
    )
    assert fit_simulated_prior(lambda: 0.25).dispersion < 0.001
    assert fit_simulated_prior(lambda: 0.0).dispersion == 0


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    origins = [
        "HTTPS://me@WWW.Example.org:8080/a@b?c",
        "blog.example.org/path",
        " src3 ",
        "",
        None,
    ]
    hosts_df = create_df(spark, zip(origins), "origin string").select(
        extract_host(col("origin")).alias("host")
    )
    assert values(hosts_df, "host") == [
        "example.org",
        "blog.example.org",
        "src3",
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_document_quality(
            create_df(spark, [], SOURCED_DOCUMENTS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.TEXT_MEASURES)
    quality_df = queries.quality_verdicts(spark, medium_dir)
    assert to_multiset(quality_df.select(*expected.column_names)) == to_multiset(
        expected
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
