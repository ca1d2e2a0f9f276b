"""Document-level quality rules and host-level filtering based on document failure rates.

A host that serves mostly low-quality pages also serves some that the rules miss. Each host's failure
rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so a few bad pages do not
get a host rejected. Only DataFrame expressions are used; texts are measured once and never exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from orderloom.llm.columns import text_or_empty, unpack_row, row_struct
from orderloom.operators.joins import lookup, find_orphans
from orderloom.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Salt by input partition to spread each host's documents over up to this many join keys.
HOST_SALTS = 4096


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that each document must satisfy."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over :data:`MEASURES`."""
        n_words = col("n_words")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by ``mean`` and ``dispersion`` = 1 / (alpha + beta + 1)."""

    mean: float
    dispersion: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean (n_failures + alpha) / (n_documents + alpha + beta).

        Also handles a dispersion of 0 or 1.
        """
        prior_weight = 1 - self.dispersion
        return (self.dispersion * n_failures + prior_weight * self.mean) / (
            self.dispersion * n_documents + prior_weight
        )


def evaluate_document_quality(
    documents: DataFrame,
    origin: str = "source",
    rules: QualityRules = QualityRules(),
    min_pass_ratio: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per document with its :data:`MEASURES`, ``failed_rules``, host verdict and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. A host is rejected if its
    smoothed pass rate is below ``min_pass_ratio`` times the corpus pass rate.

    Args:
        documents: Rows with a ``text`` column and a URL or host name in the column named by ``origin``.
        carry: Input columns to pass through; defaults to all. Result columns replace those of the same name.

    Null text has no words. A document without an origin is evaluated on the rules alone, and its
    ``host_failure_rate`` is null. Duplicate rows are each counted and returned. Empty input produces empty output.
    """
    row = row_struct() if carry is None else struct(*carry).alias("row")
    texts = documents.select(
        row, extract_host(col(origin)).alias("host"), text_or_empty()
    )
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.failures().items()))
    )
    salt = (spark_partition_id() % HOST_SALTS).cast("short")
    measures = materialize(
        compute_text_measures(texts).withColumns(
            {"failed_rules": failed_rules, "salt": salt}
        ),
        "measures",
    )

    host_verdicts = materialize(
        _salted_host_verdicts(measures, min_pass_ratio), "verdicts"
    )
    host_rejected = coalesce("host_rejected", lit(False))
    evaluated = lookup(measures, host_verdicts, ["host", "salt"], "left").withColumns(
        {
            "host_rejected": host_rejected,
            "kept": (size("failed_rules") == 0) & ~host_rejected,
        }
    )
    return unpack_row(
        evaluated,
        [
            *MEASURES,
            "failed_rules",
            "host",
            "host_failure_rate",
            "host_rejected",
            "kept",
        ],
    )


def filter_by_quality(
    documents: DataFrame,
    origin: str = "source",
    rules: QualityRules = QualityRules(),
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Return the documents that :func:`evaluate_document_quality` keeps, with all columns unchanged.

    Rows with the same text and origin get the same result, so rejected rows are matched by a digest of
    those columns and no text is materialized.
    """
    hash_halves = (
        xxhash64(lit(half), isnull("text"), "text", origin) for half in ("high", "low")
    )
    digest = struct(*hash_halves).cast("struct<high:long,low:long>").alias("digest")
    evaluated = evaluate_document_quality(
        documents.select(digest, "text", origin),
        origin,
        rules,
        min_pass_ratio,
        ["digest"],
    )
    rejected = materialize(
        evaluated.filter(~col("kept")).select("digest").distinct(), "rejected"
    )
    return find_orphans(
        documents.select(digest, row_struct()), rejected, "digest"
    ).select("row.*")


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare host name; null if there is none."""
    host = regexp_extract(
        lower(trim(origin)),
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)",
        1,
    )
    return nullif(host, lit(""))


def compute_text_measures(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the :data:`MEASURES` columns.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    measures = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeated"),
    }
    other_columns = [name for name in texts.columns if name != "text"]
    return _with_repeated_words(tokenized).select(
        *other_columns, *(measures[name].cast("long").alias(name) for name in MEASURES)
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the positions in ``words`` covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long (hash in the high bits, position in the low bits), so a cheap sort finds
    the few candidate duplicates. Only those are then sorted by text, so hash collisions cannot affect the result.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get("words", start + offset) for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    placeholders = array_repeat(lit(0), size("words") - (WINDOW_WORDS - 1))
    packed_hashes = transform(
        placeholders,
        lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 32) + start,
    )
    candidates = _filter_duplicate_elements(
        "hashed", lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_elements(
        "suspects", lambda candidate: candidate["window"]
    )
    positions = transform(
        duplicates,
        lambda ngram: array(
            *(ngram["start"] + offset for offset in range(WINDOW_WORDS))
        ),
    )
    return (
        df.withColumn("hashed", sort_array(packed_hashes))
        .withColumn("suspects", sort_array(transform(candidates, unpack_ngram)))
        .withColumn("repeated", array_distinct(flatten(positions)))
    )


def _filter_duplicate_elements(
    sorted_column: str, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""
    return F.filter(
        sorted_column,
        lambda x, i: (key(x) == key(get(sorted_column, i - 1)))
        | (key(x) == key(get(sorted_column, i + 1))),
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to all hosts' ``documents`` and ``failures`` by the method of moments (Kleinman, 1973).

    The dispersion is 0 if sampling noise explains the variation between hosts, or there are too few to estimate it.
    """
    n_documents = col("documents").cast("double")
    n_failures = col("failures").cast("double")
    n_hosts, total_documents, total_failures, weighted_squares, size_squares = (
        hosts.agg(
            count("*"),
            F.sum(n_documents),
            F.sum(n_failures),
            F.sum(n_failures * n_failures / n_documents),
            F.sum(n_documents * n_documents),
        ).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, 0.0)
    mean = total_failures / total_documents
    variance = mean * (1 - mean)
    excess = weighted_squares - total_documents * mean * mean - variance * (n_hosts - 1)
    max_excess = variance * (
        total_documents - size_squares / total_documents - (n_hosts - 1)
    )
    return BetaPrior(
        mean, min(max(excess / max_excess, 0.0), 1.0) if max_excess > 0 else 0.0
    )


def _salted_host_verdicts(measures: DataFrame, min_pass_ratio: float) -> DataFrame:
    """Return each host's failure rate and rejection flag, replicated for every salt its documents use."""
    host_counts = (
        measures.filter(col("host").isNotNull())
        .groupBy("host", "salt")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
        .groupBy("host")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("failures").alias("failures"),
            collect_list("salt").alias("salts"),
        )
    )
    hosts = materialize(host_counts, "hosts")
    prior = fit_prior(hosts)
    failure_rate = prior.shrink(col("failures"), col("documents"))
    return hosts.select(
        "host",
        explode("salts").alias("salt"),
        failure_rate.alias("host_failure_rate"),
        (1 - failure_rate < min_pass_ratio * (1 - prior.mean)).alias("host_rejected"),
    )
