"""Quality rules for documents, and verdicts on the hosts that publish them.

A host whose documents mostly break the rules is not trusted with its other documents either. Raw
failure rates would condemn a small host for one bad page, so each rate is shrunk towards that of
all hosts, under a beta prior that is fitted to the corpus. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pagepulse.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    with_doc_key,
    bind_once,
    split_words,
)
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize, scratch_tables

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The prior counts for at least and at most this many documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules. A value that equals its limit passes.

    Attributes:
        min_words: The fewest words of a document.
        repeat_window: The number of consecutive words that count as repeated if they recur.
        max_repeat_percent: Repeated words per hundred words.
        max_symbol_percent: Symbols per hundred characters of words.
        max_host_failure_rate: The share of a host's documents that may break a rule.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure every document, and keep those that break no rule and whose host is not blocked.

    A null or empty text has no words and is too short. A document without a host is judged by
    the rules alone. Repeated rows get the same verdict and count once for their host. Null ids,
    further columns and empty tables follow the rules of the package.

    Args:
        docs: The documents.
        host: Each document's domain, such as ``F.try_parse_url("url", F.lit("HOST"))``.
        rules: The limits to apply.

    Returns:
        ``doc_id``; the ``MEASURES``; the failures ``too_short``, ``repetitive`` and
        ``symbol_heavy``; ``host``, its shrunk ``host_failure_rate`` and ``host_blocked``;
        ``kept``; and ``document``. Duplicate lines are counted but fail no rule of their own,
        since line deduplication mends them.
    """
    documents = with_doc_key(docs, host=col(host) if isinstance(host, str) else host)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failures = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "symbol_heavy": 100 * col("n_symbols")
        > rules.max_symbol_percent * col("word_chars"),
    }
    with scratch_tables(docs.sparkSession) as store:
        measured = store(_compute_metrics(documents, rules.repeat_window).distinct())
        tested = measured.withColumns(failures).withColumn(
            "failed", greatest(*failures)
        )
        hosts = evaluate_hosts(tested, rules.max_host_failure_rate)
        judged = materialize(join_lookup(tested, hosts, ["host"], "left").drop("host"))
    blocked = coalesce("host_blocked", lit(False))
    return documents.join(judged, DOC_KEY).select(
        "doc_id",
        *METRIC_COLUMNS,
        *failures,
        "host",
        "host_failure_rate",
        blocked.alias("host_blocked"),
        (~col("failed") & ~blocked).alias("kept"),
        "document",
    )


def evaluate_hosts(tested: DataFrame, max_failure_rate: float) -> DataFrame:
    """From rows of ``host`` and ``failed``, one row per host that is not null.

    ``host_failure_rate`` is the posterior mean. A host is ``host_blocked`` if both that and its
    raw rate exceed ``max_failure_rate``, so a bad corpus alone condemns no host.
    """
    hosts = materialize(
        tested.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            count_if("failed").alias("host_failures"),
        )
    )
    documents = col("host_documents")
    failures = col("host_failures")
    mean, strength = _fit_beta_prior(hosts)
    shrunk = (failures + mean * strength) / (documents + strength)
    blocked = least(shrunk, failures / documents) > max_failure_rate
    return hosts.withColumns({"host_failure_rate": shrunk, "host_blocked": blocked})


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and strength (alpha + beta) of the hosts' failure rates, by the method of moments.

    The more the rates spread beyond what chance explains, the weaker is the prior.
    """
    documents = col("host_documents").cast("double")
    failures = col("host_failures")
    count, total, failed, squared_sizes, squared_rates = hosts.agg(
        F.count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(documents**2),
        F.sum(failures**2 / documents),
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    mean = failed / total if count else 0.0
    if count < 2 or total == count or mean in (0.0, 1.0):
        return mean, strongest
    chi_square = (squared_rates - total * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (count - 1)) / (
        total - squared_sizes / total - (count - 1)
    )
    if correlation <= 0:
        return mean, strongest
    return mean, min(max(1 / correlation - 1, weakest), strongest)


def _compute_metrics(documents: DataFrame, repeat_window: int) -> DataFrame:
    text = col("text")
    all_words = col("words")
    lines = col("lines")
    parts = documents.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    measures = {
        "n_words": size(all_words),
        "word_chars": length(array_join(all_words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(
            _word_ngrams(all_words, repeat_window),
            lambda found: _count_repeated_words(found, repeat_window),
        ),
    }
    return parts.select(
        *DOC_KEY,
        "host",
        *(value.cast("long").alias(name) for name, value in measures.items()),
    )


def _word_ngrams(all_words: Column, width: int) -> Column:
    last_words = F.slice(all_words, width, size(all_words))
    return transform(
        last_words,
        lambda last, at: concat_ws(
            " ", *(all_words[at + k] for k in range(width - 1)), last
        ),
    )


def _count_repeated_words(windows: Column, width: int) -> Column:
    """How many words lie in a window that occurs more than once; sorting makes those adjacent."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                *(get(ordered, at + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts, lambda start, at: least(start - get(starts, at - 1), lit(width))
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    placed = transform(
        windows, lambda window, at: struct(window.alias("window"), at.alias("start"))
    )
    count = bind_once(bind_once(sort_array(placed), repeated_starts), covered)
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)
