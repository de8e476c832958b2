"""Finding credentials in texts, and telling live ones from examples by who holds them.

A key from a manual turns up under many unrelated owners, whereas a leaked key stays with one,
however often that owner repeats it. So candidates are counted over the whole corpus by distinct
repositories and owners. Only their hashes are shuffled or stored, and only built-in functions are
used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from pagepulse.llm.documents import DOC_KEY, with_doc_key
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize, scratch_tables


@dataclass(frozen=True)
class SecretDetector:
    """One way to spot a candidate. Matches are leftmost and do not overlap within a kind.

    Attributes:
        name: What its spans are called.
        pattern: A Java regular expression whose match ends where the candidate does.
        group: The group that holds the candidate, or 0 for the whole match.
        min_length: Shorter candidates are dropped, after they have used up their text.
        always: Whether it is reported even as an ``example`` or a ``placeholder``.
        whole_match: Whether its span starts with the match instead of with the candidate.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    always: bool = False
    whole_match: bool = False


BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        always=True,
        whole_match=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", always=True),
    SecretDetector("hex", r"[0-9a-f]{24,}", always=True),
)

# Well-known token prefixes, web tokens, bearer tokens, passwords in URLs and PEM private keys.
EXTRA_DETECTORS = (
    SecretDetector(
        "vendor", r"(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"
    ),
    SecretDetector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretDetector("bearer", r"Bearer\x20([A-Za-z0-9+/_.=-]{20,})", group=1),
    SecretDetector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    SecretDetector(
        "pem", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{64,}+)(?=-----END)", group=1
    ),
)

# Words by which made-up values give themselves away.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|password|redacted|your|xxxx"
)
_MIN_BITS_PER_CHARACTER = 2.5


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    kinds: Sequence[SecretDetector] = BASE_DETECTORS + EXTRA_DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Find the secrets of every document, each with a verdict from its spread over the corpus.

    A candidate is an ``example`` if ``example_owners`` owners hold it, or if several do in
    ``example_repositories`` repositories. Otherwise it is a ``placeholder`` if it does not look
    random, ``live`` if a single owner holds it, and ``shared`` if a few do.

    A null or empty text has no spans. Null is one owner or repository like any other, so repeated
    rows change no count. Further columns and empty tables follow the rules of the package.

    Args:
        docs: The documents.
        owner: The column that names who published a document.
        repository: The column that names its repository, within that owner.
        kinds: What to look for.
        example_owners: See above.
        example_repositories: See above.

    Returns:
        ``doc_id``, ``spans`` and ``document``. A span has ``start`` and an exclusive ``end`` in
        code points, ``kind``, ``verdict``, ``n_owners`` and ``n_repositories``. It covers the
        value, and for an assignment also its name; the verdict is that of the value alone. Spans
        are ordered by start, and then as ``kinds`` are.
    """
    documents = with_doc_key(docs, owner=col(owner), repository=col(repository))
    owners = col("n_owners")
    repositories = col("n_repositories")
    copied = (owners >= example_owners) | (
        (owners > 1) & (repositories >= example_repositories)
    )
    verdict = (
        when(copied, "example")
        .when(~col("looks_random"), "placeholder")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    with scratch_tables(docs.sparkSession) as store:
        candidates = store(_extract_candidates(documents, kinds))
        judged = join_lookup(
            candidates, _aggregate_ownership(candidates), ["digest"]
        ).withColumns(
            {
                "verdict": verdict,
                "kind": _lookup_by_detector([kind.name for kind in kinds]),
            }
        )
        span = struct("start", "end", "kind", "verdict", "n_owners", "n_repositories")
        ordered = sort_array(
            collect_list(struct("start", "kind_no", span.alias("span")))
        )
        harmless = col("verdict").isin("example", "placeholder")
        found = materialize(
            judged.filter(
                _lookup_by_detector([kind.always for kind in kinds]) | ~harmless
            )
            .groupBy(*DOC_KEY)
            .agg(ordered["span"].alias("spans"))
        )
    return documents.join(found, DOC_KEY, "left").select(
        "doc_id", coalesce("spans", array()).alias("spans"), "document"
    )


def _extract_candidates(
    documents: DataFrame, kinds: Sequence[SecretDetector]
) -> DataFrame:
    """One row per candidate. Its end is the length of all gaps and matches up to its own."""
    secret = col("secret")
    matches = concat(
        *(_find_matches(col("text"), kind, no) for no, kind in enumerate(kinds))
    )
    hashed = documents.select(
        *DOC_KEY, "owner", "repository", inline(matches)
    ).withColumns(
        {
            "length": length(secret),
            "digest": unhex(sha2(secret, 256)),
            "looks_random": (_entropy(secret) >= _MIN_BITS_PER_CHARACTER)
            & ~secret.rlike(_PLACEHOLDER_PATTERN),
        }
    )
    end = F.sum("advance").over(
        Window.partitionBy(*DOC_KEY, "kind_no").orderBy("match_no")
    )
    return (
        hashed.drop("secret")
        .distinct()
        .withColumns({"start": end - col("covered"), "end": end})
        .filter(
            col("length") >= _lookup_by_detector([kind.min_length for kind in kinds])
        )
        .drop("advance", "match_no", "length", "covered")
    )


def _find_matches(text: Column, kind: SecretDetector, number: int) -> Column:
    """A kind's matches in order, each with how far it ends beyond the end of the one before."""
    parts = arrays_zip(
        split(text, kind.pattern).alias("gap"),
        regexp_extract_all(text, lit(kind.pattern), 0).alias("match"),
        regexp_extract_all(text, lit(kind.pattern), kind.group).alias("secret"),
    )
    described = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part, at: struct(
            lit(number).alias("kind_no"),
            at.alias("match_no"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match" if kind.whole_match else "secret"]).alias("covered"),
            part["secret"].alias("secret"),
        ),
    )
    return when(text.rlike(kind.pattern), described).otherwise(array())


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """The distinct owners and repositories of each digest, combined step by step."""
    holders = candidates.select("digest", "owner", "repository").distinct()
    per_owner = holders.groupBy("digest", "owner").count()
    return per_owner.groupBy("digest").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _entropy(value: Column) -> Column:
    """The Shannon entropy of a string's characters, in bits per character."""
    shares = transform(
        array_distinct(regexp_extract_all(value, lit("(?s)."), 0)),
        lambda character: 1 - length(replace(value, character)) / length(value),
    )
    return aggregate(shares, lit(0.0), lambda bits, share: bits - share * log2(share))


def _lookup_by_detector(values: list) -> Column:
    return lit(values)[col("kind_no")]
