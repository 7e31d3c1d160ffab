"""Detect credentials and classify them by ownership, using only DataFrame operations.

An example key from a tutorial appears in the repositories of many owners, whereas a leaked key is
confined to the owner who leaked it. Each candidate is therefore hashed, and distinct repositories
and owners are counted per hash across the corpus. The scan emits only hashes and offsets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from clickodds.llm import corpus
from clickodds.llm.tables import skew_join, materialize


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. The secret is capture `group`, which must end the match.

    The regex runs only on texts that contain one of the `clues` substrings. Matches of a pattern
    that is not `certain` are reported only if their owner count classifies them as live.
    """

    name: str
    pattern: str
    min_length: int
    group: int = 0
    clues: tuple[str, ...] = ("",)
    certain: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
        clues=(":", "="),
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=18, clues=("AKIA",)),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_length=16),
    # A long string mixing digits, lowercase and uppercase letters, like most API tokens.
    SecretPattern(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        min_length=20,
        clues=tuple("0123456789"),
        certain=False,
    ),
)

MIN_EXAMPLE_OWNERS = 3
MASK = "<SECRET>"


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "source",
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, sorted by start, then by `SECRET_PATTERNS` order.

    Each secret has its `kind`, `start` and `end` in code points, the number of `repositories` and
    `owners` containing its value, whether its pattern is `certain`, and whether it is `live` (has
    fewer than `min_example_owners` owners). `match_start` is the start of the full match, which for
    an assignment is the name rather than the value. `repository_col` holds "owner/name"; a value
    without a slash is treated as the owner, and all nulls count as one owner.

    Null or empty texts have no secrets, and long texts are scanned in full. Duplicate rows and rows
    with a null id each get a result, other columns are ignored, and an empty corpus yields no rows.
    """
    fields = [
        "start",
        "kind_order",
        "kind",
        "end",
        "certain",
        "repositories",
        "owners",
        "live",
    ]
    secrets_by_doc = (
        _classify_candidates(docs, repository_col, min_example_owners)
        .groupBy("identity")
        .agg(sort_array(collect_set(struct(*fields, "match_start"))).alias("secrets"))
    )
    joined = docs.select(corpus.row_identity()).join(secrets_by_doc, "identity", "left")
    return joined.select(
        "identity.doc_id", coalesce("secrets", array()).alias("secrets")
    )


def mask_live_secrets(
    docs: DataFrame,
    repository_col: str = "source",
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
) -> DataFrame:
    """Return all rows of `docs`, replacing each live secret (see `scan_secrets`) with `MASK`.

    Overlapping secrets share one mask. Widely copied examples and null texts are left unchanged.
    """
    preceding_rows = _window_by_start().rowsBetween(Window.unboundedPreceding, -1)
    gap = when(col("start") >= col("clear_from"), struct("clear_from", "start"))
    gaps_by_doc = (
        _classify_candidates(docs, repository_col, min_example_owners)
        .filter("live")
        .withColumn("clear_from", coalesce(F.max("end").over(preceding_rows), lit(0)))
        .groupBy("identity")
        .agg(
            sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("last_end")
        )
    )
    text = col("row.text")
    unmasked_parts = transform(
        "gaps", lambda g: substr(text, g.clear_from + 1, g.start - g.clear_from)
    )
    masked_text = array_join(
        array_append(unmasked_parts, substr(text, col("last_end") + 1)), MASK
    )
    return corpus.unpack_rows_with_text(
        corpus.pack_rows(docs).join(gaps_by_doc, "identity", "left"), masked_text
    )


def aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count `occurrences`, distinct `repositories` and distinct `owners` per `secret_hash`.

    The aggregation runs in stages so that no task receives all the raw rows of a hot hash.
    """
    occurrences = F.sum("occurrences").alias("occurrences")
    return (
        candidates.groupBy("secret_hash", "repository")
        .agg(count("*").alias("occurrences"))
        .groupBy("secret_hash", substring_index("repository", "/", 1))
        .agg(occurrences, count("*").alias("repositories"))
        .groupBy("secret_hash")
        .agg(
            occurrences,
            F.sum("repositories").alias("repositories"),
            count("*").alias("owners"),
        )
    )


def find_candidates(docs: DataFrame, repository_col: str) -> DataFrame:
    """Return one row per match that meets the minimum length, with its offsets and value hash."""
    texts = docs.select(
        corpus.row_identity(),
        col(repository_col).cast("string").alias("repository"),
        corpus.text(),
    )
    scanned = texts.select(
        "*", *(_extract_matches(rule).alias(rule.name) for rule in SECRET_PATTERNS)
    )
    matches = posexplode(
        concat(*(_describe_matches(i, rule) for i, rule in enumerate(SECRET_PATTERNS)))
    )
    cumulative_window = Window.partitionBy("identity", "repository", "kind").orderBy(
        "pos"
    )
    return (
        scanned.select("identity", "repository", matches)
        .select("identity", "repository", "pos", "col.*")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .filter("long_enough")
        .drop("pos", "advance", "length", "match_length", "long_enough")
    )


def _classify_candidates(
    docs: DataFrame, repository_col: str, min_example_owners: int
) -> DataFrame:
    candidates = materialize(find_candidates(docs, repository_col), "secret-candidates")
    ownership = materialize(aggregate_ownership(candidates), "secret-owners")
    max_certain_end = F.max(when(col("certain"), col("end")).otherwise(0)).over(
        _window_by_start()
    )
    return (
        skew_join(candidates, ownership, "secret_hash", "occurrences")
        .withColumn("live", col("owners") < min_example_owners)
        .withColumn("covered", col("end") <= max_certain_end)
        .filter("certain OR (live AND NOT covered)")
    )


def _window_by_start():
    return Window.partitionBy("identity").orderBy("start")


def _extract_matches(rule: SecretPattern) -> Column:
    passes_prefilter = array_max(
        array(*(col("text").contains(keyword) for keyword in rule.clues))
    )
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    return when(passes_prefilter, matches).otherwise(array())


def _describe_matches(rule_index: int, rule: SecretPattern) -> Column:
    """Build a struct per match; `advance` is the code points from the previous match's end to its end."""

    def to_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return struct(
            lit(rule_index).alias("kind_order"),
            lit(rule.name).alias("kind"),
            lit(rule.certain).alias("certain"),
            (length(gap) + length(match)).alias("advance"),
            length(value).alias("length"),
            length(match).alias("match_length"),
            (length(value) >= rule.min_length).alias("long_enough"),
            sha2(value, 256).alias("secret_hash"),
        )

    num_matches = size(rule.name)
    gaps = F.slice(split("text", rule.pattern), 1, num_matches)
    return when(num_matches > 0, zip_with(rule.name, gaps, to_match_struct)).otherwise(
        array()
    )
