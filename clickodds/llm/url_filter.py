"""Match URLs against large rule lists without evaluating every rule on every URL.

Each rule is indexed by one of its required literal tokens: the one that occurs in the fewest URLs
of the corpus. An equi-join on a URL's tokens then yields a small set of candidate rules, and only
their regular expressions are evaluated.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    struct,
    transform,
    translate,
    xxhash64,
)

from clickodds.llm.tables import materialize
from clickodds.llm.url_rules import ALLOW, RULE_SCHEMA, TOKEN_PATTERN, Rule
from clickodds.operators.skew import get_shuffle_partitions
from clickodds.sources.literals import create_local_df

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 96

# Added to every URL's tokens. Rules with no required token are indexed by it.
MATCH_ALL_TOKEN = ""


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return create_local_df(spark, rules, RULE_SCHEMA)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, deciding `rule`, `rule_kind` and `verdict`.

    The host runs from the first "://" to "/", "?", "#" or the end, with A-Z lowercased. The path
    runs from there to "?" or "#". A URL that is null or has no "://" has an empty host and path.
    If no rule matches, `rule` is null and the verdict is `default`. Priority ties are broken in
    favour of allow, then by rule name. Long URLs are not truncated, and duplicate rows and rows with
    a null id each get a result. Other columns are ignored, and an empty input returns no rows.
    """
    urls = _parse_urls(pages)
    url_tokens = urls.select(
        "page", explode(_tokenize_url(col("page.address"))).alias("token")
    )
    index = index_rules(rules, url_tokens)
    precedence = struct((-col("priority")).alias("rank"), "verdict", "name", "kind")
    best_matches = (
        _join_candidate_rules(url_tokens, index, max_broadcast_bytes)
        .filter(regexp_like("page.address", "regex"))
        .groupBy("page")
        .agg(F.min(precedence).alias("best"))
    )
    return urls.join(best_matches, "page", "left").select(
        "page.page_id",
        "host",
        "path",
        col("best.name").alias("rule"),
        col("best.kind").alias("rule_kind"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest `token`, dropping rules that require a token no URL has."""
    token_counts = url_tokens.groupBy("token").count()
    rarest_token = F.min(struct(coalesce("count", lit(0)).alias("urls"), "token"))
    index = (
        rules.withColumn("token", explode(array_append("tokens", MATCH_ALL_TOKEN)))
        .join(token_counts, "token", "left")
        .groupBy("name", "kind", "verdict", "priority", "regex")
        .agg(rarest_token.alias("rarest"))
        .select("name", "kind", "verdict", "priority", "regex", "rarest.*")
    )
    return materialize(index.filter("urls > 0"), "url-rules")


def _parse_urls(pages: DataFrame) -> DataFrame:
    def extract_part(group: int) -> Column:
        url = coalesce(col("url"), lit(""))
        return regexp_extract(url, r"(?s)://([^/?#]*)([^?#]*)(.*)", group)

    host = translate(extract_part(1), string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.select("page_id", host, extract_part(2), extract_part(3)).toDF(
        "page_id", "host", "path", "rest"
    )
    page_key = struct("page_id", concat("host", "path", "rest").alias("address"))
    return parsed_df.select(page_key.alias("page"), "host", "path")


def _tokenize_url(address: Column) -> Column:
    tokens = transform(
        regexp_extract_all(address, lit(TOKEN_PATTERN), 0), lambda t: lower(t)
    )
    return array_union(tokens, array(lit(MATCH_ALL_TOKEN)))


def _join_candidate_rules(
    url_tokens: DataFrame, index: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Join URLs to the rules indexed by their tokens."""
    row_bytes = octet_length(concat("name", "regex", "token")) + ROW_OVERHEAD_BYTES
    if (index.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return url_tokens.join(broadcast(index), "token")

    # Common tokens such as "com" skew the join. Salt the key and replicate rules per salt in use.
    salt = pmod(xxhash64("page"), lit(get_shuffle_partitions(index.sparkSession)))
    salted_tokens = url_tokens.withColumn("salt", salt)
    replicated_rules = (
        salted_tokens.select("token", "salt").distinct().join(index, "token")
    )
    return salted_tokens.join(replicated_rules, ["token", "salt"])
