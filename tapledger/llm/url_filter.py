"""URL filtering with a small rule set and a blocklist of any size.

The blocklist is broadcast as a Bloom filter, which rules out nearly all URLs during the scan. Only candidate
matches are shuffled for an exact hash join with the blocklist, which removes the false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, BlockedBloomFilter
from tapledger.llm.corpus import ascii_lower, null_as_empty
from tapledger.plans.joins import lookup_join
from tapledger.plans.lineage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(null_as_empty(url), _HOST_PATH_QUERY, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(null_as_empty(url), _HOST_PATH_QUERY, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, ``www.``, default port, fragment, tracking parameters and redundant slashes, and
    sorts the remaining query parameters.
    """
    url = F.btrim(url, F.lit(" \t\r\n"))
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(extract_path(url), "/(?=/|$)", "")
    parameters = F.split(F.regexp_extract(url, _HOST_PATH_QUERY, 3), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return F.when(
        host != "", F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``struct(rule, verdict)`` for the longest matching rule, or null. Block rules take precedence on ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"the verdict of a rule is {ALLOW} or {BLOCK}")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    bits_per_key: int = BITS_PER_KEY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``(page_id, url, host, path, listed, rule, verdict)`` for each row of ``pages``.

    ``listed`` is true if the URL matches a ``url`` in ``blocklist`` after both are canonicalized. The longest
    matching rule determines the verdict; if none matches, listed URLs are blocked and the rest are allowed. The
    Bloom filter size affects only performance.

    A URL that is null or has no ``://`` has an empty host and path and is never listed. URLs may be of any length.
    Duplicate pages are preserved, the blocklist is deduplicated, and other columns are ignored. Either input may be
    empty.
    """
    blocked_urls = materialize(
        blocklist.select(canonicalize_url(F.col("url")).alias("canonical"))
        .distinct()
        .dropna()
    )
    bloom = BlockedBloomFilter(blocked_urls, bits_per_key, max_filter_bytes)
    urls = pages.select(
        "page_id", "url", canonicalize_url(F.col("url")).alias("canonical")
    )
    probed = bloom.probe(urls, "canonical", "possible")

    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    candidates = lookup_join(probed.filter("possible"), blocklist_lookup, ["canonical"])
    parsed_urls = candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        F.col("listed").isNotNull().alias("listed"),
    )
    matched_rule = match_longest_rule(F.col("host"), F.col("path"), rules)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return parsed_urls.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], blocklist_verdict),
        }
    )
