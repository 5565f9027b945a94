"""URL filtering against site rules and a blocklist, using only DataFrame operations.

Rules and blocklisted URLs become keys in one lookup table, which may be far too large to broadcast. A size-bounded
blocked Bloom filter (Putze, Sanders and Singler, 2007) is broadcast instead. Each URL probes it with a few
candidate keys, and only possible hits reach the exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.files import unique_name
from dimloom.llm.bloom import MAX_BLOCKS, BlockedBloom
from dimloom.llm.frames import index_range
from dimloom.workspace import broadcast_if_small, fits_broadcast, materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

# Query parameters that only track where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no host."""
    return F.coalesce(
        F.translate(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), _UPPER, _LOWER),
        F.lit(""),
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no host component."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, `www.`, default ports, repeated and trailing slashes, tracking parameters and
    the fragment. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(extract_path(url), r"/\.?(?=/|$)", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def _page_key(url: Column) -> Column:
    # Hosts never contain `#`, so this prefix avoids collisions with any rule key that can match.
    return F.concat(F.lit("#"), canonicalise_url(url))


class UrlFilter:
    """Lookup index over site `rules` (`host`, `path`, `verdict`) and a `blocklist` with a `url` column.

    A rule matches its host and all subdomains by path prefix (a null path matches any path). The longest rule takes
    precedence; ties prefer block rules, then the last key in sort order. If no rule matches, a URL is blocked when its
    canonical form is blocklisted. Rules without a host or verdict and blocklist URLs without a host are ignored.
    """

    def __init__(
        self,
        rules: DataFrame,
        blocklist: DataFrame | None = None,
        max_blocks: int = MAX_BLOCKS,
    ):
        host = F.translate("host", _UPPER, _LOWER)
        path = F.coalesce("path", F.lit(""))
        rules = rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        entries = rules.select(
            F.concat(host, path).alias("key"), F.lit(True).alias("is_rule"), "verdict"
        )
        if blocklist is not None:
            entries = entries.union(
                blocklist.select(_page_key(F.col("url")), F.lit(False), F.lit(BLOCK))
            )
        self._entries = materialize(entries.dropna().distinct(), "url_list")
        self._bloom = BlockedBloom(self._entries, self._entries.count(), max_blocks)
        max_labels, path_lengths = rules.agg(
            F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length(path))
        ).first()
        self._most_labels = max_labels or 0
        self._path_lengths = sorted(path_lengths)

    def matches(self, pages: DataFrame) -> DataFrame:
        """Return `rule`, `verdict` and `listed` for each distinct `url` that matches a rule or the blocklist."""
        url = F.col("url").cast("string")
        parsed = pages.select(
            url, extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        # Broad rules like `com/` match much of a crawl. Join rules and the large blocklist separately to avoid shuffling those hits by key.
        rule_hits = self._hits(
            parsed, F.explode(self._rule_keys()), self._entries.where(F.col("is_rule"))
        )
        blocklist_hits = self._hits(
            parsed, _page_key(url), self._entries.where(~F.col("is_rule"))
        )
        hits = rule_hits.unionByName(blocklist_hits)
        best_match = F.max(
            F.struct("is_rule", F.length("key").alias("length"), "verdict", "key")
        )
        return hits.groupBy("url").agg(
            F.when(best_match["is_rule"], best_match["key"]).alias("rule"),
            best_match["verdict"].alias("verdict"),
            F.bool_or(~F.col("is_rule")).alias("listed"),
        )

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add `host`, `path`, the applied `rule` (or null), `verdict` and `listed` based on each row's `url`.

        A null URL, or one without `://`, has an empty host and path and is allowed. Preserves all rows.
        """
        url = F.col("url").cast("string")
        join_key = unique_name("url")
        matches = broadcast_if_small(
            materialize(self.matches(pages), "url_matches")
        ).withColumnRenamed("url", join_key)
        parsed = pages.drop("rule", "verdict", "listed").withColumns(
            {"host": extract_host(url), "path": extract_path(url)}
        )
        defaults = {
            "verdict": F.coalesce("verdict", F.lit(ALLOW)),
            "listed": F.coalesce("listed", F.lit(False)),
        }
        return (
            parsed.join(matches, url == F.col(join_key), "left")
            .drop(join_key)
            .withColumns(defaults)
        )

    def _hits(
        self, parsed: DataFrame, join_key: Column, entries: DataFrame
    ) -> DataFrame:
        """Prefilter URLs with the Bloom filter, then join them to `entries` on `join_key`."""
        lookup = (
            F.broadcast(entries)
            if fits_broadcast(entries)
            else entries.hint("shuffle_hash")
        )
        return self._bloom.possible_hits(
            parsed.select("url", join_key.alias("key"))
        ).join(lookup, "key")

    def _rule_keys(self) -> Column:
        """Build candidate keys from each host suffix and path prefix, limited by the lengths used in the rules."""
        label_indices = index_range(
            F.least(F.size(F.split("host", r"\.")), F.lit(self._most_labels))
        )
        host_suffixes = F.transform(
            label_indices,
            lambda i: F.call_function(
                "substring_index", F.col("host"), F.lit("."), -i - 1
            ),
        )
        prefix_lengths = F.filter(
            F.lit(self._path_lengths).cast("array<int>"),
            lambda length: length <= F.length("path"),
        )
        return F.flatten(
            F.transform(
                host_suffixes,
                lambda host: F.transform(
                    prefix_lengths,
                    lambda length: F.concat(host, F.left("path", length)),
                ),
            )
        )
