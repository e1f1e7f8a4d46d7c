"""Judge urls by host and path rules with cascades of Bloom filters.

A rule is a host and a path, such as `example.com/de/`. It fits its host and all subdomains if the
url's path starts with the rule's; the longest fitting rule decides. Every key a url could match
(each parent host with each leading part of the path) is looked up in a cascade: the first filter
holds the listed keys, the second what the first wrongly accepts among all keys of the corpus, the
third what the second wrongly accepts among the listed keys, and so on until nothing is wrong.
Lookups need no join and are exact for the corpus the cascade was built over.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from llm.components import stored

#: The wrongly accepted share of every filter but the first.
LATER_RATE = 0.5


def url_host(url: Column) -> Column:
    """The host between the first `://` and `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """The parent hosts of at most `labels` labels, each with the leading parts of the path of at most `depth` slashes.

    Every part ends with a slash. Longer keys can't be rules that have no more labels and slashes.
    """
    names = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), ".")
    )
    steps = F.split(path, "/", depth + 1)
    # A path of n slashes has n leading parts; without any there is no key.
    paths = F.transform(
        F.slice(F.sequence(F.lit(0), F.size(steps)), 2, F.size(steps) - 1),
        lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


#: Bits kept in a byte of a filter: seven make an ASCII character, which Spark reads as a number.
BYTE_BITS = 7


@dataclass(frozen=True)
class BloomFilter:
    """Bits packed into bytes; a key sets `hashes` of them. Each depth hashes in its own way."""

    packed: bytes
    hashes: int
    depth: int

    def accepts(self, key: Column) -> Column:
        packed = F.lit(self.packed)  # a single value in the plan, however many keys there are
        byte = lambda place: F.substring(packed, F.floor(place / BYTE_BITS).cast("int") + 1, 1)
        tests = [
            F.getbit(F.ascii(byte(place).cast("string")), F.pmod(place, F.lit(BYTE_BITS)).cast("int")) == 1
            for place in _places(key, len(self.packed) * BYTE_BITS, self.hashes, self.depth)
        ]
        return all_hold(tests)


def all_hold(tests: list[Column]) -> Column:
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def _places(key: Column, bits: int, hashes: int, depth: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(depth), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def build_filter(keys: DataFrame, count: int, rate: float, max_bytes: int, depth: int = 0) -> BloomFilter:
    """A filter of the one column of `keys` that wrongly accepts about `rate` of other keys."""
    size = math.ceil(max(1, count) * math.log(1 / rate) / math.log(2) ** 2 / BYTE_BITS)
    if size > max_bytes:
        raise ValueError(f"a filter of {count} keys takes {size} bytes, more than {max_bytes}")
    hashes = max(1, round(math.log2(1 / rate)))
    place = F.explode(F.array(*_places(F.col(keys.columns[0]), size * BYTE_BITS, hashes, depth)))
    set_bits = (
        keys.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / BYTE_BITS).alias("byte"))
        .agg(F.bit_or(F.expr(f"shiftleft(1, cast(pmod(place, {BYTE_BITS}) AS int))")).alias("bits"))
        .toArrow()  # at most max_bytes rows
    )
    packed = np.zeros(size, np.uint8)
    packed[set_bits["byte"].to_numpy()] = set_bits["bits"].to_numpy()
    return BloomFilter(packed.tobytes(), hashes, depth)


@dataclass(frozen=True)
class FilterCascade:
    levels: list[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Whether the key is listed; exact for listed keys and all keys of the universe."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels), 0, -1):
            # Refused by an odd level: not listed. Refused by an even level: listed.
            listed = F.when(self.levels[depth - 1].accepts(key), listed).otherwise(F.lit(depth % 2 == 0))
        return listed


def build_cascade(listed: DataFrame, urls: DataFrame, keys: str = "keys", max_bytes: int = 64 << 20) -> FilterCascade:
    """A cascade for the one column of `listed` over the arrays of keys in `urls`.

    An empty list gives an empty cascade, which holds nothing. Each filter is sized by its number
    of keys and refused above `max_bytes`; the first wrongly accepts so few that the second is no
    larger, however large the universe is.
    """
    name = listed.columns[0]
    listed = listed.where(F.col(name).isNotNull()).distinct()
    count = listed.count()
    if not count:
        return FilterCascade([])
    universe = urls.select(F.explode(keys).alias(name))
    size = universe.agg(F.approx_count_distinct(name)).first()[0]
    levels = [build_filter(listed, count, min(LATER_RATE, count / max(1, size)), max_bytes)]
    inside = stored(listed, "listed")
    # The keys are tested within their arrays, so only wrongly accepted ones become rows.
    accepted = urls.select(F.explode(F.filter(keys, levels[0].accepts)).alias(name)).distinct()
    wrong = stored(accepted.join(inside, name, "left_anti"), "wrong")
    while count := wrong.count():
        levels.append(build_filter(wrong, count, LATER_RATE, max_bytes, len(levels)))
        inside, wrong = wrong, stored(inside.where(levels[-1].accepts(F.col(name))), "wrong")
    return FilterCascade(levels)


def judge_urls(pages: DataFrame, blocked: list[str], allowed: list[str], url: str = "url") -> DataFrame:
    """Add host, path, rule (the longest that fits, else NULL) and verdict (allow or block).

    Rules end with a slash. A url without a fitting rule is allowed, as are NULL urls and texts
    without `://`, whose host and path are empty. Columns of these names are replaced.
    """
    if wrong := [rule for rule in [*blocked, *allowed] if not rule.endswith("/")]:
        raise ValueError(f"rules have to end with a slash: {wrong}")
    spark: SparkSession = pages.sparkSession
    keyed = (
        pages.drop("host", "path", "rule", "verdict")
        .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    )
    labels = max((rule.partition("/")[0].count(".") + 1 for rule in [*blocked, *allowed]), default=1)
    depth = max((rule.count("/") for rule in [*blocked, *allowed]), default=1)
    candidates = url_keys(F.col("host"), F.col("path"), labels, depth)
    keys = keyed.select(candidates.alias("keys"))
    lists = [spark.createDataFrame([(rule,) for rule in rules], "key string") for rules in (blocked, allowed)]
    blocks, allows = (build_cascade(rules, keys) for rules in lists)
    fitting = F.filter(candidates, lambda key: blocks.holds(key) | allows.holds(key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("size"), key.alias("key"))))
    return keyed.withColumn("rule", longest["key"]).withColumn(
        "verdict", F.when(blocks.holds(F.col("rule")), "block").otherwise("allow")
    )
