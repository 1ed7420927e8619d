"""Allowing and blocking web pages by their URLs, with Spark expressions only.

Path rules come first. All other pages are judged by a list of blocked domains,
kept as a cascade of Bloom filters: the first holds the listed domains, the second
those unlisted domains of the corpus that the first takes for listed, the third the
listed ones that the second takes for those, and so on until none is left. For
every domain of the corpus the answer is then exact, and pages are judged where
they are read, without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.session import materialize

# Listed domains that one cascade encodes (about 3 MB of bits); a longer list takes several, one pass each.
CASCADE_KEYS = 1_000_000
_SEGMENT_BITS = 32_768
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: str, path: str, rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits, or null."""
    fits = lambda r: ((F.col(host) == r.host) | F.col(host).endswith(f".{r.host}")) & F.col(path).startswith(r.path)
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in longest_first], F.lit(None).cast("string"))


def domains(host: str) -> Column:
    """A host and all domains above it: ``a.b.org`` gives ``a.b.org``, ``b.org`` and ``org``."""
    labels = F.split(F.col(host), r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


@dataclass(frozen=True)
class BloomFilter:
    """``bits`` in bytes, lowest bit first, with ``hashes`` positions per key; ``level`` makes the hashes differ."""

    bits: bytes
    hashes: int
    level: int

    @staticmethod
    def position(key: Column, level: int, i: int | Column, n_bits: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(level), i if isinstance(i, Column) else F.lit(i)), F.lit(n_bits))

    @classmethod
    def build(cls, keys: DataFrame, n_keys: int, false_rate: float, level: int) -> BloomFilter:
        """Fill the filter from the column ``key``. Its bits are set by aggregation; only finished segments are collected."""
        hashes = max(1, round(-math.log2(false_rate)))
        n_segments = math.ceil(max(64, 1.45 * n_keys * -math.log2(false_rate)) / _SEGMENT_BITS)
        n_bits = n_segments * _SEGMENT_BITS if n_segments > 1 else 64 * math.ceil(max(1, 1.45 * n_keys * -math.log2(false_rate) / 64))
        nth = F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("i")
        at = keys.select("key", nth).select(cls.position(F.col("key"), level, F.col("i"), n_bits).alias("at"))
        segments = at.groupBy(F.expr(f"at div {_SEGMENT_BITS}").alias("segment")).agg(F.bitmap_construct_agg(F.col("at") % _SEGMENT_BITS).alias("bits"))
        found = {r.segment: bytes(r.bits) for r in segments.collect()}
        empty = bytes(_SEGMENT_BITS // 8)
        return cls(b"".join(found.get(i, empty) for i in range(n_segments))[: n_bits // 8], hashes, level)

    def holds(self, key: Column) -> Column:
        """Whether all of the key's bits are set."""
        bits, answer = F.lit(self.bits), F.lit(True)
        for i in range(self.hashes):
            at = self.position(key, self.level, i, 8 * len(self.bits))
            byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            answer = answer & (byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), (at % 8).cast("int") + 1)) != 0)
        return answer


@dataclass(frozen=True)
class FilterCascade:
    """Alternating filters that together tell listed keys from all others of the universe they were built for."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, keys: DataFrame) -> FilterCascade:
        """``keys`` is the whole universe: distinct ``key`` with a boolean ``listed``."""
        held, others = keys.where("listed"), keys.where("not listed")
        n_held, n_others, levels = held.count(), others.count(), []
        while n_held:
            # The first filter lets through about as many others as there are listed keys; the next ones halve.
            rate = min(0.5, n_held / (math.sqrt(2) * max(n_others, 1))) if not levels else 0.5
            levels.append(BloomFilter.build(held, n_held, rate, len(levels)))
            held, others = others.where(levels[-1].holds(F.col("key"))), held
            n_held, n_others = held.count(), n_held
        return cls(tuple(levels))

    def lists(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the number of filters in a row that hold it is odd."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.holds(key) & ~answer
        return answer


def judge_pages(pages: DataFrame, blocked: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every page.

    The longest fitting rule decides. Without one, a page is blocked if its host or a domain above
    it is in ``blocked`` (column ``domain``, compared in lower case; null entries are ignored).
    A null URL, or one without ``://``, has an empty host and path and is allowed. Repeated rows
    are judged alike.
    """
    pages = pages.select(F.col(key).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    universe = pages.select("host").distinct().select(F.explode(domains("host")).alias("key")).distinct()
    listed = blocked.select(F.lower("domain").alias("key")).where("key != ''").distinct().withColumn("listed", F.lit(True))
    keys = materialize(universe.join(listed, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")))
    n_cascades = 1 + keys.where("listed").count() // CASCADE_KEYS
    own = lambda k: F.pmod(F.xxhash64(k, F.lit("cascade")), F.lit(n_cascades))
    judged = pages.withColumn("listed", F.lit(False))
    for i in range(n_cascades):
        cascade = FilterCascade.build(keys.where(own(F.col("key")) == i))
        judged = judged.withColumn("listed", F.col("listed") | F.exists(domains("host"), lambda k: (own(k) == i) & cascade.lists(k)))
        if i + 1 < n_cascades:
            judged = materialize(judged)
    return judged.select(
        "page_id",
        "host",
        "path",
        matching_rule("host", "path", rules, lambda r: r.name).alias("rule"),
        F.coalesce(matching_rule("host", "path", rules, lambda r: r.verdict), F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )
