"""Allow and block rules and a list of blocked addresses, found through a blocked Bloom filter.

A rule names a host and the start of a path; it fits that host, its subdomains
and every path that starts so. A listed address blocks just that address, however
it is written. Addresses are cut into the host and path starts that a rule
could name, and brought to one canonical form. A Bloom filter of all rules and
listed addresses, kept as 64-bit blocks, discards almost all of these; an exact
hash join with the list removes the filter's false positives.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has a slot of 64 bits for so many entries, and passes under 2 % of keys that aren't listed.
SLOT_ENTRIES = 4
PROBES = 4
#: A filter of at most so many slots (about 20 MB) is sent to all tasks; a larger one is joined as Spark sees fit.
SENT_SLOTS = 1 << 20


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: str) -> Column:
    """One form for all ways to write an address: host, path and query, without scheme, port of the scheme and fragment."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^[^@]*@", ""), r"\.?(:(80|443)?)?$", "")
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1), F.lit(""))
    path = path_of(url)
    return F.concat(host, F.when(path == "", "/").otherwise(path), query)


def _hosts(host: Column, most: Column) -> Column:
    """The host and the domains above it, of at most ``most`` labels."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.least(n, most)), lambda k: F.array_join(F.slice(labels, n - k + 1, k), "."))


def _paths(path: Column, most: Column) -> Column:
    """The starts of the path that end in a slash, of at most ``most`` slashes; without one, the empty start."""
    parts = F.split(path, "/")
    n = F.least(F.size(parts) - 1, most)
    return F.transform(
        F.sequence(F.lit(0), n), lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.when(k > 0, "/").otherwise(""))
    )


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(slots)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its slot's block."""
    draw = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(PROBES)]
    return reduce(lambda a, b: a.bitwiseOR(b), (F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places))


def filter_of(entries: DataFrame, slots: int) -> DataFrame:
    """The blocks of the filter for the column ``key``: ``slot`` and ``block``."""
    return entries.groupBy(_slot(F.col("key"), slots).alias("slot")).agg(F.bit_or(_bits(F.col("key"))).alias("block"))


def passed(keys: DataFrame, bloom: DataFrame, slots: int) -> DataFrame:
    """The rows of ``keys`` whose ``key`` may be listed."""
    probed = keys.withColumn("slot", _slot(F.col("key"), slots)).withColumn("bits", _bits(F.col("key")))
    blocks = F.broadcast(bloom) if slots <= SENT_SLOTS else bloom
    possible = probed.join(blocks, "slot").filter(F.col("block").bitwiseAND(F.col("bits")) == F.col("bits"))
    return possible.drop("slot", "bits", "block")


def judge_urls(
    urls: DataFrame, rules: DataFrame, blocked: DataFrame | None = None, url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """The rule and verdict for every distinct address: ``url_col``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` (starting with a slash, or empty) and
    ``verdict``. Of several rules that fit, the longest wins, then the one with
    the longer host, then a block. ``rule`` is host and path together. Where no
    rule fits it is null; then addresses in the column ``url`` of ``blocked`` are
    blocked and the verdict on others is ``otherwise``. Addresses that are null
    or have no ``://`` have an empty host and path, which nothing fits.

    Duplicates are judged once; join the result to a table on ``url_col``
    with nulls equal. An empty list or table is no special case.
    """
    entries = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.concat("host", F.lit("\n"), F.regexp_extract("path", r"(?s)^(.*/)?", 1)).alias("key"),
    )
    labels, slashes = entries.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1)),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0)),
    ).first()
    if blocked is not None:
        listed = blocked.filter(host_of("url") != "").select(canonical("url").alias("key")).distinct()
        entries = entries.unionByName(listed, allowMissingColumns=True)
    slots = entries.count() // SLOT_ENTRIES + 1

    cut = urls.select(F.col(url_col).alias("url")).distinct().select(
        "url", host_of("url").alias("host"), path_of("url").alias("path"), canonical("url").alias("canonical")
    )
    starts = cut.withColumn("above", F.explode(_hosts(F.col("host"), F.lit(labels))))
    named = F.transform(_paths(F.col("path"), F.lit(slashes)), lambda p: F.concat(F.col("above"), F.lit("\n"), p))
    own = F.when((F.col("above") == F.col("host")) & (F.col("host") != ""), F.array("canonical")).otherwise(F.array().cast("array<string>"))
    keys = starts.select("url", "path", F.explode(F.concat(named, own)).alias("key"))
    fitting = passed(keys, filter_of(entries, slots), slots).join(entries, "key").filter(
        F.col("rule_host").isNull() | F.startswith("path", "rule_path")
    )
    rule = F.concat("rule_host", "rule_path")
    order = F.when(F.col("rule_host").isNotNull(), F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict")))
    best = fitting.groupBy("url").agg(F.max_by(F.struct(rule.alias("rule"), "rule_verdict"), order).alias("best"))
    judged = cut.join(best.withColumn("found", F.lit(True)), "url", "left")
    listed = F.when(F.col("found"), "block").otherwise(otherwise)
    return judged.select(
        F.col("url").alias(url_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", listed).alias("verdict"),
    )
