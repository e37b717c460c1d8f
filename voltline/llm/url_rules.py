"""Judge URLs by host and path rules with a sort-merge range join.

A host's labels are reversed (``www.example.org`` becomes ``org.example.www.``), so a rule for a host
covers one interval of keys that also holds all its subdomains.  URLs are split into key ranges of
even size; each rule goes to every range its interval touches.  One sorted pass per range then keeps
the rules that are open at the current key on a stack.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import ship_package

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
ROWS_PER_RANGE = 200_000
MOST_RANGES = 4_096


def with_host_and_path(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; a null or a text without ``://`` has both empty."""
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, 2147483647)).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": lowered, "path": F.substring(rest, F.length(host) + 1, 2147483647)})


def _key(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come by range and key, rules first; a rule stays on the stack while keys begin with its own."""
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    current = None
    for frame in frames:
        rules, verdicts = [], []
        for part, key, is_url, path, rule, verdict in zip(frame["part"], frame["key"], frame["is_url"], frame["path"], frame["rule"], frame["verdict"], strict=True):
            if part != current:
                stack, current = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            best = (None, None)
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1].setdefault(path, (rule, verdict))
            else:
                for _, by_path in reversed(stack):
                    fits = [path[:n] for n in {len(p) for p in by_path} if path[:n] in by_path]
                    if fits and (best[0] is None or len(by_path[max(fits, key=len)][0]) > len(best[0])):
                        best = by_path[max(fits, key=len)]
            rules.append(best[0])
            verdicts.append(best[1])
        urls = frame["is_url"].to_numpy(bool)
        out = frame[["row", "host", "path"]].assign(rule=pd.Series(rules, frame.index, object), verdict=pd.Series(verdicts, frame.index, object))
        yield out[urls]


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """One row per URL: host, path, the rule that decides and its verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest rule (host and path together) wins, and of equally long ones
    that with the longer host.  Of repeated rules the verdict that sorts first counts.  URLs without a fitting rule, null URLs and URLs without ``://``
    get ``default`` and a null rule.  Repeated ids and URLs stay separate rows.
    """
    spark = urls.sparkSession
    ship_package(spark)
    pages = with_host_and_path(urls.select(F.col(id_column).alias("row"), F.col(url_column).alias("url")), "url").drop("url").withColumn("key", _key(F.col("host")))
    total = urls.count()
    ranges = int(min(MOST_RANGES, max(1, -(-total // ROWS_PER_RANGE), int(spark.conf.get("spark.sql.shuffle.partitions")))))
    ranked = pages.select(F.struct("key", "path").alias("at"))
    cuts = [] if ranges == 1 else sorted(x.at for x in ranked.sample(min(1.0, 100 * ranges / max(total, 1)), seed=7).orderBy(F.xxhash64("at")).limit(100 * ranges).collect())
    bounds = [cuts[len(cuts) * i // ranges].key for i in range(1, ranges)] if cuts else []
    edges = F.array(*(F.lit(b) for b in bounds)) if bounds else F.array().cast("array<string>")
    below, upto = F.size(F.filter(edges, lambda b: b < F.col("key"))), F.size(F.filter(edges, lambda b: b <= F.col("key")))
    # A key that fills several ranges is dealt over all of them.
    part = below + F.pmod(F.xxhash64("row", "path"), upto - below + 1).cast("int")
    pages = pages.select(part.alias("part"), "key", F.lit(True).alias("is_url"), "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"), "row", "host")
    wanted = rules.where("host is not null and path is not null and verdict is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    wanted = wanted.withColumn("key", _key(F.col("host")))
    last = F.size(F.filter(edges, lambda b: (b <= F.col("key")) | b.startswith(F.col("key"))))
    wanted = wanted.select(F.explode(F.sequence(below, last)).alias("part"), "key", F.lit(False).alias("is_url"), "path", F.concat("host", "path").alias("rule"), "verdict", F.lit(None).cast(urls.schema[id_column].dataType).alias("row"), "host")
    kind = urls.schema[id_column].dataType.simpleString()
    both = pages.unionByName(wanted).repartition(ranges, "part").sortWithinPartitions("part", "key", "is_url")
    found = both.mapInPandas(_sweep, f"row {kind}, host string, path string, rule string, verdict string")
    return found.select(F.col("row").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page of a corpus folder by the standing rules."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
