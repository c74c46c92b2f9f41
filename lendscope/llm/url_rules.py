"""Judge URLs by host and path rules with a sort-merge range join.

A host is turned round, so that ``blog.example.org`` becomes ``org.example.blog.``. All
subdomains of a rule's host then share a prefix, which is an interval of the sorted keys, and the
intervals of two rules are nested or apart. URLs and rules are cut into the same ranges of keys,
sorted, and swept in order with a stack of the rules whose interval is open.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import lower_ascii, read_table

#: Verdict, host and path of each rule.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: URLs to a range of keys, and keys that the ranges are planned on.
RANGE_ROWS = 100_000
_PLANNED_ON = 4_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(default: str):
    """A function that walks over sorted rows and gives each URL the longest rule that fits."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, []
        for batch in batches:
            ranges, keys, paths, rules, verdicts = (
                batch.column(c).to_pylist() for c in ("_range", "_key", "path", "_rule", "_verdict"))
            found, judged = [], []
            for at, key, path, rule, verdict in zip(ranges, keys, paths, rules, verdicts):
                if at != current:
                    current, open_ = at, []
                while open_ and not key.startswith(open_[-1][0]):
                    open_.pop()
                if rule is not None:
                    open_.append((key, path, rule, verdict))
                fits = [r for r in open_ if path.startswith(r[1])] if rule is None else []
                best = max(fits, key=lambda r: (len(r[2]), len(r[0]), r[3] == "block"),
                           default=(None, None, None, default))
                found.append(best[2])
                judged.append(best[3])
            out = batch.drop_columns(["_rule", "_verdict"])
            out = pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(found, pa.string()), pa.array(judged, pa.string())],
                names=[*out.schema.names, "rule", "verdict"])
            yield out.filter(pa.array([r is None for r in rules], pa.bool_()))

    return sweep


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame,
               default: str = "allow", row_id: str = "page_id", url: str = "url") -> DataFrame:
    """``row_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    Rules are (verdict, host, path). A rule fits its host and all subdomains if the URL's
    path begins with the rule's; the longest wins, of equally long ones that with the longer
    host, then the block. Without a fitting rule ``rule`` is null and the verdict ``default``.
    Null URLs and those without ``://`` have an empty host and path. Repeated rows are judged
    each, null ids are kept, and other columns play no part.
    """
    spark = urls.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    given = F.coalesce(F.col(url), F.lit(""))
    rows = urls.select(
        F.col(row_id).alias("_id"), lower_ascii(F.regexp_extract(given, _PARTS, 1)).alias("host"),
        F.regexp_extract(given, _PARTS, 2).alias("path"),
    ).withColumn("_key", host_key(F.col("host")))

    # Ranges from evenly spaced keys of a bounded, repeatable sample. They decide who does the work,
    # not its result. A host that fills several ranges is spread over them by the path.
    wanted = -(-urls.count() // RANGE_ROWS)
    sample = sorted(r[0] for r in rows.select("_key", F.xxhash64("_id", "path").alias("_h"))
                    .orderBy("_h").limit(_PLANNED_ON).collect()) if wanted > 1 else []
    n = min(wanted, len(sample))
    cuts = F.array(*[F.lit(sample[len(sample) * i // n]) for i in range(1, n)]).cast("array<string>")

    def below(key: Column, inclusive: bool) -> Column:
        return F.size(F.filter(cuts, lambda c: (c <= key) if inclusive else (c < key)))

    low, high = below(F.col("_key"), False), below(F.col("_key"), True)
    dealt = rows.withColumn("_range", low + F.pmod(F.hash("path", "_id"), high - low + 1))
    last = F.concat(F.col("_key"), F.lit("\U0010ffff"))
    ruled = (rules.select("host", "path", "verdict").distinct().withColumn("_key", host_key(F.col("host")))
             .select("*", F.explode(F.sequence(below(F.col("_key"), False), below(last, True)))
                     .alias("_range")))
    none = F.lit(None).cast("string")
    both = dealt.select("_id", "host", "path", "_key", "_range", none.alias("_rule"),
                        none.alias("_verdict")).unionByName(ruled.select(
                            F.lit(None).cast(dealt.schema["_id"].dataType).alias("_id"), "host",
                            "path", "_key", "_range", F.concat("host", "path").alias("_rule"),
                            F.col("verdict").alias("_verdict")))
    ordered = (both.repartition(max(1, n), "_range")
               .sortWithinPartitions("_range", "_key", F.col("_rule").isNull()))
    schema = both.drop("_rule", "_verdict").select("*", none.alias("rule"), none.alias("verdict")).schema
    return ordered.mapInArrow(_sweep(default), schema).select(
        F.col("_id").alias(row_id), "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
