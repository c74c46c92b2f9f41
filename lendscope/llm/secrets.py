"""Find credentials in texts, and the weaker parts that belong to them.

Assigned passwords and tokens, access key ids and long hex strings are secrets on their own.
A user name, an unlabelled base64 key or a service address is one only beside its
counterpart: a name needs a secret near it, a key needs an identifier, an address needs both.
All parts of a text are sorted by position, and running extremes of the neighbours' ends and
starts tell whether a counterpart's interval lies within the scope. That gives what an interval join
gives, without its pairs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.common import read_table, repeat_rows

#: Kind, pattern, group whose length counts, and least length; in the order of equal starts.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("login", r"""(?i)\b(user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9._@+-]+)", 2, 3),
    ("key", r"(?<![A-Za-z0-9+/=])(?=[a-z+/0-9]*[A-Z])(?=[A-Z+/0-9]*[a-z])(?=[A-Za-z+/]*[0-9])"
            r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"""\b(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)"""
                 r"""://[^\s"'<>]+""", 0, 10),
]
STRONG = ("assign", "access", "hex")
IDENTIFIERS = ("access", "login")
SECRETS = ("assign", "hex", "key")
_RANK = {kind: rank for rank, (kind, *_) in enumerate(PATTERNS)}
_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's matches, from the lengths of the matches and of the text between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.split(text, pattern), lambda hit, before: F.struct(
        F.length(before).alias("skip"), F.length(hit).alias("size"),
        (F.length(F.regexp_extract(hit, pattern, group) if group else hit) >= least).alias("ok")))
    start = F.struct(F.lit(0).alias("upto"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(
        F.filter(steps, lambda s: s["size"].isNotNull()), start,
        lambda acc, s: F.struct(
            (acc["upto"] + s["skip"] + s["size"]).alias("upto"),
            F.when(s["ok"], F.concat(acc["spans"], F.array(F.struct(
                (acc["upto"] + s["skip"]).alias("start"), F.lit(_RANK[kind]).alias("rank"),
                (acc["upto"] + s["skip"] + s["size"]).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _is(kinds: tuple[str, ...]) -> Column:
    return F.col("rank").isin([_RANK[k] for k in kinds])


def find_secrets(docs: DataFrame, scope: int = 300, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Secrets of each document.

    Returns one row per distinct (id, text): the id, ``text_hash``, ``spans``, an array of
    (start, kind, end) in code points, end exclusive, sorted by start and then by kind, and
    ``n_rows``, how often the row occurs. Parts belong together when at most ``scope`` code
    points lie between them. Null and empty texts have no spans, null ids are kept, and other
    columns play no part.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(
        F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("text_hash"),
        F.explode_outer(F.concat(*[_matches(body, *p) for p in PATTERNS])).alias("_p"),
    ).select("_doc", "text_hash", "_p.*")
    # Repeats of a row collapse before the windows, which then hold the parts of one text only.
    parts = parts.groupBy(*parts.columns).agg(F.count("*").alias("_rows"))

    by_doc = Window.partitionBy("_doc", "text_hash")
    before = by_doc.orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, 0)
    after = (by_doc.orderBy(F.desc("start"), F.desc("rank"), F.desc("end"))
             .rowsBetween(Window.unboundedPreceding, 0))

    def near(kinds: tuple[str, ...]) -> Column:
        last_end = F.max(F.when(_is(kinds), F.col("end"))).over(before)
        next_start = F.min(F.when(_is(kinds), F.col("start"))).over(after)
        return (F.coalesce(F.col("start") - last_end <= scope, F.lit(False))
                | F.coalesce(next_start - F.col("end") <= scope, F.lit(False)))

    flagged = parts.select("*", near(IDENTIFIERS).alias("_by_id"), near(SECRETS).alias("_by_secret"))
    keep = (_is(STRONG) | (_is(("login",)) & F.col("_by_secret"))
            | (_is(("key",)) & F.col("_by_id"))
            | (_is(("endpoint",)) & F.col("_by_id") & F.col("_by_secret")))
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS])
    spans = F.sort_array(F.collect_set(F.when(keep, F.struct("start", "rank", "end"))))
    return flagged.groupBy("_doc", "text_hash").agg(
        spans.alias("_spans"), F.max("_rows").alias("n_rows")).select(
        F.col("_doc").alias(doc_id), "text_hash",
        F.transform("_spans", lambda s: F.struct(
            s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"),
            s["end"].alias("end"))).alias("spans"), "n_rows")


def mask_secrets(docs: DataFrame, scope: int = 300, mask: str = "[secret]",
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each secret replaced by ``mask``; every row and other column stays."""
    found = (find_secrets(docs, scope, doc_id, text).where(F.size("spans") > 0)
             .select(F.col(doc_id).alias("_hit_id"), F.col("text_hash").alias("_hit_hash"),
                     F.col("spans").alias("_hit_spans")))
    same = F.col(doc_id).eqNullSafe(F.col("_hit_id")) & (F.xxhash64(text) == F.col("_hit_hash"))
    body = F.col(text)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("upto"))
    masked = F.aggregate(
        "_hit_spans", start,
        lambda acc, s: F.when(s["start"] >= acc["upto"], F.struct(
            F.concat(acc["out"], F.substring(body, acc["upto"] + 1, s["start"] - acc["upto"]),
                     F.lit(mask)).alias("out"),
            s["end"].alias("upto"))).otherwise(F.struct(
                acc["out"].alias("out"), F.greatest(acc["upto"], s["end"]).alias("upto"))),
        lambda acc: F.concat(acc["out"], F.substring(body, acc["upto"] + 1, F.length(body))))
    clean = F.when(F.col("_hit_spans").isNull(), body).otherwise(masked)
    return docs.join(found, same, "left").withColumn(text, clean).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the self-evident ones, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    strong = F.filter("spans", lambda s: s["kind"].isin(list(STRONG)))
    return repeat_rows(found, "n_rows").select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(strong), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
