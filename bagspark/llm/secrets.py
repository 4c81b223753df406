"""Credentials in texts, told apart by how many owners share them.

A scan finds candidate spans with regular expressions.  Then the corpus
decides: the hashes of the candidates' values are counted by distinct
repositories and owners.  A value that many owners hold is an example copied
from some manual; one that a single owner holds looks live.  Opaque strings
that no pattern names are reported only if they belong to few owners.

Everything is DataFrame functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagspark.llm.storage import stored

#: Kind, pattern, group that holds the value, least length of the value. Kinds are in the order of reports.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
    ("opaque", r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,})", 1, 32),
)
#: Kinds reported whoever holds them.
NAMED = ("assign", "access", "hex")


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Per match: code points since the match before, its length, and its value; null if there is none.

    Most texts hold no match, so one search must settle those.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text after the last match is a gap without a match.
    found = F.filter(F.arrays_zip(gaps.alias("gap"), whole.alias("size"), values.alias("value")), lambda m: m["size"].isNotNull())
    return F.when(text.rlike(pattern), found)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart by id and text; equal rows share it, and with it their result."""
    return F.xxhash64(doc_id, text)


def find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per candidate and holder: ``key``, ``owner``, ``repository``, ``kind`` (its place in :data:`KINDS`), ``start``, ``end`` and ``value`` (a hash).

    Places count code points from 0, ``end`` is exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), _matches(text, pattern, group).alias("matches")) for k, (_, pattern, group, _) in enumerate(KINDS)])
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind") + 1)
    found = (docs.select(row_key().alias("key"), owner.alias("owner"), repository.alias("repository"), F.explode(kinds).alias("k"))
             .where("size(k.matches) > 0").dropDuplicates()
             .select("key", "owner", "repository", "k.kind", F.posexplode("k.matches").alias("place", "m")))
    upto = Window.partitionBy("key", "owner", "repository", "kind").orderBy("place")
    return (found.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(upto).cast("long"))
            .where(F.length("m.value") >= least)
            .select("key", "owner", "repository", "kind", (F.col("end") - F.col("m.size")).alias("start"), "end", F.sha2("m.value", 256).alias("value")))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value, the distinct repositories and owners that hold it.

    Each step combines within tasks before it shuffles, so a value that a third
    of the corpus repeats is counted from one row per task and owner.
    """
    held = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n"))
    return held.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 5) -> DataFrame:
    """Find the secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns one row per distinct row that has any: ``key`` (see
    :func:`row_key`) and ``spans``, an array of (start, kind, end, example,
    named) in order of start, then kind.  ``example`` is true for values held by
    ``example_owners`` or more owners.  Opaque strings are dropped if they are
    examples or lie in a named span.  Null texts are empty; null owners count as
    one owner.
    """
    candidates = stored(find_candidates(docs, F.coalesce(owner.cast("string"), F.lit("")), F.coalesce(repository.cast("string"), F.lit(""))), "secrets")
    named = F.col("kind").isin([k for k, (name, *_) in enumerate(KINDS) if name in NAMED])
    judged = candidates.join(ownership(candidates), "value").withColumns({"example": F.col("n_owners") >= example_owners, "named": named})
    spans = judged.where("named or not example").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end", "example", "named"))).alias("spans"))
    inside = lambda s: F.exists("spans", lambda o: o["named"] & (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return spans.withColumn("spans", F.filter("spans", lambda s: s["named"] | ~inside(s)))


def count_kind(spans: Column, name: str) -> Column:
    """How many of the spans are of the kind ``name``."""
    place = [kind for kind, *_ in KINDS].index(name)
    return F.size(F.filter(spans, lambda s: s["kind"] == place)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, secrets: DataFrame, live: str = "[secret]", example: str = "[example]") -> DataFrame:
    """``docs`` with every secret of :func:`find_secrets` replaced, live-looking ones by ``live``, shared ones by ``example``."""
    one = secrets.select("key", F.explode("spans").alias("s")).select("key", "s.*")
    earlier = Window.partitionBy("key").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    # Where spans overlap, the later one begins where the earlier ones end.
    cuts = (one.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))).where(F.col("from") < F.col("end"))
            .withColumn("after", F.coalesce(F.lag("end").over(Window.partitionBy("key").orderBy("from")), F.lit(0)))
            .groupBy(F.col("key").alias("_key")).agg(F.array_sort(F.collect_list(F.struct("from", "end", "after", "example"))).alias("_cuts")))
    text = F.concat(
        F.array_join(F.transform("_cuts", lambda c: F.concat(
            F.substring(F.col("text"), c["after"].cast("int") + 1, (c["from"] - c["after"]).cast("int")),
            F.when((c["from"] == c["after"]) & (c["from"] > 0), "").when(c["example"], example).otherwise(live))), ""),
        F.substring(F.col("text"), F.element_at("_cuts", -1)["end"].cast("int") + 1, F.length("text")))
    return (docs.withColumn("_key", row_key()).join(cuts, "_key", "left")
            .withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(text)).select(*[F.col(f"`{c}`") for c in docs.columns]))
