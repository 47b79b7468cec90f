"""Secrets in texts, judged by how many repositories and owners hold each value.

Patterns find candidate values. Counting every value over the whole corpus by
distinct repositories and owners tells documentation examples and copied
snippets, which many owners hold, from credentials that belong to one owner and
may be live. The same counts let a further kind in: an opaque string is taken
for a credential only if no second owner has it.

All steps are DataFrame functions. Texts are matched once against one combined
pattern; only those with a candidate are taken apart, and only match positions
and values are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.staging import staged, text_hash


class Kind(NamedTuple):
    """pattern's group ``value`` is the secret; shorter ones than ``least`` characters are none."""

    name: str
    pattern: str
    value: int
    least: int
    hint: str  # matches wherever ``pattern`` finds a long enough value


_NAMES = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
_OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"

KINDS = (
    Kind("assign", _NAMES + r"([A-Za-z0-9+/_.=-]+)", 2, 8, _NAMES + r"[A-Za-z0-9+/_.=-]{8}"),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Kind("hex", r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
    Kind("opaque", _OPAQUE, 0, 20, _OPAQUE),
)


def _matches(text: Column, rank: int, kind: Kind) -> Column:
    """Every match in order, with the length of the text before it since the last one."""
    pattern = F.lit(kind.pattern if kind.name != "hex" else kind.hint + "[0-9a-f]*")
    return F.transform(
        F.arrays_zip(
            F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all(text, pattern, F.lit(kind.value)).alias("value")),
        lambda m: F.struct(F.lit(rank).alias("rank"), m["gap"].alias("gap"), F.length(m["match"]).alias("length"), m["value"].alias("value")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repository: Column | None = None, owner: Column | None = None, public: int = 2, copies_once: bool = False) -> DataFrame:
    """One row per secret: doc_id, text_hash, rank (of its kind in KINDS), kind, start, end, n_repositories, n_owners.

    start and end count code points from 0, end exclusive. Matches of a kind
    are the leftmost ones that do not overlap. ``repository`` and ``owner``
    default to the document itself; null ones count as one more repository or
    owner. Null and empty texts hold no secrets, and documents without an id are
    not read. text_hash tells apart different texts that share an id; a repeated
    row adds no secrets. An opaque string that ``public`` owners or more hold is
    no secret. With ``copies_once``, all copies of one text count as one
    repository of one owner.
    """
    text, own = F.col(f"`{text_column}`"), F.col(f"`{id_column}`")
    hints = "|".join(f"(?:{kind.hint})" for kind in KINDS)
    held = docs.where(own.isNotNull() & text.rlike(hints)).select(
        own.alias("doc_id"), text_hash(text_column).alias("text_hash"),
        F.coalesce((own if repository is None else repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce((own if owner is None else owner).cast("string"), F.lit("")).alias("owner"),
        F.explode(F.array(*(_matches(text, rank, kind) for rank, kind in enumerate(KINDS)))).alias("matches"))
    document = ["doc_id", "text_hash", "repository", "owner"]
    found = held.select(*document, F.posexplode("matches").alias("place", "match")).select(*document, "place", "match.*").where("length is not null").distinct()
    before = Window.partitionBy(*document, "rank").orderBy("place")
    least = F.element_at(F.array(*(F.lit(kind.least) for kind in KINDS)), F.col("rank") + 1)
    spans = staged(
        found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .where(F.length("value") >= least)
        .select(*document, "rank", (F.col("end") - F.col("length")).alias("start"), "end", F.sha2("value", 256).alias("value")),
        "secret-spans")
    holders = spans.groupBy("value", "text_hash").agg(F.min("owner").alias("owner"), F.min("repository").alias("repository")) if copies_once else spans
    counts = (
        holders.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("n"))
        .groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))
    opaque = len(KINDS) - 1
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end"))
    inside = by_start.rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("rank") < opaque, F.col("end"))).over(inside), F.lit(0)) > F.col("start")
    holds = F.coalesce(F.min(F.when(F.col("rank") < opaque, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing)), F.col("end")) < F.col("end")
    return (
        spans.drop("repository", "owner").distinct().join(counts, "value")
        .withColumn("other", covered | holds)
        .where((F.col("rank") < opaque) | ((F.col("n_owners") < public) & ~F.col("other")))
        .select("doc_id", "text_hash", "rank", F.element_at(F.array(*(F.lit(kind.name) for kind in KINDS)), F.col("rank") + 1).alias("kind"), "start", "end", "n_repositories", "n_owners"))


def redact(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of the spans of each text; all columns and other texts stay as they are."""
    places = spans.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("secret spans"))
    held = staged(places, "secret-places").withColumnsRenamed({"doc_id": "secret doc", "text_hash": "secret text"})
    text, spot = F.col(f"`{text_column}`"), F.col("`secret spans`")
    state = lambda at, done: F.struct(at.cast("long").alias("at"), done.alias("done"))
    step = lambda so_far, span: F.when(span["start"] < so_far["at"], state(F.greatest(so_far["at"], span["end"]), so_far["done"])).otherwise(
        state(span["end"], F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(mark))))
    cleaned = F.aggregate(spot, state(F.lit(0), F.lit("")), step, lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))))
    return docs.join(held, (F.col(f"`{id_column}`") == F.col("`secret doc`")) & (text_hash(text_column) == F.col("`secret text`")), "left").withColumn(text_column, F.when(spot.isNull(), text).otherwise(cleaned)).select(*(f"`{c}`" for c in docs.columns))


def secret_summary(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: numbers of secrets by kind, of those with one owner, and their places as text.

    ``spans`` lists kind:start:end by start and then kind, joined by commas;
    base_sha256 is the SHA-256 of the same list without opaque strings, in
    lower-case hex. A document without secrets has zeros and an empty list.
    """
    place = F.concat_ws(":", "kind", "start", "end")
    listed = lambda keep: F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.when(keep, F.struct("start", "rank", place.alias("place"))))), lambda x: x["place"]))
    base = F.col("rank") < len(KINDS) - 1
    count = lambda name: F.count_if(F.col("kind") == name).alias(f"n_{name}")
    held = spans.groupBy("doc_id", "text_hash").agg(
        *(count(kind.name) for kind in KINDS), F.count_if(F.col("n_owners") == 1).alias("n_one_owner"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.lit(True)).alias("spans"))
    numbers = [*(f"n_{kind.name}" for kind in KINDS), "n_one_owner"]
    return docs.select(F.col(f"`{id_column}`").alias("doc_id"), text_hash(text_column).alias("text_hash")).join(held, ["doc_id", "text_hash"], "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
