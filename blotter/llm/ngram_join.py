"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A similarity self-join with prefix filtering, rarest n-grams first:

1. An n-gram that occurs in one document only can't be shared. A document with
   more such n-grams than the threshold allows has no partner, which most
   documents prove by a hash-selected part of their n-grams. This settles the
   bulk of a corpus with one aggregation and without any pair.
2. Documents with equal n-gram sets fold into one representative.
3. What is left orders its n-grams by their number of documents. Two documents
   link only if they share one in their prefix, so prefix n-grams (dealt by
   length as well, the length filter) gather candidate groups.
4. Each group is joined in memory, where positional and suffix filters drop
   pairs before the n-gram sets are compared, once per pair. Small groups share
   a task; a large one is dealt out as pairs of blocks. Tasks return each
   document's number of links and one link to its smallest relative, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.components import connected_components
from blotter.llm.staging import keyed, map_arrow, release_memory, staged
from blotter.llm.words import hashed_ngrams, hashed_words, mix

#: N-grams that one in-memory block holds at most, unless one document has more.
BLOCK_NGRAMS = 1_000_000
_BANDS = 16
_MARKS = 1 << 25


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, end to end, and each text's first.

    A text with fewer than n words has its whole sequence as the only n-gram;
    one without words has none. Words are compared with A-Z as a-z.
    """
    words, begin = hashed_words(texts, fold_case=True)
    grams = hashed_ngrams(words, n)
    sets, sizes = [], np.zeros(len(begin), np.int64)
    for i, (first, end) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
        if end - first >= n:
            found = np.sort(grams[first:end - n + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > first:
            found = hashed_ngrams(words[first:end], end - first) ^ np.uint64(end - first)
        else:
            continue
        sets.append(found)
        sizes[i + 1] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)


def _long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _profiles(docs: DataFrame, n: int, share: float) -> DataFrame:
    """Per document: size and 128-bit digest of its n-gram set, and the n-grams below a share of the hash range."""
    limit = np.uint64(int(share * (1 << 64)))

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, at = ngram_sets(batch["text"], n)
        chosen = grams < limit
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)))
        other = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams ^ limit), dtype=np.uint64)))
        kept = np.concatenate(([0], np.cumsum(chosen)))[at]
        return pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(np.diff(at)),
            "digest_1": pa.array(np.diff(total[at]).view(np.int64)),
            "digest_2": pa.array(np.diff(other[at]).view(np.int64)),
            "probe": _long_lists(grams[chosen], kept),
        })

    return map_arrow(docs, profile, "doc_id long, n_shingles long, digest_1 long, digest_2 long, probe array<long>")


def _shingled(docs: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """N-gram sets of the chosen documents, with their number of copies.

    A bitmap of fixed size has a bit for the id hash of every chosen document.
    Texts whose bit is clear go no further, so only n-gram sets are shuffled.
    The join then drops those that share a bit by chance.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS))
    bits = chosen.select(mark.alias("mark")).select((F.col("mark") / 64).cast("long").alias("word"), F.expr("shiftleft(1L, cast(mark % 64 as int))").alias("bit"))
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(_MARKS // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        marks = batch["mark"].to_numpy().astype(np.uint64)
        batch = batch.filter(pa.array((shared.value[marks >> np.uint64(6)] >> (marks & np.uint64(63)) & np.uint64(1)).astype(bool)))
        if not batch.num_rows:
            return None
        grams, at = ngram_sets(batch["text"], n)
        return pa.record_batch({"doc_id": batch["doc_id"], "n": pa.array(np.diff(at)), "grams": _long_lists(grams, at)})

    found = map_arrow(docs.where("doc_id is not null").withColumn("mark", mark), sets, "doc_id long, n long, grams array<long>")
    return found.join(chosen, "doc_id").dropDuplicates(["doc_id"])


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Group documents that share a prefix n-gram and have lengths that may match."""
    placed = sets.select("doc_id", "n", F.explode("grams").alias("gram"))
    shared = placed.groupBy("gram").agg(F.count("*").alias("documents")).where("documents > 1")
    own = Window.partitionBy("doc_id")
    ranked = placed.join(shared, "gram").select(
        "doc_id", "gram", "n",
        F.row_number().over(own.orderBy("documents", "gram")).alias("place"),
        F.count("*").over(own).alias("n_shared"))
    allowed = F.floor(F.col("n") * (100 - percent) / 100)  # n-grams that a partner may lack
    prefix = ranked.where(F.col("n") - F.col("n_shared") + F.col("place") <= allowed + 1)
    length = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9)
    posted = staged(prefix.select("doc_id", "gram", F.explode(F.array(length, length + 1)).alias("length")), "ngram-prefixes")
    first = posted.groupBy("gram", "length").agg(F.min("doc_id").alias("first"))
    return connected_components(posted.join(first, ["gram", "length"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def _dealt(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each document the tasks that compare it: one, or one per pair of blocks that has its own."""
    grouped = sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    weights = staged(grouped.groupBy("component_id").agg(F.sum("n").alias("weight")), "groups")
    tasks = math.ceil((weights.agg(F.sum("weight")).first()[0] or 0) / BLOCK_NGRAMS) or 1
    blocks = F.ceil(F.col("weight") / BLOCK_NGRAMS)
    return (
        grouped.join(weights.select("component_id", blocks.alias("blocks")), "component_id")
        .withColumn("block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), "blocks")).otherwise(0))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("task", F.when(F.col("blocks") > 1, F.col("component_id")).otherwise(-1 - F.pmod(F.xxhash64("component_id"), F.lit(tasks))))
        .select("task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "copies", "grams"))


def _linked(overlap: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (size + sizes - overlap)


def join_block(doc_id: np.ndarray, copies: np.ndarray, block: np.ndarray, grams: np.ndarray, at: np.ndarray, across: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join documents in memory: the smallest id that each reaches, and its number of linked documents.

    With ``across``, only pairs of documents from different blocks are compared.
    """
    sizes = np.diff(at)
    order = np.lexsort((doc_id, sizes))
    doc_id, copies, block, count = doc_id[order], copies[order], block[order], len(order)
    values, inverse, documents = np.unique(grams, return_inverse=True, return_counts=True)
    rarity = np.empty(len(values), np.int64)
    rarity[np.argsort(documents, kind="stable")] = np.arange(len(values))
    ranks = [np.sort(rarity[inverse[at[i]:at[i + 1]]]) for i in order]
    sizes = sizes[order]
    bands = np.stack([np.bincount(r * _BANDS // max(1, len(values)), minlength=_BANDS) for r in ranks])
    prefix = sizes * (100 - percent) // 100 + 1
    posted = np.concatenate([r[:p] for r, p in zip(ranks, prefix)])
    owner = np.repeat(np.arange(count), np.minimum(prefix, sizes))
    place = np.concatenate([np.arange(min(p, s)) for p, s in zip(prefix, sizes)])
    by_gram = np.argsort(posted, kind="stable")
    owners, places = owner[by_gram], place[by_gram]
    starts = np.searchsorted(posted[by_gram], np.arange(len(values) + 1))
    root, links, marked = np.arange(count), np.zeros(count, np.int64), np.zeros(len(values), bool)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(count):
        size, shortest = int(sizes[i]), np.searchsorted(sizes, -(-percent * int(sizes[i]) // 100))
        found, bound = [], []
        for p, gram in enumerate(ranks[i][:prefix[i]].tolist()):
            low = starts[gram]
            listed = owners[low:starts[gram + 1]]
            a, b = np.searchsorted(listed, (shortest, i))
            if b > a:
                found.append(listed[a:b])
                bound.append(np.minimum(size - p, sizes[listed[a:b]] - places[low + a:low + b]))
        if not found:
            continue
        others, first = np.unique(np.concatenate(found), return_index=True)
        needed = -(-percent * (size + sizes[others]) // (100 + percent))
        keep = np.concatenate(bound)[first] >= needed
        keep &= size + sizes[others] - np.abs(bands[others] - bands[i]).sum(1) >= 2 * needed
        if across:
            keep &= block[others] != block[i]
        others = others[keep]
        if not len(others):
            continue
        marked[ranks[i]] = True
        hits = marked[np.concatenate([ranks[j] for j in others])]
        overlap = np.add.reduceat(hits, np.concatenate(([0], np.cumsum(sizes[others])[:-1])), dtype=np.int64)
        marked[ranks[i]] = False
        others = others[_linked(overlap, size, sizes[others], percent)]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        for j in {top(j) for j in others.tolist()}:
            root[j] = top(i)
    tops = np.array([top(i) for i in range(count)])
    smallest = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(smallest, tops, doc_id)
    back = np.argsort(order)
    return smallest[tops][back], links[back]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links.

    Two documents link when their sets of distinct ``words``-word n-grams have
    a Jaccard similarity of ``percent`` hundredths or more, judged in whole
    numbers. component_id is the smallest id that links reach, n_links the
    number of other documents linked directly. Null, empty and blank texts have
    no n-grams, link with nothing and keep their own id. A repeated row counts as
    one more document with an equal text. Other columns of ``docs`` are not
    read; an empty table gives an empty result.
    """
    docs = keyed(docs, id_column, text_column)
    allowed = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    profiles = staged(_profiles(docs, words, min(0.5, (100 - percent) / 75)), "ngram-profiles")
    single = profiles.select("doc_id", F.explode("probe").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    alone = single.groupBy("doc_id").agg(F.count("*").alias("n_alone"))
    classes = staged(
        profiles.where("n_shingles > 0").groupBy("digest_1", "digest_2", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "ngram-classes")
    open_ = classes.withColumnRenamed("first", "doc_id").join(alone, "doc_id", "left").where(F.coalesce("n_alone", F.lit(0)) <= allowed)
    sets = staged(_shingled(docs, staged(open_.select("doc_id", "copies"), "ngram-open"), words), "ngram-sets")

    def join(batch: pa.Table) -> pa.Table:
        batch = batch.combine_chunks()
        grams = batch["grams"].combine_chunks()
        grams = grams.chunk(0) if isinstance(grams, pa.ChunkedArray) else grams
        column = lambda name: batch[name].to_numpy()
        reached, links = join_block(column("doc_id"), column("copies"), column("block"), grams.flatten().to_numpy(), np.concatenate(([0], np.cumsum(grams.value_lengths().to_numpy()))), column("low")[0] != column("high")[0], percent)
        batch, grams = batch.select(["doc_id"]), None
        release_memory()
        return pa.table({"doc_id": batch["doc_id"], "reached": reached, "links": links})

    joined = staged(_dealt(sets, _candidate_groups(sets, percent)).groupBy("task", "low", "high").applyInArrow(join, "doc_id long, reached long, links long"), "ngram-links")
    found = connected_components(joined.select(F.col("doc_id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "first")
    linked = joined.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    classes = classes.join(found, "first", "left").join(linked, "first", "left")
    return profiles.drop("probe").join(classes, ["digest_1", "digest_2", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "first", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
