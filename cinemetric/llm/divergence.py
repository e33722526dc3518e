"""How the vocabulary of each document source departs from that of its language.

Every term's share of a source is compared with its share of the whole language
and of the other sources. The most telling terms of a source are found by a
dominance skyband: a term that occurs no more often in the source, no less often
in the language and comes later in byte order than k others can't be among the
first k, whatever the sizes of source and language. Tasks retain the other
terms, the skybands of all tasks are merged by source, and what is left is ranked
exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed

#: Shares are whole numbers of this part.
PARTS = 1_000_000_000
#: Added to every count before shares are taken.
SMOOTHING = 5
#: Counts or terms that a task collects before it passes them on.
AT_ONCE = 1 << 20

#: Letters as lower case, other ASCII characters as blanks; all else is a letter.
_LETTERS = bytes(b if b >= 128 else (b | 32 if chr(b).isalpha() else 32) for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source. An empty term marks each source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            terms = text.as_py().translate(_LETTERS).split()
            uses, docs = counts.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) >= AT_ONCE:
            yield from _counted(counts)
            counts = {}
    yield from _counted(counts)


def _counted(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (uses, docs) in counts.items():
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(uses), pa.string()),
                pa.array([source] * len(uses), pa.string()),
                pa.array(list(uses), pa.binary()).cast(pa.string()),
                pa.array(list(uses.values()), pa.int64()),
                pa.array([docs[term] for term in uses], pa.int64()),
            ],
            ["lang", "source", "term", "uses", "docs"],
        )


def skyband(high: np.ndarray, low: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate: others no lower in ``high``, no higher in ``low`` and earlier in ``order``."""
    rows = np.lexsort((order, low, -high))
    kept = np.zeros(0, np.int64)
    for start in range(0, len(rows), 512):
        block = rows[start : start + 512]
        before = np.concatenate([kept, block])
        beaten = (low[before][None, :] <= low[block][:, None]) & (order[before][None, :] < order[block][:, None])
        beaten[:, len(kept) :] &= np.tri(len(block), k=-1, dtype=bool)
        kept = np.concatenate([kept, block[beaten.sum(axis=1) < k]])
    return kept


def _retained(k: int):
    def retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= AT_ONCE:
                yield from skybands(waiting)
                waiting = []
        if waiting:
            yield from skybands(waiting)

    def skybands(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting)
        table = table.take(pc.sort_indices(table, sort_keys=[("lang", "ascending"), ("source", "ascending"), ("term", "ascending")]))
        groups = table.group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")])["count_all"].to_numpy()
        uses, total = table["uses"].to_numpy(), table["lang_uses"].to_numpy()
        start, kept = 0, []
        for size in groups:
            own = slice(start, start + size)
            kept.append(start + skyband(uses[own], total[own], np.arange(size), k))
            start += size
        if kept:
            yield from table.take(pa.array(np.concatenate(kept))).to_batches()

    return retain


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the differences between the shares of each two sources, summed over a task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        cuts = [i for i, lang in enumerate(langs) if i == 0 or lang != langs[i - 1]]
        for low, high in zip(cuts, [*cuts[1:], len(langs)]):
            shares = batch.column(1).slice(low, high - low).flatten().to_numpy().reshape(high - low, -1)
            apart = np.stack([np.abs(shares - own[:, None]).sum(axis=0) for own in shares.T])
            sums[langs[low]] = sums[langs[low]] + apart if langs[low] in sums else apart
    for lang, apart in sums.items():
        one, other = np.indices(apart.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * apart.size, pa.string()), pa.array(one), pa.array(other), pa.array(apart.ravel())],
            ["lang", "one", "other", "value"],
        )


def share(uses: str, total: str) -> Column:
    """The smoothed share of ``uses`` in ``total``, both SQL expressions, in ``PARTS``; exact for any counts."""
    return F.expr(f"1 + (cast({uses} + {SMOOTHING} as decimal(20)) * {PARTS}) div cast({total} as decimal(20))")


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_docs: int = 30,
    k: int = 50,
) -> DataFrame:
    """Where each source's vocabulary departs: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters, A-Z as a-z; those in at least ``least_docs``
    documents of a language count. In part ``term``, ``item`` is one of the ``k``
    terms whose share of the source exceeds their share of the language most, and
    ``value`` the excess. In part ``pair``, ``item`` is another source of the
    language and ``value`` the sum of all terms' differences. Ranks run from 1, by
    value, then by item in byte order. Nulls in any column count as empty text;
    sources without terms have the same shares for all.
    """
    given = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    )
    counts = checkpointed(
        given.mapInArrow(_count, "lang string, source string, term string, uses long, docs long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    )
    terms = checkpointed(
        counts.where("term <> ''")
        .groupBy("lang", "term")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("sources"))
        .where(F.col("docs") >= least_docs)
    )
    by_source = terms.select("lang", "term", "lang_uses", F.inline("sources"))
    sizes = by_source.groupBy("lang", "source").agg(F.sum("uses").alias("size"))
    langs = terms.groupBy("lang").agg(F.sum("lang_uses").alias("lang_size"), (F.count("*") * SMOOTHING).alias("extra"))
    sources = checkpointed(
        counts.where("term = ''").select("lang", "source")
        .join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", (F.coalesce("size", F.lit(0)) + F.col("extra")).alias("total"), (F.col("lang_size") + F.col("extra")).alias("lang_total"))
    )
    retained = (
        by_source.select("lang", "source", "term", "uses", "lang_uses")
        .mapInArrow(_retained(k), "lang string, source string, term string, uses long, lang_uses long")
        .repartition("lang", "source")
        .mapInArrow(_retained(k), "lang string, source string, term string, uses long, lang_uses long")
    )
    telling = retained.join(sources, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share("uses", "total") - share("lang_uses", "lang_total")).alias("value"),
    )

    listed = checkpointed(sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all")))
    uses = F.map_from_entries("sources")
    shares = F.expr(
        f"transform(all, s -> 1 + (cast(coalesce(uses[s.source], 0) + {SMOOTHING} as decimal(20)) * {PARTS}) div cast(s.total as decimal(20)))"
    )
    apart = (
        terms.join(listed, "lang").select("lang", "all", uses.alias("uses")).select("lang", shares.alias("shares"))
        .mapInArrow(_distances, "lang string, one long, other long, value long")
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    pairs = (
        listed.select("lang", F.posexplode("all").alias("one", "own"), "all")
        .select("lang", "one", "own", F.posexplode("all").alias("other", "its"))
        .where("one <> other")
        .join(apart, ["lang", "one", "other"], "left")
        .select("lang", F.col("own.source").alias("source"), F.lit("pair").alias("part"), F.col("its.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    first = telling.where("value > 0").withColumn("rank", rank).where(F.col("rank") <= k)
    return first.unionByName(pairs.withColumn("rank", rank))
