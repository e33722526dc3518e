"""Near-duplicate documents by b-bit MinHash.

Each document is its set of distinct word shingles. One pass over the texts
takes 256 minima per set, keeps two low bits of each as a packed signature and
hashes runs of whole minima to band keys. Documents that share a band key are
compared: signatures first, by counting equal bit pairs and correcting for
pairs that agree by chance, then the full sets, which alone decide.

Equal sets are one node from the start, so a text copied a million times is
compared once. Every band bucket is named after its smallest document; buckets
with the same name are one group, whose texts are compared block against block
inside tasks. A task returns only the links that join parts not yet joined, at
most one per document, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.keyfilter import mostly_matching
from cinemetric.llm.words import mix, shingle_hashes, text_slices, word_hashes
from cinemetric.operators.graph import component_labels
from cinemetric.operators.lineage import checkpointed

MINIMA = 256
#: Chance of missing a link exactly at the similarity limit; beyond it, the chance falls steeply.
MISS = 1e-4
#: Documents and text bytes that one block of a group holds.
BLOCK_ROWS = 1024
BLOCK_BYTES = 8 << 20

_FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def band_rows(similarity: float) -> int:
    """The most minima per band for which a pair at ``similarity`` is missed with a chance of ``MISS`` at most."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (MINIMA // r) <= MISS]
    return max(fits, default=1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles in ascending order; a text shorter than one shingle is a single one, an empty text has none."""
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return b"".join(int(mix(shingles ^ np.uint64(c)).sum(dtype=np.uint64)).to_bytes(8, "little") for c in (1, 2))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of each of some non-empty sets: one row per set."""
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((MINIMA, len(sets)), np.uint32)
    for k in range(MINIMA):
        out[k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts)
    return np.ascontiguousarray(out.T)


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """Two low bits of each scrambled minimum, 32 to a 64-bit word."""
    bits = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(30)).astype(np.uint64)
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity from packed signatures: the share of equal bit pairs, less the quarter that agree by chance."""
    x = one ^ many
    unequal = np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=-1)
    return ((1 - unequal / MINIMA) - 0.25) / 0.75


def _band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    bands = MINIMA // rows
    parts = minima[:, : bands * rows].reshape(len(minima), bands, rows).astype(np.uint64)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(minima), 1))
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k] + np.uint64(1))
    return keys


def _fingerprints(words: int, rows: int):
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                hashes, offsets = word_hashes(texts)
                sets = [shingle_set(hashes[offsets[i] : offsets[i + 1]], words) for i in range(len(texts))]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = np.zeros((0, MINIMA // rows), np.uint64)
                packed = np.zeros((0, MINIMA // 32), np.uint64)
                if full:
                    minima = _signatures([sets[i] for i in full])
                    keys, packed = _band_keys(minima, rows), packed_bits(minima)
                bands = np.zeros(len(sets), np.int32)
                bands[full] = keys.shape[1]
                signature = {i: packed[k].tobytes() for k, i in enumerate(full)}
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(bands)]).astype(np.int32)),
                            pa.array(keys.ravel().view(np.int64)),
                        ),
                        pa.array([signature.get(i) for i in range(len(sets))], pa.binary()),
                        pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                    ],
                    ["id", "n_shingles", "digest", "bands", "signature", "bytes"],
                )

    return fingerprint


def link_block(
    sets: list[np.ndarray], packed: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Links that connect what pairs of a ``left`` and a ``right`` set of at least ``similarity`` connect.

    ``left`` and ``right`` are masks over ``sets``. A pair whose signatures
    are six standard deviations below the limit is not compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    member = np.zeros(int(codes.max()) + 1, np.int32)
    agree = similarity + (1 - similarity) / 4
    floor = similarity - 6 * (agree * (1 - agree) / MINIMA) ** 0.5 / 0.75
    part = np.arange(len(sets))
    links = []
    for i in np.flatnonzero(left):
        near = right & (part != part[i])
        near &= np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i]) - 1e-9
        at = np.flatnonzero(near)
        at = at[estimated_similarity(packed[i], packed[at]) >= floor]
        if not len(at):
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        member[own] = 1
        if len(at) * 4 > len(sets):
            common = np.add.reduceat(member[codes], starts)[at]
        else:
            common = np.array([member[codes[starts[j] : starts[j] + sizes[j]]].sum() for j in at])
        member[own] = 0
        union = sizes[i] + sizes[at] - common
        for j in at[common * 1000 >= round(similarity * 1000) * union]:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((int(i), int(j)))
    return links


def _links(words: int, similarity: float):
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        hashes, offsets = word_hashes(table["text"].combine_chunks())
        sets = [shingle_set(hashes[offsets[i] : offsets[i + 1]], words) for i in range(len(table))]
        seen: set[bytes] = set()
        keep = []
        for i, digest in enumerate(table["digest"].to_pylist()):
            if digest not in seen and len(sets[i]) and set_digest(sets[i]) == digest:
                seen.add(digest)
                keep.append(i)
        ids = table["id"].to_numpy()[keep]
        links: list[tuple[int, int]] = []
        if len(keep) > 1:
            packed = np.frombuffer(b"".join(table["signature"].take(keep).to_pylist()), np.uint64).reshape(len(keep), -1)
            block = table["block"].to_numpy()[keep]
            one, other = table["one"][0].as_py(), table["other"][0].as_py()
            links = link_block([sets[i] for i in keep], packed, block == one, block == other, similarity)
        a, b = (pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return link


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets of
    distinct ``words``-word shingles is at least ``similarity`` (kept to three
    decimals). ``component_id`` is the smallest id that links reach, the
    document's own included; ``kept`` marks the one document of each component
    that stays. Null and empty texts have no shingles and link with nothing; a
    text of fewer words is one shingle. Rows that share an id count as linked
    if they have words. Rows without an id link with nothing and stay.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = checkpointed(
        given.mapInArrow(
            _fingerprints(words, band_rows(similarity)),
            "id long, n_shingles long, digest binary, bands array<long>, signature binary, bytes long",
        )
    )
    nodes = prints.where("id is not null and digest is not null")
    classes = checkpointed(nodes.groupBy("digest").agg(F.min("id").alias("id")))
    nodes = nodes.join(classes, ["digest", "id"]).select("id", "digest", "bands", "signature", "bytes")

    banded = nodes.select("id", F.explode("bands").alias("band"))
    buckets = checkpointed(
        banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    )
    members = checkpointed(banded.join(buckets, "band").select("leader", "id").distinct())
    rows = members.join(nodes.select("id", "digest", "signature", "bytes"), "id")
    sizes = rows.groupBy("leader")
    blocks = checkpointed(
        sizes.agg(
            F.greatest(
                F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("bytes") / BLOCK_BYTES), F.lit(1)
            ).cast("int").alias("blocks")
        )
    )
    dealt = (
        rows.join(mostly_matching(given, members), "id")
        .join(blocks, "leader")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("block", "against"))
        .withColumn("other", F.greatest("block", "against"))
        .select("leader", "one", "other", "block", "id", "digest", "signature", "text")
    )
    edges = dealt.groupBy("leader", "one", "other").applyInArrow(_links(words, similarity), "a long, b long")
    labels = component_labels(edges)
    found = checkpointed(
        classes.join(labels, classes["id"] == labels["node"], "left").select(
            "digest", F.coalesce("label", "id").alias("component_id")
        )
    )
    component = F.coalesce("component_id", "id")
    return prints.join(found, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
