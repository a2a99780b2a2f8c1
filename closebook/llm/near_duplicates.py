"""Near-duplicate documents: an inverted join over MinHash signature coordinates.

1. Every document becomes its set of distinct five-word shingles (the whole
   word sequence when it is shorter) and a signature: the smallest hash of the
   set under each of SIGNATURE hash functions. Two documents agree in one
   coordinate with a probability equal to their similarity.
2. Documents with equal sets collapse to one representative.
3. Each representative is posted under its first POSTED coordinate-value
   pairs. Within a posting list the remaining coordinates are compared, and
   documents that agree in MATCHES or more coordinates are candidates.
4. Candidates form families. Full shingle sets are compared inside each
   family, so every link of the result is exact.

At a similarity of 0.75 a pair shares no posting list with probability
0.25**12 = 6e-8, and agrees in fewer than 12 of 32 coordinates with
probability 1e-6; all other links are found.

A posting list or family of more than BLOCK members is cut into blocks that
are compared pair by pair in separate tasks. Tasks return a spanning forest of
their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import words as w
from closebook.llm.components import connected_components
from closebook.llm.skew import join_groups, part_of, parts_held
from closebook.llm.storage import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SIGNATURE = 32
POSTED = 12
MATCHES = 12
BLOCK = 2000
BAND = 256  # rows of a square matrix that are worked on at once, to save memory

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, SIGNATURE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, concatenated, and where each text's begin."""
    words = w.split(column, w.NON_SPACE)
    grams, first = w.gram_hashes(words, SHINGLE_WORDS)
    sets = []
    for row, count in enumerate(words.counts):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(grams[first[row] : first[row + 1]]))
        elif count:
            sets.append(np.array([w.sequence_hash(words.hashes[words.first[row] : words.first[row + 1]])], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in w.text_slices(batch):
            shingles, first = shingle_sets(rows["text"])
            sizes = np.diff(first)
            filled = sizes > 0
            starts = first[:-1][filled]
            least = np.zeros((len(sizes), SIGNATURE), np.uint64)
            print_a, print_b = np.zeros((2, len(sizes)), np.uint64)
            if len(starts):
                for k, factor in enumerate(_FACTORS):
                    values = shingles * factor
                    values ^= values >> np.uint64(32)
                    values *= np.uint64(0xC4CEB9FE1A85EC53)
                    least[filled, k] = np.minimum.reduceat(values, starts)
                print_a[filled] = np.add.reduceat(w.mix(shingles ^ np.uint64(1)), starts)
                print_b[filled] = np.add.reduceat(w.mix(shingles ^ np.uint64(2)), starts)
            keys = w.mix(least[:, :POSTED] + np.arange(1, POSTED + 1, dtype=np.uint64))
            short = least.astype(np.uint8).tobytes()  # the low byte; minima share their high bits
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "print_a": pa.array(print_a.view(np.int64)),
                "print_b": pa.array(print_b.view(np.int64)),
                "keys": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                "signature": pa.array([short[i : i + SIGNATURE] for i in range(0, len(short), SIGNATURE)], pa.binary()),
            })


def forest(adjacent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (root, member) that join each connected set of a square adjacency matrix."""
    root = np.full(len(adjacent), -1)
    for start in range(len(adjacent)):
        if root[start] >= 0:
            continue
        root[start] = start
        frontier = np.array([start])
        while len(frontier):
            frontier = np.flatnonzero(adjacent[frontier].any(axis=0) & (root < 0))
            root[frontier] = start
    member = np.flatnonzero(root != np.arange(len(root)))
    return root[member], member


def _matching(signatures: np.ndarray) -> np.ndarray:
    agree = np.zeros((len(signatures), len(signatures)), np.uint8)
    for column in signatures.T:
        agree += column[:, None] == column[None, :]
    return agree >= MATCHES


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forest links of every posting list; rows come sorted by list."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        lists = np.stack([table["key"].to_numpy(), table["pair"].to_numpy()])
        cut = int(np.flatnonzero((lists != lists[:, -1:]).any(axis=0)).max(initial=-1)) + 1
        yield from _links_of_lists(table.slice(0, cut), lists[:, :cut])
        held = table.slice(cut).combine_chunks().to_batches()[0]
    if held is not None:
        table = pa.Table.from_batches([held])
        yield from _links_of_lists(table, np.stack([table["key"].to_numpy(), table["pair"].to_numpy()]))


def _links_of_lists(table: pa.Table, lists: np.ndarray) -> Iterator[pa.RecordBatch]:
    if table.num_rows < 2:
        return
    starts = np.flatnonzero(np.concatenate([[True], (lists[:, 1:] != lists[:, :-1]).any(axis=0)]))
    sizes = np.diff(np.append(starts, table.num_rows))
    ids = table["doc_id"].to_numpy()
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    pairs = starts[sizes == 2]
    close = pairs[(signatures[pairs] == signatures[pairs + 1]).sum(axis=1) >= MATCHES]
    left, right = [ids[close]], [ids[close + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        roots, members = forest(_matching(signatures[start : start + size]))
        left.append(ids[start + roots])
        right.append(ids[start + members])
    yield pa.RecordBatch.from_pydict({"left": np.concatenate(left), "right": np.concatenate(right)})


def in_block_pairs(rows: DataFrame, group: str) -> DataFrame:
    """Give each row the block pairs (column ``pair``) in which its group is compared.

    Groups of up to BLOCK rows have one pair. Larger ones are cut into blocks
    by document, and a block meets every other block of its group once.
    """
    large = rows.groupBy(group).count().where(F.col("count") > BLOCK)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(other, lambda b: F.greatest(b, own) * F.col("blocks") + F.least(b, own))
    return (
        rows.join(large, group, "left")
        .withColumn("blocks", blocks.cast("long"))
        .withColumn("pair", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(pairs)))
        .drop("count", "blocks")
    )


def _similar(sizes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    similar = np.empty(shared.shape, bool)
    for low in range(0, len(sizes), BAND):
        band = slice(low, low + BAND)
        union = sizes[band, None] + sizes[None, :] - shared[band]
        similar[band] = (100 * shared[band] >= SIMILAR_PERCENT * union) & (sizes[band, None] > 0)
    return similar


def shared_counts(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many values each pair of sets has in common, as a square matrix."""
    sizes = np.diff(first)
    _, position, counts = np.unique(sets, return_inverse=True, return_counts=True)
    common = counts > 1
    column = (np.cumsum(common) - 1)[position]
    row = np.repeat(np.arange(len(sizes)), sizes)
    row, column = row[common[position]], column[common[position]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    width = max(1, 8_000_000 // len(sizes))
    for low in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        member = np.zeros((len(sizes), width), np.float32)
        member[row[part], column[part] - low] = 1
        for top in range(0, len(sizes), BAND):
            shared[top : top + BAND] += member[top : top + BAND] @ member.T
    return shared


def exact_links(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forest links between sets of sufficient similarity, from exact intersection sizes."""
    sizes = np.diff(first)
    if len(sizes) == 2:
        shared = len(np.intersect1d(sets[: first[1]], sets[first[1] :], assume_unique=True))
        close = 100 * shared >= SIMILAR_PERCENT * (sizes.sum() - shared)
        return (np.array([0]), np.array([1])) if close and sizes.min() else (np.zeros(0, int), np.zeros(0, int))
    shared = shared_counts(sets, first)
    return forest(_similar(sizes.astype(np.float64), shared))


def _family_links(key: tuple, family: pa.Table) -> pa.Table:
    ids = family["doc_id"].to_numpy()
    parts = [shingle_sets(rows["text"]) for batch in family.to_batches() for rows in w.text_slices(batch)]
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    roots, members = exact_links(np.concatenate([s for s, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]))
    return pa.table({"left": ids[roots], "right": ids[members]})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose word shingle sets reach a Jaccard similarity of 0.75, directly or through others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    document it is linked to, itself included) and ``kept`` (whether it is that
    document). Null, empty and blank texts have no shingles and no links.
    Rows with a null ``doc_id`` are left out. A repeated ``doc_id`` gives a row each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = cut_lineage(texts.mapInArrow(
        _signatures,
        "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, signature binary",
    ))
    sets = ["print_a", "print_b", "n_shingles"]
    filled = signed.where("n_shingles > 0").withColumn("part", part_of("doc_id"))
    classes = filled.groupBy(*sets).agg(
        F.min_by(F.struct("doc_id", "keys", "signature"), "doc_id").alias("first"), parts_held().alias("parts")
    )
    postings = classes.select(
        F.explode("first.keys").alias("key"), F.col("first.doc_id").alias("doc_id"), F.col("first.signature").alias("signature")
    )
    candidates = (
        in_block_pairs(postings, "key")
        .select("key", "pair", "doc_id", "signature")
        .repartition("key", "pair")
        .sortWithinPartitions("key", "pair")
        .mapInArrow(_candidate_links, "left long, right long")
    )
    families = connected_components(candidates)
    families = families.union(families.select("component", "component").distinct()).toDF("doc_id", "family")
    links = (
        in_block_pairs(families, "family")
        .join(texts, "doc_id")
        .groupBy("family", "pair")
        .applyInArrow(_family_links, "left long, right long")
    )
    groups = connected_components(links)
    named = classes.select(*sets, "parts", F.col("first.doc_id").alias("node")).join(groups, "node", "left")
    component = F.coalesce("component", "node").alias("component_id")
    members = join_groups(filled.select("doc_id", "part", *sets), named.select(*sets, "parts", component), sets)
    alone = signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return members.select(*columns).union(alone.select(*columns)).withColumn("kept", F.col("component_id") == F.col("doc_id"))
