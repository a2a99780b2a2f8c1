"""Groups of documents whose word n-gram sets overlap, by prefix filters under several global token orders.

Under any fixed order of all shingles, two sets with a Jaccard similarity of t
share a shingle among the first ``size - ceil(t * size) + 1`` of each. So a
pair that shares none under one of several orders cannot be similar:

1. Documents with equal shingle sets form one class, told by two hashes of the set.
2. Each class is posted under its prefix shingles in the first order. Every order puts
   shingles that few documents have first, so most lists hold one class and are dropped.
3. With prefixes longer by k - 1, similar sets share k shingles there. Classes that share fewer only have a
   passage in common by chance and are dropped before any text is moved. The others are candidates. They also have
   to share prefix shingles under the other orders, which deal equally rare shingles differently.
4. What is left is compared on full sets, so every link is exact.

Not every pair of a list is a row: each list first offers its members to a few pivots
only. After that only lists whose members are not all connected stay open. The pairs of
short ones are verified one by one; long ones are compared in blocks inside the tasks,
each family of overlapping lists once, and only links that join its parts come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm import words as w
from closebook.llm.components import connected_components
from closebook.llm.near_duplicates import forest, in_block_pairs, shared_counts, shingle_sets
from closebook.llm.skew import join_groups, part_of, parts_held
from closebook.llm.storage import cut_lineage, stored

SIMILAR_PERCENT = 80
ORDERS = 3
SHARED = 8  # prefix shingles that similar sets share in the first order, if they have as many in common
PIVOTS = 4
SHORT_LIST = 32
FREQUENCY_SLOTS = 1 << 21
FREQUENCY_PARTS = 64
PRINTS = ["print_a", "print_b"]


def _set_prints(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two independent hashes of each shingle set, as the rows of one array."""
    filled = np.diff(first) > 0
    prints = np.zeros((2, len(filled)), np.uint64)
    if len(shingles):
        for seed in (0, 1):
            prints[seed, filled] = np.add.reduceat(w.mix(shingles ^ np.uint64(seed + 1)), first[:-1][filled])
    return prints.view(np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size and the hashes of each row's shingle set."""
    for batch in batches:
        for rows in w.text_slices(batch):
            shingles, first = shingle_sets(rows["text"])
            prints = dict(zip(PRINTS, _set_prints(shingles, first)))
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "n_shingles": np.diff(first), **prints})


def _rarity(texts: DataFrame) -> np.ndarray:
    """About how many texts have a shingle, on a logarithmic scale, by the slot its hash falls into.

    The table has a fixed size. Shingles that share a slot only make the order less sharp; any order gives the same links.
    """
    width = FREQUENCY_SLOTS // FREQUENCY_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_SLOTS, np.uint32)
        for batch in batches:
            for rows in w.text_slices(batch):
                slots = shingle_sets(rows["text"])[0] % np.uint64(FREQUENCY_SLOTS)
                counts += np.bincount(slots.astype(np.int64), minlength=FREQUENCY_SLOTS).astype(np.uint32)
        if counts.any():
            group = int(counts[::997].sum()) % 256  # spreads the tasks' tables over the adding tasks
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(FREQUENCY_PARTS), pa.int32()),
                "share": pa.array([group] * FREQUENCY_PARTS, pa.int32()),
                # Bytes of equal weight stand together, so that the empty ones compress away.
                "counts": [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in counts.astype("<u4").reshape(-1, width)],
            })

    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = np.zeros(8 * width, np.uint8).view("<u8")
        for part in group["counts"]:
            planes = np.frombuffer(part.as_buffer(), np.uint8).reshape(-1, width)
            for weight, plane in enumerate(planes):
                total += plane.astype("<u8") << np.uint64(8 * weight)
        planes = total.view(np.uint8).reshape(-1, 8).T
        return pa.table({"part": group["part"][:1], "share": group["share"][:1], "counts": [planes.tobytes()]})

    schema = "part int, share int, counts binary"
    tables = texts.select("text").mapInArrow(count, schema)
    summed = tables.groupBy("part", "share").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    level = np.zeros((FREQUENCY_PARTS, width), np.uint8)
    for row in summed.collect():
        counts = np.frombuffer(row["counts"], np.uint8).reshape(8, width).T.copy().view("<u8").ravel()
        level[row["part"]] = np.round(4 * np.log2(1 + counts.astype(float)))
    return level.ravel()


def _prefix_size(size: int, percent: int, shared: int = 1) -> int:
    """How many shingles of a set hold ``shared`` of those that it has in common with any similar set."""
    common = -(-percent * size // 100)
    return size - common + min(shared, common)


def _ordered(shingles: np.ndarray, rarity: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of shingles under one of the orders: rare ones first, equally rare ones by a hash of their own."""
    level = rarity[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)].astype(np.uint64)
    return (level << np.uint64(56)) | (w.mix(shingles + np.uint64(order)) >> np.uint64(8))


def _prefixes(
    shingles: np.ndarray, first: np.ndarray, rarity: np.ndarray, order: int, percent: int, shared: int = 1
) -> list[np.ndarray]:
    """The prefix of each set under one of the orders."""
    keys = _ordered(shingles, rarity, order)
    return [np.sort(keys[a:b])[: _prefix_size(int(b - a), percent, shared)] for a, b in zip(first[:-1], first[1:])]


def _postings(texts: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """Shingle sets, by their hashes, under their prefix shingles in the first order: ``token``, ``print_a``, ``print_b``.

    Lists that hold one set only are left out. A task posts copies of a set once.
    """
    shared_rarity = texts.sparkSession.sparkContext.broadcast(rarity)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted = set()
        for batch in batches:
            for rows in w.text_slices(batch):
                shingles, first = shingle_sets(rows["text"])
                prints = _set_prints(shingles, first)
                tokens = _prefixes(shingles, first, shared_rarity.value, 0, percent, SHARED)
                for row, key in enumerate(zip(*prints.tolist())):
                    if key in posted:
                        tokens[row] = tokens[row][:0]
                    posted.add(key)
                owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
                yield pa.RecordBatch.from_pydict({
                    "token": np.concatenate(tokens).view(np.int64), **dict(zip(PRINTS, prints[:, owner]))
                })

    members = Window.partitionBy("token")
    several = F.min("print_a").over(members) < F.max("print_a").over(members)
    posted = texts.select("text").mapInArrow(post, "token long, print_a long, print_b long")
    return posted.withColumn("several", several).where("several").drop("several")


def _least_shared(size: Column, percent: int) -> Column:
    """How many prefix shingles a set of this size shares with a similar one that is no smaller."""
    return F.least(F.lit(SHARED), F.ceil(percent * size / 100))


def _with_partners(postings: DataFrame, percent: int) -> DataFrame:
    """Postings of the classes that share enough prefix shingles with others to be similar to any."""
    smallest_partner = F.ceil(percent * F.col("n_shingles") / 100)
    shared = F.count("*").over(Window.partitionBy("class"))
    return postings.withColumn("shared", shared).where(F.col("shared") >= _least_shared(smallest_partner, percent)).drop("shared")


def _texts_of(needed: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """One text of each ``class`` in ``needed``: ``class``, ``text``. Most other texts are left out where they are read."""
    classes = stored(classes.select("class", "doc_id", *PRINTS).join(needed.select("class").distinct(), "class"))
    wanted = w.slot_table(classes.select("doc_id"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(w.in_slots(wanted, batch["doc_id"].to_numpy().view(np.uint64))))
            for rows in w.text_slices(batch):
                prints = _set_prints(*shingle_sets(rows["text"]))
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "text": rows["text"], **dict(zip(PRINTS, prints))})

    picked = texts.mapInArrow(pick, "doc_id long, text string, print_a long, print_b long")
    # An id may repeat, so the set decides too.
    return picked.join(classes, ["doc_id", *PRINTS]).select("class", "text").dropDuplicates(["class"])


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """The pairs (``left``, ``right``) that pass the filters of all orders and are similar on full sets."""
    shared_rarity = texts.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.text_slices(batch):
                sides = [shingle_sets(rows[name]) for name in ("text", "other")]
                similar = np.ones(rows.num_rows, bool)
                for order in range(1, ORDERS):
                    prefixes = [_prefixes(*side, shared_rarity.value, order, percent) for side in sides]
                    similar &= [len(np.intersect1d(a, b, assume_unique=True)) > 0 for a, b in zip(*prefixes)]
                for row in np.flatnonzero(similar):
                    a, b = (shingles[first[row] : first[row + 1]] for shingles, first in sides)
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    similar[row] = 100 * shared >= percent * (len(a) + len(b) - shared)
                yield rows.select(["left", "right"]).filter(pa.array(similar))

    sides = stored(pairs).select("left", "right", F.explode(F.array("left", "right")).alias("class"))
    both = sides.join(_texts_of(sides, classes, texts), "class").groupBy("left", "right").agg(F.collect_list("text").alias("both"))
    return both.select("left", "right", F.col("both")[0].alias("text"), F.col("both")[1].alias("other")).mapInArrow(
        compare, "left long, right long"
    )


def _fits(left: Column, right: Column, percent: int) -> Column:
    """Whether two set sizes allow the similarity."""
    return 100 * F.least(left, right) >= percent * F.greatest(left, right)


def _sharing_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``left``, ``right``) that stand in enough lists; ``smaller`` is the size of the smaller set."""
    counted = pairs.groupBy("left", "right", "smaller").count()
    return counted.where(F.col("count") >= _least_shared(F.col("smaller"), percent)).select("left", "right")


def _pivot_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each member of a list with the list's pivots, chosen by hashes so that related lists choose alike.

    Pairs that meet in few lists are left to the later steps.
    """
    chosen = [F.min_by(F.struct("class", "n_shingles"), F.xxhash64("class", F.lit(salt))) for salt in range(PIVOTS)]
    pivots = postings.groupBy("token").agg(F.array_distinct(F.array(*chosen)).alias("pivots"))
    pairs = postings.join(pivots, "token").withColumn("pivot", F.explode("pivots")).where(
        (F.col("class") != F.col("pivot.class")) & _fits(F.col("n_shingles"), F.col("pivot.n_shingles"), percent)
    )
    return _sharing_enough(pairs.select(
        F.least("class", "pivot.class").alias("left"),
        F.greatest("class", "pivot.class").alias("right"),
        F.least("n_shingles", "pivot.n_shingles").alias("smaller"),
    ), percent)


def _open_lists(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of the lists whose members are not all connected, with their ``component`` and whether the list is ``short``."""
    known = groups.select(F.col("node").alias("class"), F.col("component").alias("found"))
    labelled = postings.join(known, "class", "left").withColumn("component", F.coalesce("found", "class")).drop("found")
    lists = labelled.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), (F.count("*") <= SHORT_LIST).alias("short")
    )
    return labelled.join(lists.where("low < high").select("token", "short"), "token")


def _pairs_of_short_lists(lists: DataFrame, percent: int) -> DataFrame:
    """The pairs in short lists that no component joins yet and that share enough of these lists.

    A pair that shares a long list too is compared there.
    """
    lists = lists.where("short").select("token", "class", "n_shingles", "component")
    other = lists.toDF("token", "other", "other_size", "other_component")
    apart = (F.col("class") < F.col("other")) & (F.col("component") != F.col("other_component"))
    pairs = lists.join(other, "token").where(apart & _fits(F.col("n_shingles"), F.col("other_size"), percent))
    smaller = F.least("n_shingles", "other_size").alias("smaller")
    return _sharing_enough(pairs.select(F.col("class").alias("left"), F.col("other").alias("right"), smaller), percent)


def _links_of_long_lists(lists: DataFrame, classes: DataFrame, texts: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """Links that join the similar classes of long lists; each family of overlapping lists is compared once, in blocks."""
    lists = lists.where("not short").select("token", "class")
    families = connected_components(lists.join(lists.groupBy("token").agg(F.min("class").alias("lowest")), "token").select("class", "lowest"))
    members = families.union(families.select("component", "component").distinct()).toDF("doc_id", "family")

    shared_rarity = texts.sparkSession.sparkContext.broadcast(rarity)

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        parts = [shingle_sets(rows["text"]) for batch in block.to_batches() for rows in w.text_slices(batch)]
        shingles, sizes = np.concatenate([s for s, _ in parts]), np.concatenate([np.diff(first) for _, first in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        candidates = np.ones((len(sizes), len(sizes)), bool)
        for order in range(1, ORDERS):
            prefixes = _prefixes(shingles, first, shared_rarity.value, order, percent)
            candidates &= shared_counts(np.concatenate(prefixes), np.cumsum([0, *map(len, prefixes)])) > 0
        shared, sizes = shared_counts(shingles, first), sizes.astype(float)
        similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        roots, others = forest(candidates & similar)
        classes = block["doc_id"].to_numpy()
        return pa.table({"left": classes[roots], "right": classes[others]})

    needed = _texts_of(lists, classes, texts).withColumnRenamed("class", "doc_id")
    blocks = in_block_pairs(members, "family").join(needed, "doc_id")
    return blocks.groupBy("family", "pair").applyInArrow(compare, "left long, right long")


def overlap_groups(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose five-word shingle sets reach a Jaccard similarity of ``percent``, directly or through others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per document: ``doc_id``, ``n_shingles`` (distinct shingles; the whole text counts as one when it
    has fewer than five words) and ``component_id`` (the smallest ``doc_id`` of its
    group). Null, empty and blank texts have no shingles and stand alone. Rows with a null
    ``doc_id`` are left out; rows that repeat one are grouped by their own text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    members = cut_lineage(texts.mapInArrow(_fingerprints, "doc_id long, n_shingles long, print_a long, print_b long"))
    sets = [*PRINTS, "n_shingles"]
    filled = members.where("n_shingles > 0").withColumn("part", part_of("doc_id"))
    classes = filled.groupBy(*sets).agg(F.min("doc_id").alias("doc_id"), parts_held().alias("parts"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()))

    rarity = _rarity(texts)
    postings = _postings(texts, rarity, percent).join(classes.select(*sets, "class"), PRINTS)
    postings = stored(_with_partners(postings.select("token", "class", "n_shingles").distinct(), percent))

    links = cut_lineage(_verified(_pivot_pairs(postings, percent), classes, texts, rarity, percent))
    lists = cut_lineage(_open_lists(postings, connected_components(links)))
    links = links.union(_verified(_pairs_of_short_lists(lists, percent), classes, texts, rarity, percent))
    groups = connected_components(links.union(_links_of_long_lists(lists, classes, texts, rarity, percent)))

    labelled = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    components = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(components, "component").select(*sets, "parts", "component_id")
    columns = ["doc_id", "n_shingles", "component_id"]
    alone = members.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return join_groups(filled, named, sets).select(*columns).union(alone.select(*columns))
