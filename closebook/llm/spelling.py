"""Spelling variants: words one letter apart, found through a dictionary of trie-node pairs.

The words form one trie, and read backwards another. Every node has a number. A
word with one position left out is then a pair of integers: the node of the part
before it and the reversed node of the part after it. Two words that differ in one letter
share the pair of that position; a word that lacks a letter has the pair of the
longer word at the place where the letter would stand. Equal pairs are exact neighbours,
so nothing is compared letter by letter, and a pair has at most one member per
letter of the alphabet and one shorter word.

The tries are numbered from sorted words: each word adds the nodes that it does
not share with the word before it. Sorted ranges are numbered side by side, and the
path along each boundary is handed on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from closebook.llm.storage import cut_lineage
from closebook.llm.words import text_buffer, text_slices

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_RATIO = 5
TYPO_RATE = 199  # one in so many distinct runs of a document loses a letter

_LEAD = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8


def _crc_table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(0xEDB88320), values >> 1)
    return values


_CRC = _crc_table()


def letter_runs(column: pa.Array, least_letters: int = 1) -> tuple[pa.Array, np.ndarray]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case, and each run's row."""
    data, offsets = text_buffer(column)
    lead = data == _LEAD
    letters = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | lead
    letters[1:] |= lead[:-1]
    inside = np.concatenate([[False], letters, [False]])
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    accents = np.concatenate([[0], np.cumsum(lead)])
    long = ends - starts - (accents[ends] - accents[starts]) >= least_letters
    starts, ends = starts[long], ends[long]
    sizes = ends - starts
    wanted = np.zeros(len(data) + 1, np.int8)
    wanted[starts] += 1
    wanted[ends] -= 1  # runs never touch unless a text ends there, where both cancel out
    text = data[np.cumsum(wanted[:-1], dtype=np.int8) > 0]
    text = np.where((text >= 0x41) & (text <= 0x5A), text + 0x20, text).astype(np.uint8)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    runs = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(text))
    return runs, np.searchsorted(offsets, starts, side="right") - 1


def _checksums(runs: pa.Array, rows: np.ndarray, prefixes: list[bytes]) -> np.ndarray:
    """crc32 of each run's bytes after the prefix of its row."""
    _, bounds, text = runs.buffers()
    bounds = np.frombuffer(bounds, np.int64)[: len(runs) + 1]
    text = np.frombuffer(text, np.uint8) if text is not None else np.zeros(0, np.uint8)
    state = np.array([zlib.crc32(prefix) for prefix in prefixes], np.uint32)[rows] ^ np.uint32(0xFFFFFFFF)
    at, left = bounds[:-1].copy(), np.arange(len(runs))
    while len(left):
        state[left] = _CRC[(state[left] ^ text[at[left]]) & 0xFF] ^ (state[left] >> np.uint32(8))
        at[left] += 1
        left = left[at[left] < bounds[left + 1]]
    return state ^ np.uint32(0xFFFFFFFF)


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, typo_rate: int | None = None) -> DataFrame:
    """How often each run of letters occurs in all texts: ``word``, ``n``.

    Reads ``doc_id`` and ``text``; null texts have no words. With ``typo_rate``,
    one in so many runs, chosen by the crc32 of ``<doc_id>:<run>``, loses the letter that
    the checksum points to, which plants misspellings at a known rate.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        held = 0
        for batch in batches:
            for rows in text_slices(batch):
                runs, row = letter_runs(rows["text"], least_letters)
                if typo_rate:
                    prefixes = [f"{doc}:".encode() for doc in rows["doc_id"].to_pylist()]
                    sums = _checksums(runs, row, prefixes)
                    chosen = sums % np.uint32(typo_rate) == 0
                    damaged = [
                        run[: h % len(run)] + run[h % len(run) + 1 :]
                        for run, h in zip(runs.filter(pa.array(chosen)).to_pylist(), sums[chosen].tolist())
                    ]
                    kept = [word for word in damaged if len(word) >= least_letters]
                    runs = pa.concat_arrays([runs.filter(pa.array(~chosen)), pa.array(kept, pa.large_string())])
                parts.append(_counted(runs))
                held += len(parts[-1])
                if held > 1_000_000:
                    parts = [_merged(parts)]
                    held = len(parts[0])
                    if held > 500_000:
                        yield from parts.pop().to_batches()
                        held = 0
        if parts:
            yield from _merged(parts).to_batches()

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(runs: pa.Array) -> pa.Table:
    counts = pc.value_counts(runs)
    return pa.table({"word": counts.field(0).cast(pa.string()), "n": counts.field(1)})


def _merged(parts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def _shared_letters(a: str, b: str) -> int:
    """Length of the common beginning."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    low, high = 0, most  # a[:low] is shared, a[:high] is not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class _TriePath:
    """Numbers trie nodes while sorted words go by; 0 is the root, and the first word's nodes are 0 to its length."""

    def __init__(self):
        self.before, self.path, self.nodes = "", np.zeros(1, np.int64), 1

    def step(self, word: str) -> np.ndarray:
        """The numbers of the nodes from the root to the end of ``word``."""
        shared = _shared_letters(self.before, word)
        added = len(word) - shared
        self.path = np.concatenate([self.path[: shared + 1], np.arange(self.nodes, self.nodes + added)])
        self.before, self.nodes = word, self.nodes + added
        return self.path


def _joined_path(path: np.ndarray, start: int, inherited: np.ndarray) -> np.ndarray:
    """Numbers of one sorted range as numbers of the whole trie.

    The range begins at ``start``; its first nodes are those ``inherited`` from the range before.
    """
    known = path < len(inherited)
    return np.where(known, inherited[np.where(known, path, 0)], path + start)


def number_nodes(words: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name``: the numbers of the trie nodes along the text in ``key``, from the root to its end.

    Equal beginnings have equal numbers in all rows, different ones never. The
    driver sees one word and its path per sorted range. ``key`` holds no nulls or repeats.
    """
    ordered = cut_lineage(
        words.repartitionByRange(key).sortWithinPartitions(key).withColumn("range", F.spark_partition_id())
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first, number = _TriePath(), None, None
        for batch in batches:
            for word in batch[key].to_pylist():
                if first is None:
                    first, number = word, batch["range"][0].as_py()
                trie.step(word)
        if first is not None:
            row = {"range": number, "first": first, "last": trie.before, "path": trie.path.tolist(), "nodes": trie.nodes}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("range", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("path", pa.list_(pa.int64())), ("nodes", pa.int64()),
            ]))

    summary = ordered.select(key, "range").mapInArrow(
        summarise, "range int, first string, last string, path array<long>, nodes long"
    )
    starts, before, path, total = {}, "", np.zeros(1, np.int64), 1
    for part in summary.orderBy("range").collect():
        inherited = path[: _shared_letters(before, part["first"]) + 1]
        starts[part["range"]] = total, inherited
        path = _joined_path(np.array(part["path"]), total, inherited)
        before, total = part["last"], total + part["nodes"]

    def number_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _TriePath()
        for batch in batches:
            paths = [
                _joined_path(trie.step(word), *starts[number])
                for word, number in zip(batch[key].to_pylist(), batch["range"].to_pylist())
            ]
            yield batch.drop_columns("range").append_column(name, pa.array(paths, pa.list_(pa.int64())))

    return ordered.mapInArrow(number_all, StructType(words.schema.fields).add(name, ArrayType(LongType())))


def neighbour_pairs(words: DataFrame) -> DataFrame:
    """The dictionary: every word under the node pairs of its left-out letters and of its gaps.

    ``words`` has distinct ``word`` and their ``n``. Returns ``before`` and
    ``after`` (node numbers), ``word``, ``n``, ``gap`` (the pair stands for a letter to insert)
    and ``first`` (the letter left out is the first of its run, so that a shorter word
    is counted once however many equal letters stand there).
    """
    ahead = number_nodes(words, "word", "ahead")
    back = number_nodes(words.select(F.reverse("word").alias("reversed")), "reversed", "back")
    letters = F.split("word", "")
    n_letters = F.size("ahead") - 1
    tails = F.reverse("back")  # the node of what follows each gap
    gaps = F.transform(F.arrays_zip(F.col("ahead").alias("before"), tails.alias("after")), lambda pair: F.struct(
        pair["before"].alias("before"), pair["after"].alias("after"), F.lit(True).alias("gap"), F.lit(False).alias("first")
    ))
    left_out = F.transform(F.sequence(F.lit(0), n_letters - 1), lambda i: F.struct(
        F.get("ahead", i).alias("before"),
        F.get(tails, i + 1).alias("after"),
        F.lit(False).alias("gap"),
        F.coalesce(F.get("letters", i) != F.get("letters", i - 1), F.lit(True)).alias("first"),
    ))
    return (
        ahead.join(back.select(F.reverse("reversed").alias("word"), "back"), "word")
        .withColumn("letters", letters)
        .select("word", "n", F.explode(F.concat(gaps, left_out)).alias("pair"))
        .select("pair.*", "word", "n")
    )


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: ``word``, ``n_near`` (how many) and ``nearest`` (``n`` and ``word`` of the most frequent).

    Words are near when they differ by one letter inserted, deleted or replaced.
    Ties go to the first word in code-point order. ``words`` as in ``neighbour_pairs``.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "gap", "first")
    groups = neighbour_pairs(words).groupBy("before", "after").agg(F.collect_list(member).alias("members"))

    def near(one: Column) -> Column:
        # Two words with a letter left out differ in that letter; a gap is a letter shorter.
        return F.filter("members", lambda other: (other["word"] != one["word"]) & F.when(
            one["gap"], other["first"]).otherwise(~other["gap"] | one["first"]))

    found = F.transform("members", lambda one: F.struct(
        one["word"].alias("word"), F.size(near(one)).alias("n_near"), F.array_min(near(one)).alias("best")
    ))
    return (
        groups.where(F.size("members") > 1)
        .select(F.inline(found))
        .where("n_near > 0")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), F.col("best.word").alias("word")).alias("nearest"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the end: ``word``, ``root``. Each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(onward, "root", "left").select("word", "root", "next"))
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Group words with the more frequent spellings they probably stand for.

    ``words`` has distinct ``word`` and their ``n`` (see ``word_counts``). A word's ``form`` is the
    most frequent word one letter away, if it occurs at least ``form_ratio`` (more than 1)
    times as often. Returns ``word``, ``form``, ``root`` (the last of the forms that follow
    on each other, the word itself without one), ``n``, ``n_near`` and ``form_n``.
    """
    words = cut_lineage(words.select("word", "n"))
    nearest = F.when(F.col("nearest.n") >= form_ratio * F.col("n"), F.col("nearest"))
    grouped = cut_lineage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), nearest.alias("form")
    ))
    roots = _roots(grouped.where("form is not null").select("word", F.col("form.word").alias("form")))
    return grouped.join(roots, "word", "left").select(
        "word",
        F.col("form.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        F.col("form.n").alias("form_n"),
    )
