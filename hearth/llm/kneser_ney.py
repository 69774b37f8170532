"""Log-probabilities of texts under an interpolated modified Kneser-Ney model.

The model is a trigram model over words.  Spark counts words and runs of three
words over all training texts; the counts are stored as sorted arrays of hashes,
cut into files by hash, in the shared work folder.  Scoring tasks map these files
into memory, so they read only the pages that their words touch, however large
the model is.  The work folder must therefore be mounted on every machine.

A run of three is chosen by how often it occurs, and backs off to pairs and then
to words, which count by how many different words precede them.

Words are known by 64-bit hashes, and a word's number is its place in the sorted
hashes.  Tasks count within blocks of text before anything is shuffled, and send
packed arrays, so a frequent word costs no more than a rare one.  Pairs and runs
of three are found by 32 bits of their hash within a narrow range, which takes an
unseen one for a seen one about once in a hundred million times.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.tables import lower_words, stored
from hearth.session import work_dir

# Stands for the end of a text, and for both words that precede its first one.
END = b""
# Distinct words and counted runs in one file, bytes of text handled at a time,
# word hashes a task remembers, and bits that three local word numbers may take
# to be sorted as one number.
FILE_WORDS = 1 << 21
FILE_RUNS = 1 << 21
BYTES_AT_ONCE = 6_000_000
REMEMBERED = 500_000
KEY_BITS = 63
# Kept of each word: how often another token follows it, how many different ones
# do so once, twice and more often, and how many different ones it follows.
STATS = ("followed", "once", "twice", "more", "follows")


class Hashes(dict):
    """Hashes of words, computed once while they are remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word, 42)
        return value


def token_blocks(texts: pa.Array, known: Hashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of the texts, ends included, and the number of tokens of each
    text, for some texts at a time.  NULL counts as empty."""
    texts, size, block = texts.cast(pa.large_binary()), 0, []
    for row, text in enumerate(texts, 1):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        block.append([*lower_words(data), END])
        size += len(data)
        if size > BYTES_AT_ONCE or row == len(texts):
            if len(known) > REMEMBERED:
                known.clear()
            counts = np.array([len(words) for words in block])
            yield np.fromiter(map(known.__getitem__, chain.from_iterable(block)),
                              np.uint64, counts.sum()), counts
            size, block = 0, []


def pack(columns: np.ndarray) -> bytes:
    """Compress whole numbers, given as rows of equal length.  The first row is
    sorted and kept as differences, and bytes of equal weight lie together."""
    columns = np.array(columns, "<i8", order="C")
    columns[0, 1:] = np.diff(columns[0].copy())
    planes = np.ascontiguousarray(columns.view(np.uint8).reshape(-1, 8).T)
    return columns.shape[1].to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, rows: int) -> np.ndarray:
    length = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], rows * length * 8, "zstd", asbytes=True), np.uint8)
    columns = np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").reshape(rows, length)
    columns[0] = np.cumsum(columns[0])
    return columns


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name at once: a repeated task replaces the
    file by an equal one, and no reader sees half of it."""
    part = f"{folder}/.{name}-{os.getpid()}-{os.urandom(4).hex()}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}.npy")


def first_of_equal(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def sum_by(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    starts = first_of_equal(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def mix(keys: np.ndarray, more: np.ndarray | int = 0) -> np.ndarray:
    """Evenly spread 64-bit hashes of pairs, or of pairs and the words after them."""
    mixed = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(more, np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def spread(keys: np.ndarray, files: int) -> np.ndarray:
    """The file of each pair: a mix of both words, so that no word fills one."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(files)).astype(np.int64)


def joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for a pair of word numbers."""
    return before.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)


def count_kinds(counts: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Of each run of counts the sum, and how many are one, two and more."""
    return [np.add.reduceat(x.astype(np.int64), starts)
            for x in (counts, counts == 1, counts == 2, counts > 2)]


def save_counts(folder: str, name: str, hashes: np.ndarray, values: np.ndarray) -> None:
    """Store rows of counts under hashes.  The first bits of a hash name a range of
    about 16 rows, and 32 more bits are kept.  The first count of a row is its largest;
    rows that do not fit into bytes are kept apart, with 255 in their place."""
    order = np.argsort(hashes)
    hashes, values = hashes[order], values[order]
    bits = max(1, len(hashes).bit_length() - 4)
    ranges = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    large = np.flatnonzero(values[:, 0] > 254)
    save(folder, f"{name}-ranges", ranges.astype(np.uint32))
    save(folder, f"{name}-hashes", (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32))
    save(folder, f"{name}-counts", np.minimum(values, 255).astype(np.uint8))
    save(folder, f"{name}-large", np.column_stack([large, values[large]]))


class Model(NamedTuple):
    """Where the arrays lie, and the totals that every probability needs."""

    folder: str
    word_bits: int
    word_starts: tuple[int, ...]
    run_files: int
    tokens: int = 0
    discounts: tuple[float, ...] = (0.0,) * 4
    pair_discounts: tuple[float, ...] = (0.0,) * 4
    word_discounts: tuple[float, ...] = (0.0,) * 4
    pair_types: int = 0
    word_backoff: float = 1.0


class Arrays:
    """The stored arrays, mapped into memory file by file when first used."""

    def __init__(self, model: Model):
        self.model, self.files = model, {}

    def array(self, name: str) -> np.ndarray:
        if name not in self.files:
            self.files[name] = np.load(f"{self.model.folder}/{name}.npy", mmap_mode="r")
        return self.files[name]

    def _groups(self, file: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(file, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(file[order])) + 1):
            if len(rows):
                yield int(file[rows[0]]), rows

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for unknown ones."""
        out = np.full(len(hashes), -1)
        for file, rows in self._groups(word_file(hashes, self.model.word_bits)):
            start = self.model.word_starts[file]
            if self.model.word_starts[file + 1] > start:
                stored = self.array(f"words-{file}")
                at = np.minimum(np.searchsorted(stored, hashes[rows]), len(stored) - 1)
                out[rows] = np.where(stored[at] == hashes[rows], start + at, -1)
        return out

    def word_values(self, name: str, ids: np.ndarray) -> np.ndarray:
        """What an array stores of known words; each may have a row of values."""
        starts = np.array(self.model.word_starts)
        out = np.zeros((len(ids), len(STATS)) if name == "stats" else len(ids))
        for file, rows in self._groups(np.searchsorted(starts, ids, side="right") - 1):
            out[rows] = self.array(f"{name}-{file}")[ids[rows] - starts[file]]
        return out

    def counts(self, kind: str, pairs: np.ndarray, hashes: np.ndarray, width: int = 1) -> np.ndarray:
        """Rows of counts stored for hashes, in the files of their pairs; 0 where none are."""
        out = np.zeros((len(pairs), width), np.int64)
        for file, rows in self._groups(spread(pairs, self.model.run_files)):
            if not os.path.exists(f"{self.model.folder}/{kind}-{file}-large.npy"):
                continue
            ranges, stored, counts, large = (self.array(f"{kind}-{file}-{part}")
                                             for part in ("ranges", "hashes", "counts", "large"))
            bits = len(ranges).bit_length() - 1
            rows = rows[np.argsort(hashes[rows])]
            place = (hashes[rows] >> np.uint64(64 - bits)).astype(np.int64)
            wanted = (hashes[rows] << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            at, end = ranges[place].astype(np.int64), ranges[place + 1].astype(np.int64)
            last = end
            while (open_ := at < end).any():
                middle = (at + end) // 2
                less = open_ & (stored[np.minimum(middle, len(stored) - 1)] < wanted)
                at, end = np.where(less, middle + 1, at), np.where(less, end, middle)
            found = at < last
            found[found] = stored[at[found]] == wanted[found]
            rows, at = rows[found], at[found]
            out[rows] = counts[at]
            big = out[rows, 0] == 255
            out[rows[big]] = large[np.searchsorted(large[:, 0], at[big]), 1:]
        return out


def word_file(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


@lru_cache(maxsize=1)
def arrays(model: Model) -> Arrays:
    return Arrays(model)


def shifted(values: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """What stands before each token; ``first`` before the first one of a text."""
    before = np.r_[first, values[:-1]]
    before[starts] = first
    return before


def count_runs(place: np.ndarray, starts: np.ndarray, end: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of three tokens in order, given as three rows, and their counts.
    Tokens are numbers below ``words``."""
    before = shifted(place, starts, end)
    runs, bits = np.stack([shifted(before, starts, end), before, place]), int(words).bit_length()
    if 3 * bits > KEY_BITS:  # a single text of over two million different words
        return np.unique(runs, axis=1, return_counts=True)
    keys, counts = np.unique((runs[0] << 2 * bits) | (runs[1] << bits) | runs[2], return_counts=True)
    return np.stack([keys >> 2 * bits, keys >> bits, keys]) & ((1 << bits) - 1), counts


def discounts(of_counts: np.ndarray) -> tuple[float, ...]:
    """What to take off a count of 0, 1, 2 and 3 or more, from how many things
    were counted once, twice, three and four times.  Counts too sparse to tell
    give a half."""
    n1, n2, n3, n4 = (float(n) for n in of_counts)
    if not (n1 and n2 and n3):
        return (0.0, 0.5, 0.5, 0.5)
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *(min(max(d, 0.05), k) for k, d in enumerate(raw, 1)))


def mounted(path: str) -> str:
    """The file path of a shared folder, which has to be mounted."""
    if path.startswith("file:"):
        return "/" + path[5:].lstrip("/")
    if "://" in path:
        raise ValueError(f"the model is memory-mapped: spark.checkpoint.dir must be a mounted "
                         f"folder, not {path}")
    return path


def train(docs: DataFrame, column: str = "text") -> Model:
    """Count the words and runs of three words of all texts of ``docs`` and store the model."""
    folder = mounted(work_dir(docs.sparkSession, "language-model"))
    os.makedirs(folder)
    texts = docs.select(F.col(column).cast("string").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Hashes()
        for batch in batches:
            for hashes, _ in token_blocks(batch.column(0), known):
                words, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    words = stored(texts.mapInArrow(count_words, "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = max(0, (distinct // FILE_WORDS).bit_length())
    file = F.shiftrightunsigned("word", 64 - bits).cast("int") if bits else F.lit(0)

    def save_words(table: pa.Table) -> pa.Table:
        hashes = table["word"].to_numpy().view(np.uint64)
        order, name = np.argsort(hashes), table["file"][0].as_py()
        save(folder, f"words-{name}", hashes[order])
        save(folder, f"uses-{name}", table["n"].to_numpy()[order])
        return pa.table({"file": pa.array([name], pa.int32()), "size": [len(order)]})

    sizes = dict(words.withColumn("file", file).groupBy("file").applyInArrow(
        save_words, "file int, size long").collect())
    starts = np.cumsum([0, *(sizes.get(i, 0) for i in range(1 << bits))])
    model = Model(folder, bits, tuple(starts.tolist()), 1 + tokens // FILE_RUNS, tokens)
    return _count_runs(texts, model) if tokens else model


def _by_file(files: np.ndarray, columns: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
    """Packed columns for each file that they belong to."""
    order = np.argsort(files, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(files[order])) + 1):
        yield pa.record_batch({"file": pa.array([files[rows[0]]], pa.int32()), "kind": [kind],
                               "packed": pa.array([pack(columns[:, rows])], pa.binary())})


def _of_counts(counts: np.ndarray, kind: str) -> Iterator[pa.RecordBatch]:
    """How many counts are 1 to 4."""
    return _by_file(np.full(4, -1), np.stack([np.arange(1, 5), [(counts == k).sum() for k in range(1, 5)]]),
                    kind)


def _count_runs(texts: DataFrame, model: Model) -> Model:
    packed = "file int, kind string, packed binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = arrays(model), Hashes()
        for batch in batches:
            for hashes, counts in token_blocks(batch.column(0), known):
                words, place = np.unique(hashes, return_inverse=True)
                (earlier, before, after), times = count_runs(
                    place, np.cumsum(counts) - counts, np.searchsorted(words, np.uint64(known[END])),
                    len(words))
                ids = own.word_ids(words)
                pairs = joined(ids[earlier], ids[before])
                yield from _by_file(spread(pairs, model.run_files),
                                    np.stack([pairs.view(np.int64), ids[after], times]), "runs")

    def save_runs(table: pa.Table) -> pa.Table:
        """Store the runs of a file, and pass on how many words precede each pair."""
        name = table["file"][0].as_py()
        pairs, after, counts = np.hstack([unpack(x.as_py(), 3) for x in table["packed"]])
        contexts, place = np.unique(pairs.view(np.uint64), return_inverse=True)
        runs, counts = sum_by(place << 32 | after, counts)
        place, after = runs >> 32, runs & 0xFFFFFFFF
        pairs = contexts[place]
        save_counts(model.folder, f"runs-{name}", mix(pairs, after), counts[:, None])
        followed = np.stack(count_kinds(counts, first_of_equal(place)), axis=1)
        # A pair followed once needs no row, but for the start of a text, which is no pair in one.
        kept = (followed[:, 0] > 1) | (contexts >> np.uint64(32) == contexts & np.uint64(0xFFFFFFFF))
        save_counts(model.folder, f"contexts-{name}", mix(contexts[kept]), followed[kept])
        later, preceded = np.unique(joined(pairs & np.uint64(0xFFFFFFFF), after), return_counts=True)
        return pa.Table.from_batches([
            *_by_file(spread(later, model.run_files), np.stack([later.view(np.int64), preceded]), "pairs"),
            *_of_counts(counts, "of runs")])

    def save_pairs(table: pa.Table) -> pa.Table:
        name = table["file"][0].as_py()
        if name < 0:
            return table
        pairs, counts = np.hstack([unpack(x.as_py(), 2) for x in table["packed"]])
        pairs, counts = sum_by(pairs.view(np.uint64), counts)
        save_counts(model.folder, f"pairs-{name}", mix(pairs), counts[:, None])
        before, after = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF))
        first = first_of_equal(before)
        followed = np.stack([before[first], *count_kinds(counts, first)])
        follows = np.stack(np.unique(after.astype(np.int64), return_counts=True))
        starts = np.array(model.word_starts)
        return pa.Table.from_batches([
            *_by_file(np.searchsorted(starts, followed[0], side="right") - 1, followed, "followed"),
            *_by_file(np.searchsorted(starts, follows[0], side="right") - 1, follows, "follows"),
            *_of_counts(counts, "of pairs")])

    def save_stats(table: pa.Table) -> pa.Table:
        name = table["file"][0].as_py()
        start, end = model.word_starts[name:name + 2]
        stats = np.zeros((end - start, len(STATS)), np.int64)
        for kind, data in zip(table["kind"].to_pylist(), table["packed"].to_pylist(), strict=True):
            ids, *values = unpack(data, 5 if kind == "followed" else 2)
            at = slice(0, 4) if kind == "followed" else slice(4, 5)
            stats[ids - start, at] += np.stack(values, axis=1)
        save(model.folder, f"stats-{name}", stats)
        follows = stats[:, 4]
        return pa.table({"types": [follows.sum()], "more": [(follows > 2).sum()],
                         "of_counts": pa.array([[(follows == k).sum() for k in range(1, 5)]],
                                               pa.list_(pa.int64()))})

    counted = texts.mapInArrow(count, packed)
    for save_file in (save_runs, save_pairs):
        counted = counted.groupBy("file").applyInArrow(save_file, packed)
    counted = stored(counted, "pair-statistics")
    # A few numbers from each file of runs, of pairs, and of words.
    of_counts = {"of runs": 0, "of pairs": 0}
    for r in counted.where("file = -1").collect():
        of_counts[r.kind] += unpack(r.packed, 2)[1]
    rows = counted.where("file >= 0").groupBy("file").applyInArrow(
        save_stats, "types long, more long, of_counts array<long>").collect()
    of_words, types = np.sum([r.of_counts for r in rows], axis=0), sum(r.types for r in rows)
    off = discounts(of_words)
    left = off[1] * of_words[0] + off[2] * of_words[1] + off[3] * sum(r.more for r in rows)
    return model._replace(discounts=discounts(of_counts["of runs"]),
                          pair_discounts=discounts(of_counts["of pairs"]), word_discounts=off,
                          pair_types=types, word_backoff=float(left / types))


def above(counts: np.ndarray, off: tuple[float, ...]) -> np.ndarray:
    """Counts less their discounts."""
    return np.maximum(counts - np.array(off)[np.minimum(counts, 3).astype(int)], 0)


def left_over(stats: np.ndarray, off: tuple[float, ...]) -> np.ndarray:
    """The share that discounts leave to shorter runs, from rows of how often something
    is followed and by how many things once, twice and more; all of it if never."""
    return np.where(stats[:, 0] > 0, stats[:, 1:4] @ off[1:] / np.maximum(stats[:, 0], 1), 1)


def block_scores(own: Arrays, hashes: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """For each text its tokens, known tokens, add-one unigram score and model score."""
    model, distinct = own.model, own.model.word_starts[-1]
    words, place = np.unique(hashes, return_inverse=True)
    ids = own.word_ids(words)
    known = ids >= 0
    uses, stats = np.zeros(len(ids)), np.zeros((len(ids), len(STATS)))
    uses[known] = own.word_values("uses", ids[known])
    stats[known] = own.word_values("stats", ids[known])
    alone = model.word_backoff / (distinct + 1) + above(
        stats[:, 4], model.word_discounts) / max(model.pair_types, 1)

    starts = np.cumsum(counts) - counts
    before = shifted(place, starts, np.searchsorted(words, np.uint64(end)))
    both = np.flatnonzero(known[place] & known[before])
    pairs = joined(ids[before], ids[place])
    different, pair = np.unique(pairs[both], return_inverse=True)
    seen = np.zeros(len(hashes), np.int64)
    seen[both] = own.counts("pairs", different, mix(different))[pair, 0]
    chance = left_over(stats, model.pair_discounts)[before] * alone[place] + above(
        seen, model.pair_discounts) / np.maximum(stats[before, 0], 1)

    # The pair before each token, which occurred in training if it was seen above; a
    # text's first token follows two ends.
    earlier = np.r_[pairs[:1], pairs[:-1]]
    context = np.r_[0, seen[:-1]] > 0
    start = ids[before[0]]
    earlier[starts], context[starts] = joined(start, start), start >= 0
    after = np.flatnonzero(context)
    different, pair = np.unique(earlier[after], return_inverse=True)
    followed = own.counts("contexts", different, mix(different), 4)
    followed[followed[:, 0] == 0] = 1, 1, 0, 0
    run = np.zeros(len(after), np.int64)
    likely = np.flatnonzero(seen[after])
    asked = after[likely]
    run[likely] = own.counts("runs", earlier[asked], mix(earlier[asked], ids[place[asked]]))[:, 0]
    chance[after] = left_over(followed, model.discounts)[pair] * chance[after] + above(
        run, model.discounts) / followed[pair, 0]
    base = np.log10((uses + 1) / (model.tokens + distinct + 1))
    return np.stack([counts, *(np.add.reduceat(x, starts) for x in (
        known[place].astype(float), base[place], np.log10(chance)))])


def score_texts(docs: DataFrame, model: Model, column: str = "text") -> DataFrame:
    """``docs`` with the struct ``language``: ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``base_score`` (log10 under an add-one
    unigram model) and ``score`` (log10 under the model).

    A NULL text counts as empty and is scored by its end alone.  Words never seen
    share the chance of one word.  A column named ``language`` is replaced.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()),
                      ("base_score", pa.float64()), ("score", pa.float64())])

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def language(texts: pa.Array) -> pa.Array:
        own, known = arrays(model), Hashes()
        found = [block_scores(own, hashes, counts, known[END])
                 for hashes, counts in token_blocks(texts, known)]
        values = np.hstack(found) if found else np.empty((4, 0))
        return pa.StructArray.from_arrays([pa.array(v.astype(f.type.to_pandas_dtype()), f.type)
                                           for v, f in zip(values, kind, strict=True)], fields=list(kind))

    return docs.withColumn("language", language(F.col(column).cast("string")))
