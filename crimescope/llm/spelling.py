"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

Words are compared by their letter counts first.  One inserted or deleted letter changes one count by
one, and a replaced letter two, so words one edit apart are at most two apart in L1 distance.  K-d trees
over the letter counts, one for each word length, find them: a search goes into a box only if the word
can reach it within those changes.  Trees built from a bounded sample deal all words to cells; each cell
then searches a tree of its own, and compares the order of the letters of what is left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.session import checkpoint_root, run_folder

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Different words that a task counts before it hands them on.
HELD_WORDS = 500_000
MIN_LENGTH, MIN_COUNT = 6, 5
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 5

# Letters are counted in this many places: a to z in their own, others together in the rest.  Counts end
# at HIGHEST.  Both can only bring words nearer, never apart.
PLACES, HIGHEST = 64, 100
# Words from which the trees that deal out all words are built, and words that a cell should hold.
SAMPLE_WORDS, CELL_WORDS = 100_000, 2_000
LEAF_WORDS = 24


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of `min_length` letters or more in the texts of `docs`, and how often each occurs: word, n.

    A word is an unbroken run of Latin letters, with A to Z lower-cased.  Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              names=["word", "n"])

        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for run, n in Counter(RUN.findall(text.as_py() or "")).items():
                    if len(run) >= min_length:
                        held[run.translate(LOWER)] += n
                if len(held) > HELD_WORDS:
                    yield packed()
                    held.clear()
        yield packed()

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    places = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (PLACES - 26))
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(rows * PLACES + places, minlength=len(words) * PLACES)
    return np.minimum(counts, HIGHEST).astype(np.int8).reshape(len(words), PLACES)


def reaches(counts: np.ndarray, low: np.ndarray, high: np.ndarray, longer: int) -> np.ndarray:
    """Whether one edit can take each word into the box from `low` to `high`, whose words are `longer` letters longer.

    An edit adds a letter unless it makes the word shorter, and takes one away unless it makes it longer.
    """
    return ((np.maximum(low - counts, 0).sum(-1, dtype=np.int16) <= (longer >= 0))
            & (np.maximum(counts - high, 0).sum(-1, dtype=np.int16) <= (longer <= 0)))


class LetterTree:
    """K-d tree over rows of letter counts; its leaves are numbered from 0.

    Boxes cover the whole space between the splits, or only the given rows if they are `complete`.
    """

    def __init__(self, counts: np.ndarray, leaf_rows: int, complete: bool = False):
        self.leaves: list[np.ndarray] = []
        whole = np.zeros(PLACES, np.int8), np.full(PLACES, HIGHEST, np.int8)
        self.root = self._grow(counts, np.arange(len(counts)), leaf_rows, complete, *whole)

    def _grow(self, counts, rows, leaf_rows, complete, low, high):
        held = counts[rows]
        if complete and len(rows):
            low, high = held.min(0), held.max(0)
        if len(rows) > leaf_rows:
            place = int(held.std(0).argmax())
            values = held[:, place]
            at = min(int(np.median(values)), int(values.max()) - 1)
            if values.min() <= at:
                below, above = high.copy(), low.copy()
                below[place], above[place] = at, at + 1
                return (low, high, place, at, self._grow(counts, rows[values <= at], leaf_rows, complete, low, below),
                        self._grow(counts, rows[values > at], leaf_rows, complete, above, high))
        # Few rows, or rows with the same counts.
        self.leaves.append(rows)
        return low, high, None, len(self.leaves) - 1

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf in which each row belongs."""
        found, todo = np.zeros(len(counts), np.int64), [(self.root, np.arange(len(counts)))]
        while todo:
            node, rows = todo.pop()
            if node[2] is None:
                found[rows] = node[3]
            elif len(rows):
                below = counts[rows, node[2]] <= node[3]
                todo += [(node[4], rows[below]), (node[5], rows[~below])]
        return found

    def search(self, counts: np.ndarray, longer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that some of the words can reach by one edit, each with the rows of those words."""
        todo = [(self.root, np.arange(len(counts)))]
        while todo:
            node, rows = todo.pop()
            rows = rows[reaches(counts[rows], node[0], node[1], longer)]
            if len(rows):
                if node[2] is None:
                    yield node[3], rows
                else:
                    todo += [(node[4], rows), (node[5], rows)]


def one_edit_apart(one: str, other: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(one) > len(other):
        one, other = other, one
    same = 0
    while same < len(one) and one[same] == other[same]:
        same += 1
    return one != other and one[same + (len(one) == len(other)):] == other[same + 1:]


def _deal(trees: dict[int, LetterTree]):
    """Sends each word to its own cell, and as a search to every cell that one edit can take it to."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            lengths, n = np.array([len(word) for word in words], np.int64), batch.column(1).to_numpy()
            parts = []  # length of the cell's words, cell, rows, whether they search there
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(words[rows].tolist())
                # Words of a length that the sample lacks share one cell.
                home = trees[length].home(counts) if length in trees else np.zeros(len(rows), np.int64)
                parts.append((np.full(len(rows), length), home, rows, False))
                for longer in (-1, 0, 1):
                    tree = trees.get(length + longer)
                    for cell, found in tree.search(counts, longer) if tree else [(0, np.arange(len(rows)))]:
                        parts.append((np.full(len(found), length + longer), np.full(len(found), cell), rows[found], True))
            if not parts:
                continue
            rows = np.concatenate([part[2] for part in parts])
            searches = np.repeat([part[3] for part in parts], [len(part[2]) for part in parts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([part[0] for part in parts]), pa.int32()),
                 pa.array(np.concatenate([part[1] for part in parts]), pa.int32()),
                 pa.array(words[rows], pa.string()), pa.array(n[rows], pa.int64()), pa.array(searches)],
                names=["length", "cell", "word", "n", "searches"])

    return deal


def _search_cell(rows: pa.Table) -> pa.Table:
    """For each searching word: how many words of the cell are one edit away, and the most frequent of them."""
    searching = rows.column("searches").to_numpy()
    words, n = np.array(rows.column("word").to_pylist(), object), rows.column("n").to_numpy()
    homes, homes_n = words[~searching].tolist(), n[~searching]
    found: dict[str, tuple[int, int, str]] = {}
    if homes:
        counts = letter_counts(homes)
        tree = LetterTree(counts, LEAF_WORDS, complete=True)
        lengths = np.array([len(word) for word in words])
        for longer in (-1, 0, 1):
            seekers = words[searching & (lengths == len(homes[0]) - longer)].tolist()
            seekers_counts = letter_counts(seekers)
            for leaf, near in tree.search(seekers_counts, longer):
                held = tree.leaves[leaf]
                for start in range(0, len(near), 4_000):
                    some = near[start:start + 4_000]
                    fits = reaches(seekers_counts[some][:, None], counts[held], counts[held], longer)
                    for seeker, home in zip(*(index.tolist() for index in np.nonzero(fits)), strict=True):
                        word, other = seekers[some[seeker]], homes[held[home]]
                        if one_edit_apart(word, other):
                            total, *best = found.get(word, (0, 0, ""))
                            found[word] = (total + 1, *min((-int(homes_n[held[home]]), other), tuple(best)))
    return pa.table({"word": pa.array(found, pa.string()),
                     "n_near": pa.array([total for total, *_ in found.values()], pa.int64()),
                     "near_n": pa.array([-n for _, n, _ in found.values()], pa.int64()),
                     "near": pa.array([near for *_, near in found.values()], pa.string())})


def near_words(words: DataFrame, sample_words: int = SAMPLE_WORDS, cell_words: int = CELL_WORDS) -> DataFrame:
    """Words that have others one edit away: word, n_near, near (the most frequent, ties: the smallest), near_n.

    `words` has each word once, with its count n.  The trees that deal words to cells come from about
    `sample_words` of them, chosen by hash; every word is in one cell and searches all cells it can reach, so the result
    doesn't depend on the sample.
    """
    total = words.count()
    chosen = F.pmod(F.xxhash64("word"), F.lit(max(1, total))) < sample_words
    sample = [row["word"] for row in words.filter(chosen).select("word").collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    leaf_rows = max(LEAF_WORDS, cell_words * len(sample) // max(1, total))
    trees = {length: LetterTree(letter_counts(same), leaf_rows) for length, same in by_length.items()}
    dealt = words.select("word", "n").mapInArrow(_deal(trees), "length int, cell int, word string, n long, searches boolean")
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    return (dealt.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")))


def follow_forms(links: DataFrame) -> DataFrame:
    """The last word of the chain of forms from each word: word, root.

    `links` (word, form) has each word once.  Every round doubles the steps taken.  Counts grow along a
    chain by the ratio between form and variant, so chains and rounds are few.
    """
    checkpoint_root(links.sparkSession)
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   form_ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of `docs` (text) with the form it is a variant of, and the root of its group.

    Returns word, form, root, n, n_near and form_n.  Words one edit apart are near.  A word's form is its
    most frequent near word (ties: the smallest), if that is at least `form_ratio` times as frequent; else
    null.  Its root is the last form of the chain from it, or the word itself.  Texts that are null or hold
    no such words add nothing, repeated rows count each, and other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "spelling")
    count_words(docs, min_length, min_count).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.schema("word string, n long").parquet(f"{folder}/words")
    is_form = F.col("near_n") >= form_ratio * F.col("n")
    near_words(words).write.parquet(f"{folder}/near")
    near = docs.sparkSession.read.schema("word string, n_near long, near string, near_n long").parquet(f"{folder}/near")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    roots = follow_forms(judged.filter("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
