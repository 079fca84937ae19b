"""Words that differ by one letter, each led to its most frequent spelling.

The words of a corpus form two tries, one of the words and one of the words
reversed. A word with a letter left out is a pair of nodes: that of the letters
before and that of the letters after. Two words in which the same pair remains
differ by that letter; a word that is itself cut into the pair lacks it. So
neighbours meet in an equi-join on two integers, at most as many at one pair as
there are letters. A node's number is a 64-bit sum over the letters on its
path, the same in every task without a shared table; should two nodes share a
number, the words' letters decide in the end.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.arrow_text import mix, powers, slices
from geoweave.llm.scratch import settle
from geoweave.session import ensure_package_on_executors

LETTERS = "[A-Za-zÀ-ÿ]+"

#: How a pair of nodes comes from a word: it leaves out a letter (the first of equal neighbours, or a later one), or none.
FIRST, LATER, NONE = 0, 1, 2


def lower_ascii(text: Column | str) -> Column:
    """A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): runs of letters in all texts, with A-Z in lower case, and how often they occur."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({LETTERS})"), 1)).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return runs.where(F.length("run") >= least_letters).groupBy(lower_ascii("run").alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def node_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word, the pairs with a letter left out and those with none: row of the word, left node, right node, kind."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letter = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum(length)])
    word = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(letter)) - first[word]
    value, power = mix(letter.astype(np.uint64)), powers(int(length.max(initial=0)) + 1)
    # sums up to each letter; a word's own sums are differences of these, in wrapping arithmetic
    ahead = np.concatenate([[np.uint64(0)], np.cumsum(value * power[at])])
    behind = np.concatenate([[np.uint64(0)], np.cumsum(value * power[length[word] - 1 - at])])

    def left(w, i):
        return mix(ahead[first[w] + i] - ahead[first[w]] + i.astype(np.uint64))

    def right(w, i):
        return mix(behind[first[w + 1]] - behind[first[w] + i] + (length[w] - i).astype(np.uint64))

    again = np.zeros(len(letter), bool)
    again[1:] = (letter[1:] == letter[:-1]) & (at[1:] > 0)
    cut = np.repeat(np.arange(len(length)), length + 1)
    place = np.arange(len(cut)) - (first[cut] + cut)
    return (np.concatenate([word, cut]), np.concatenate([left(word, at), left(cut, place)]).view(np.int64),
            np.concatenate([right(word, at + 1), right(cut, place)]).view(np.int64),
            np.concatenate([np.where(again, LATER, FIRST), np.full(len(cut), NONE)]).astype(np.int8))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the numbers of words that differ by one letter replaced, inserted or deleted.

    ``words`` has distinct words and their numbers (word, number). Each pair comes once.
    """
    ensure_package_on_executors(words.sparkSession)

    def run(batches):
        for part in slices(batches, "word", limit=1 << 20):
            row, left, right, kind = node_pairs(part.column("word"))
            yield pa.RecordBatch.from_arrays([part.column("number").take(pa.array(row)), pa.array(left), pa.array(right), pa.array(kind)],
                                             ["number", "left", "right", "kind"])

    places = words.select("word", "number").mapInArrow(run, "number long, left long, right long, kind byte")
    a, b = (places.select("left", "right", F.col("number").alias(k), F.col("kind").alias(f"kind_{k}")) for k in "ab")
    # both leave out a letter, or one leaves out the first of equal letters and the other none
    met = ((F.col("kind_a") < NONE) & (F.col("kind_b") < NONE)) | (F.col("kind_a") + F.col("kind_b") == NONE) & (F.col("kind_a") != F.col("kind_b"))
    pairs = a.hint("merge").join(b, ["left", "right"]).where((F.col("a") < F.col("b")) & met).select("a", "b")
    for k in "ab":
        pairs = pairs.join(words.select(F.col("number").alias(k), F.col("word").alias(f"word_{k}")), k)
    return pairs.where(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Each word of ``counts`` (word, n) with the spelling it leads to.

    Returns word, ``form``, ``root``, n, ``n_near`` and ``form_n``. Words are near
    if one letter is replaced, inserted or deleted. The form is the near word
    with the greatest n (of equals the first in code-point order) if it occurs
    twice as often or more, else null. The root is the form's form and so on to
    the last; a word without a form is its own root. Rows with a null word are
    left out; words must not repeat.
    """
    words = settle(counts.where("word IS NOT NULL").select("word", "n").withColumn("number", F.monotonically_increasing_id()), "words")
    pairs = settle(neighbours(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("number", "other")
    rank = words.select(F.col("number").alias("other"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form"), F.col("number").alias("to")).alias("near"))
    best = both.join(rank, "other").groupBy("number").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    led = -F.col("near.rank") >= 2 * F.col("n")
    table = settle(words.join(best, "number", "left").select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(led, F.col("near.form")).alias("form"),
        F.when(led, -F.col("near.rank")).alias("form_n"), F.when(led, F.col("near.to")).alias("to")), "forms")

    # a form occurs twice as often, so chains are short; each round doubles the steps taken
    step = table.where("to IS NOT NULL").select("number", "to")
    while True:
        on = step.select(F.col("number").alias("to"), F.col("to").alias("next"))
        further = settle(step.join(on, "to", "left").select("number", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "roots")
        step = further.select("number", "to")
        if further.where("moved").isEmpty():
            break
    roots = step.join(words.select(F.col("number").alias("to"), F.col("word").alias("root")), "to").select("number", "root")
    return table.join(roots, "number", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
