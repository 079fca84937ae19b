"""Fingerprints of texts that notice moved passages: order min-hash in Spark expressions.

Following Marçais et al., "Locality-sensitive hashing for the edit distance"
(2019), a text is a list of word pairs, each numbered among its equals. A sketch
takes the pairs with the least hashes, keeps them in text order and hashes them
together, so two texts agree in a sketch if they share those pairs in the same
order. All sketches use one hash of each pair: sketch i ranks the pairs by how
far their hash lies after the i-th of evenly spaced marks on a ring.

Everything is a built-in array function on one row; no text is exploded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKETCHES = 64
#: Word pairs hashed together in a sketch.
TUPLE = 2
#: A pair's hash and its place in the text share one integer; marks have all place bits set.
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = ((1 << 63) - 1) & ~_PLACE


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _packed(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(_HASH)).bitwiseOR(place)


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _indices(items: Column, wanted: Callable[[Column, Column], Column]) -> Column:
    """Where ``wanted(item, index)`` holds."""
    return F.filter(F.transform(items, lambda x, i: F.when(wanted(x, i), i)), lambda i: i.isNotNull())


def fingerprint(text: Column, sketches: int = SKETCHES) -> Column:
    """The sketches of a text, an array of longs.

    Equal texts have equal fingerprints. A null text counts as empty; a text of
    one word, or none, has that piece as its only pair. A text may have up to
    268 million words.
    """
    words = F.transform(F.split(F.coalesce(text, F.lit("")), "[ \n]"), lambda w: F.xxhash64(w))
    pairs = _once(words, lambda h: F.sort_array(F.transform(h, lambda w, i: _packed(F.xxhash64(w, F.get(h, i + 1)), i))))

    def numbered(p: Column) -> Column:
        """Hash each pair again with its number among its equals, which lie side by side."""
        runs = _indices(p, lambda x, i: (i == 0) | (_hash(x) != _hash(F.get(p, i - 1))))
        return _once(runs, lambda r: F.sort_array(F.flatten(F.transform(r, lambda at, k: F.transform(
            F.slice(p, at + 1, F.coalesce(F.get(r, k + 1), F.size(p)) - at),
            lambda x, n: _packed(F.xxhash64(_hash(x), n), x.bitwiseAND(F.lit(_PLACE))))))))

    marks = F.array(*[F.lit(i * ((1 << 63) // sketches) - 1) for i in range(sketches)])

    def sketch(p: Column) -> Column:
        """From each mark on, the next pairs on the ring, in text order."""
        marked = F.sort_array(F.concat(p, marks))
        found = _indices(marked, lambda x, i: x.bitwiseAND(F.lit(_PLACE)) == _PLACE)

        def taken(at: Column, k: Column) -> Column:
            chosen = F.array(*[F.get(p, (at - k + j) % F.size(p)) for j in range(TUPLE)])
            in_order = F.array_sort(F.transform(chosen, lambda x: F.struct(x.bitwiseAND(F.lit(_PLACE)), _hash(x).alias("pair"))))
            return F.xxhash64(F.transform(in_order, lambda x: x["pair"]))
        return F.transform(found, taken)

    return _once(_once(pairs, numbered), sketch)


def likeness(a: Column, b: Column) -> Column:
    """The share of sketches in which two fingerprints agree, 0 to 1."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(sketches: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 a sketch."""
    return F.array_join(F.transform(sketches, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(df: DataFrame, key: str, tie: str, derive: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """``derive(df)`` with ``next_*`` columns of the row that follows in descending order of ``key``.

    The first row follows the last. Null keys come last, and rows with equal
    keys are ordered by ``tie``. Rows are cut into ranges of the key that are
    ordered each on its own; a small table of each range's first row links it to
    the range before.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = sorted(set(df.agg(F.percentile_approx(key, shares, 100 * ranges)).first()[0] or [])) if shares else []
    above = F.size(F.filter(F.lit(cuts), lambda c: c >= F.col(key))) if cuts else F.lit(0)
    df = df.withColumn("key_range", F.when(F.col(key).isNull(), len(cuts) + 1).otherwise(above))
    order = Window.partitionBy("key_range").orderBy(F.col(key).desc_nulls_last(), tie)
    row = F.struct(*columns)

    # one row a range, at most as many as there are shuffle partitions
    top = df.groupBy("key_range").agg(F.max(key).alias("top")).withColumnRenamed("key_range", "top_range")
    heads = df.join(F.broadcast(top), (F.col("key_range") == F.col("top_range")) & F.col(key).eqNullSafe(F.col("top"))) \
        .withColumn("nth", F.row_number().over(order)).where("nth = 1")
    around = Window.orderBy("key_range")
    links = derive(heads).select("key_range", row.alias("head")).select(
        F.col("key_range").alias("link_range"), F.coalesce(F.lead("head").over(around), F.first("head").over(around)).alias("link"))

    ahead = derive(df).withColumn("ahead", F.lead(row).over(order))
    out = ahead.join(F.broadcast(links), F.col("key_range") == F.col("link_range"))
    return out.withColumn("ahead", F.coalesce("ahead", "link")).select(
        *[c for c in ahead.columns if c not in ("key_range", "ahead")], *[F.col("ahead")[c].alias(f"next_{c}") for c in columns])


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of a copy of each whose last third comes from another document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, "doc_id", "text", lambda d: d.withColumn("sketches", fingerprint(F.col("text"))), ["text", "sketches"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = rows.withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), n - third), F.substring(F.col("next_text"), F.lit(1), third)))
    edited = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketches", "next_sketches",
                           fingerprint(F.col("edited")).alias("edited_sketches"))
    return edited.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sketches")).alias("fingerprint"),
                         as_text(F.col("edited_sketches")).alias("edited_fingerprint"),
                         likeness(F.col("sketches"), F.col("edited_sketches")).alias("near_edited"),
                         likeness(F.col("sketches"), F.col("next_sketches")).alias("near_next"))
