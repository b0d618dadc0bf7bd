"""Words of a corpus grouped with the frequent word that they misspell.

Two words are near if one inserted, deleted or replaced letter parts them.
They are found by q-chunks: the shorter word is cut into two disjoint chunks,
of which one edit leaves one whole, and the chunk with the edit is cut in two
again. The longer word contributes the grams that can equal what is left: those
at the same distance from its start or end, which is a shift of at most one
letter. Words that share all but a quarter in this way are then compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved

#: Letters of a word; runs of other characters separate words.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word misspells a near one that is this many times as frequent.
LEAD = 10


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of at least LEAST_LETTERS letters that occur LEAST_COUNT times or more.

    Only A-Z are put in lower case. Null and empty texts have no words.
    """
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    found = F.regexp_extract_all(lowered, F.lit(f"([{LETTERS}]{{{LEAST_LETTERS},}})"), F.lit(1))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= LEAST_COUNT)


def _cuts(length: Column) -> list[Column]:
    """Where the four quarters of a word of ``length`` letters begin, and its end."""
    half = F.ceil(length / 2)
    return [c.cast("int") for c in (F.lit(0), F.ceil(half / 2), half, half + F.ceil((length - half) / 2), length)]


def _remainders(words: DataFrame, length: Column) -> DataFrame:
    """One row per word and quarter: what stands before and behind it, if the shorter word has ``length`` letters."""
    cuts = _cuts(length)
    parts = [F.struct(F.lit(k).alias("part"), F.left("word", cuts[k]).alias("head"),
                      F.right("word", length - cuts[k + 1]).alias("tail"), (length - cuts[k]).alias("rest"))
             for k in range(4)]
    return words.select("word", "n", length.cast("int").alias("length"), F.explode(F.array(*parts)).alias("at")).select(
        "word", "n", "length", "at.*")


def near_pairs(counts: DataFrame) -> DataFrame:
    """Each pair of near words once: ``word``, ``n``, ``other``, ``other_n``."""
    size = F.length("word")
    shorter = _remainders(counts, size)
    longer = _remainders(counts, size).unionByName(_remainders(counts.where(size > LEAST_LETTERS), size - 1))
    longer = longer.withColumnsRenamed({"word": "other", "n": "other_n"}).drop("rest")
    found = shorter.join(longer, ["length", "part", "head", "tail"])
    # Of equally long words the first in order counts as the shorter one. A letter inserted beside
    # equal ones can belong to several quarters; the first of them gives the pair.
    once = (F.length("other") > F.length("word")) | (F.col("word") < F.col("other"))
    first = (F.col("part") == 0) | (F.right("word", F.col("rest")) != F.right("other", F.col("rest")))
    return found.where(once & first & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each word of :func:`word_counts` with its near words: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the most frequent near word (ties: the first in code-point
    order) if it is LEAD times as frequent, else null; ``form_n`` is its count.
    ``root`` is the last word that forms of forms lead to, or the word itself.
    ``n_near`` counts near words. An empty table gives no rows.
    """
    counts = saved(word_counts(docs, text), "word-counts")
    pairs = near_pairs(counts)
    both = pairs.select(F.explode(F.array(
        F.struct("word", (-F.col("other_n")).alias("less"), F.col("other").alias("near")),
        F.struct(F.col("other").alias("word"), (-F.col("n")).alias("less"), F.col("word").alias("near")))).alias("p")).select("p.*")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    known = saved(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "word-forms")
    return known.join(_roots(known.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one, twice as far each time; each is LEAD times as frequent, so chains are short."""
    reached = forms.withColumnRenamed("form", "root")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        stepped = saved(reached.join(onward, "root", "left"), "word-roots")
        reached = stepped.select("word", F.coalesce("onward", "root").alias("root"))
        if stepped.where("onward is not null").isEmpty():
            return reached
