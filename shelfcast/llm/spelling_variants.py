"""Spelling variants: words that differ by one character, grouped under their most frequent form.

Words meet through grams of varying length. A dictionary keeps a short gram where it is rare enough and
lengthens it where it is frequent. One edit touches only the grams that cover its place, so a word shares all
but so many grams with every near word. Merging the lists of its rarest grams, one more than an edit can
touch, therefore finds every near word, and each pair is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_WORD, LEAST_COUNT = 5, 3
#: A gram that starts at more places than this is lengthened, if it can be.
RARE = 32
#: Lengths of grams. Words of up to ``SHORT_WORD`` characters meet each other through the first two alone, so that an edit never touches all grams of a word.
GRAMS = (3, 4, 6, 8)
SHORT_WORD = 8
END = "$"


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row per run of Latin letters of at least five characters in ``text``, with A-Z lower-cased (``doc_id``, ``run``)."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(rf"[a-zÀ-ÿ]{{{SHORTEST_WORD},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


def frequent_words(runs: DataFrame, column: str = "run") -> DataFrame:
    """Distinct words of at least five characters that occur three times or more, with their count ``n``."""
    words = runs.where(F.char_length(column) >= SHORTEST_WORD).groupBy(F.col(column).alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def gram_starts(words: DataFrame) -> DataFrame:
    """Every place of every word with the characters from there on, up to the longest gram.

    Medium words appear twice: among the short ones (``long`` false) and among the long ones.
    """
    size = F.char_length("word")
    sides = F.when(size <= SHORT_WORD, F.array(F.lit(False))).when(size > SHORT_WORD + 1, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
    return words.select("word", F.explode(sides).alias("long")).select(
        "word", "long", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("at")).select(
        "word", "long", "at", F.concat("word", F.lit(END)).substr(F.col("at") + 1, F.when(F.col("long"), GRAMS[-1]).otherwise(GRAMS[1])).alias("start"))


def gram_dictionary(starts: DataFrame) -> DataFrame:
    """The gram that each start stands for, and at how many places it occurs (``long``, ``start``, ``gram``, ``places``)."""
    table = starts.groupBy("long", "start").agg(F.count("*").alias("places"))
    table = stored(table, "spelling_variants/starts")
    gram, places = F.col("start"), F.col("places")
    for size in reversed(GRAMS[:-1]):
        short = table.groupBy("long", F.substring("start", 1, size).alias("short")).agg(F.sum("places").alias("total"))
        short = short.where((F.col("total") <= RARE) & (F.char_length("short") == size))
        table = table.join(short.withColumnsRenamed({"short": f"gram_{size}", "total": f"places_{size}"}).withColumnRenamed("long", f"long_{size}"),
                           (F.col("long") == F.col(f"long_{size}")) & (F.substring("start", 1, size) == F.col(f"gram_{size}")), "left")
        gram, places = F.coalesce(f"gram_{size}", gram), F.coalesce(f"places_{size}", places)
    return table.select("long", "start", gram.alias("gram"), places.alias("places"))


def _touched(grams: Column, size: Column) -> Column:
    """The most grams that one edit of a word can touch."""
    covering = lambda i: F.size(F.filter(grams, lambda g: (g["at"] <= i) & (i < g["at"] + F.char_length(g["gram"]))))
    return F.array_max(F.transform(F.sequence(F.lit(0), size - 1), covering))


def gram_lists(words: DataFrame) -> DataFrame:
    """The lists in which each word must meet its near words (``gram``, ``long``, ``from_end``, ``place``, ``word``).

    A gram before the edit keeps its distance from the start of the word, one behind it that from the end. Equally rare grams
    with the same text are taken or left together.
    """
    starts = stored(gram_starts(words), "spelling_variants/places")
    grams = starts.join(gram_dictionary(starts), ["long", "start"]).groupBy("word", "long").agg(
        F.array_sort(F.collect_list(F.struct("places", "gram", "at"))).alias("grams"))
    size = F.char_length("word")
    grams = grams.withColumn("last", F.get("grams", _touched(F.col("grams"), size)))
    chosen = F.filter("grams", lambda g: F.struct(g["places"], g["gram"]) <= F.struct(F.col("last.places"), F.col("last.gram")))
    lists = grams.select("word", "long", size.alias("size"), F.explode(chosen).alias("g"))
    return lists.select("word", "long", "size", F.col("g.gram").alias("gram"), F.explode(F.array(
        F.struct(F.lit(False).alias("from_end"), F.col("g.at").alias("place")),
        F.struct(F.lit(True).alias("from_end"), (F.col("size") - F.col("g.at")).alias("place")))).alias("side")).select("word", "size", "long", "gram", "side.*")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by exactly one inserted, deleted or replaced character, each once (``a`` before ``b``)."""
    # lists meet by a hash of their key; two keys with the same hash only bring more pairs to verify
    key = F.xxhash64("long", "gram", "from_end", "place").alias("key")
    lists = stored(gram_lists(words).select(key, "word", "size"), "spelling_variants/lists")
    one, other = (lists.select("key", F.col("word").alias(name), F.col("size").alias(f"{name}_size")) for name in "ab")
    met = one.join(other, "key").where((F.col("a") < F.col("b")) & (F.abs(F.col("a_size") - F.col("b_size")) <= 1))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``; distinct) with their near words' number, most frequent near word and root.

    ``form`` is the near word with the largest ``n`` (of equal ones the first in code-point order) if it is at least twice as
    frequent as the word, else null. ``root`` follows forms to the last. Words without near words are their own root. An empty table
    stays empty.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "spelling_variants/words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    best = both.join(words.withColumnRenamed("word", "b"), "b").groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    found = words.join(best.withColumnRenamed("a", "word"), "word", "left")
    frequent = -F.col("best.less") >= 2 * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.b")).alias("form"),
                                F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling_variants/forms")
    # counts double from form to form, so chains are short and each step doubles what is followed
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_variants/roots")
        roots = step.select("word", "root")
        if not step.where("moved").limit(1).count():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of every whole ``text`` of ``docs``; null texts have none."""
    return spelling_forms(frequent_words(letter_runs(docs)))
