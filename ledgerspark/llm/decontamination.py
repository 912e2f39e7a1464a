"""Benchmark questions inside documents, also with other numbers, names and units.

Texts are read as words in which numbers, names and units of measure give way to
typed placeholders, so a question and a copy with other values have the same
template. Lower-case copies show no names, and a sentence may begin with a name or a
plain word, so texts are also read as plain words and with every capital as a name.
Windows of words are hashed in each reading and joined with those of the benchmark.
Where few plain words line up, values are then checked slot by slot: a value of the
question must stand for one value of the document throughout, and the other way
round, or the likeness is an accident of form.

Everything runs in built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a window, and the length below which only verbatim copies of an item count.
WIDTH, LEAST_OPEN = 8, 4
#: Windows in line that make a finding: 13 words, or the whole item where it is shorter.
ENOUGH = 6
#: Different window hashes held by every task at once; a larger benchmark is searched in parts.
PART = 1_000_000

#: Units of measure, as written after a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg t ton tons tonnes lb lbs oz pounds ml cl l liter liters "
    "litre litres gallon gallons ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year "
    "years percent degrees dollars cents euros usd eur gbp v w kw kwh hz khz mhz ghz kb mb gb tb mph kmh"
).split()

#: A word or number, with the end of a sentence before it if there is one.
WORD = r"(?:[.!?]\s+)?(?:\p{N}+(?:[.,]\p{N}+)*|\p{L}+)"
CAPITAL = r"^\p{Lu}\p{Ll}"
ANY_CAPITAL = r"^(?:[.!?]\s+)?\p{Lu}\p{Ll}"
NUMBER, UNIT, NAME = "#", "#unit", "#name"


def template(words: Column, plain: Column, names: str = "inside") -> Column:
    """Words in lower case (`plain`), with placeholders for numbers, units and names.

    Names are the capitalised words "inside" sentences, "all" capitalised words or "none".
    """

    def one(word: Column, i: Column) -> Column:
        # comparisons spare most words the slower patterns
        changed = word != plain[i]
        name = {"inside": (i > 0) & changed & word.rlike(CAPITAL), "all": changed & word.rlike(ANY_CAPITAL), "none": F.lit(False)}[names]
        before = F.when(i > 0, words[i - 1])
        return (
            F.when(~plain[i].between("a", "{") & word.rlike(r"\p{N}"), NUMBER)
            .when(name, NAME)
            .when(plain[i].isin(UNITS) & before.rlike(r"\p{N}"), UNIT)
            .otherwise(plain[i])
        )

    return F.transform(words, one)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _value(word: Column) -> Column:
    return F.lower(F.when((word < "A") & word.rlike(r"^[.!?]"), F.regexp_replace(word, r"^[.!?]\s+", "")).otherwise(word))


def _windows(hashes: str, width: int) -> Column:
    """A hash for each run of `width` words."""
    starts = F.sequence(F.lit(1), F.size(hashes) - width + 1)
    return F.when(F.size(hashes) >= width, F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, width))))


def _hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _read(table: DataFrame, key: str) -> DataFrame:
    """(key, words, plain) of each text."""
    return table.select(key, _words("text").alias("words")).withColumn("plain", F.transform("words", _value))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of each item in all readings: hash, width, item_id, at, of (windows of the item), slots and values.

    Windows with more placeholders than words are hashed with their real values alone: too
    many texts have the same placeholders. `open` tells which windows also match other values,
    `open_of` how many of them the item has, and `fixed` which of their words are no placeholders.
    Items of fewer than `LEAST_OPEN` words have a window of their plain words alone.
    """
    texts = _read(benchmark, "item_id").where(F.size("words") > 0)
    readings = [F.col("plain"), *(template(F.col("words"), F.col("plain"), names) for names in ("none", "inside", "all"))]
    texts = texts.withColumn("typed", readings[2])
    items = texts.select("*", F.explode(F.array(*readings)).alias("template"), F.lit(True).alias("begins"))
    # behind other words of a sentence, the capital of an item's first word makes it look like a name
    inside = F.concat(F.array(F.lit(NAME)), F.slice(readings[2], 2, F.size("words")))
    behind = texts.where(F.col("words")[0].rlike(CAPITAL)).select("*", inside.alias("template"), F.lit(False).alias("begins"))
    items = items.union(behind).withColumn("hashes", _hashes("template"))
    of_width = lambda w: (
        items.where(F.least(F.lit(WIDTH), F.size("words")) == w)
        .select("item_id", "plain", "typed", "template", "begins", F.lit(w).alias("width"), F.posexplode(_windows("hashes", w)).alias("at", "hash"))
        .where("begins or at = 0")
    )
    rows = reduce(DataFrame.union, map(of_width, range(1, WIDTH + 1)))
    offsets = F.sequence(F.lit(0), F.col("width") - 1)
    slots = F.filter(offsets, lambda o: F.col("template")[F.col("at") + o].startswith("#"))
    fixed = lambda at: F.filter(offsets, lambda o: ~F.col("typed")[at + o].startswith("#"))
    is_open = lambda at: 2 * F.size(fixed(at)) >= F.col("width")
    starts = F.sequence(F.lit(0), F.size("plain") - F.col("width"))
    return (
        rows.withColumn("slots", slots)
        .where((2 * F.size("slots") <= F.col("width")) & ((F.col("width") >= LEAST_OPEN) | (F.size("slots") == 0)))
        .select(
            "hash",
            "width",
            "item_id",
            "at",
            (F.size("plain") - F.col("width") + 1).alias("of"),
            is_open(F.col("at")).alias("open"),
            F.size(F.filter(starts, is_open)).alias("open_of"),
            "slots",
            fixed(F.col("at")).alias("fixed"),
            F.slice("plain", F.col("at") + 1, F.col("width")).alias("values"),
        )
        .dropDuplicates(["hash", "width", "item_id", "at"])
    )


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which document holds which benchmark item: one row for each pair found.

    Returns doc_id, item_id, first_word (place of the match in the document, from 0),
    matched_words and verbatim (false where numbers, names or units differ). Whole texts
    are searched. Items of fewer than four words are found wherever their words stand in a row,
    so filter on matched_words where that is no leak. Null and empty texts hold nothing, and are
    held by nothing. Other columns are ignored; rows that share a doc_id, or have none, count as
    one document.
    """
    item_windows = benchmark_windows(benchmark)
    hashes = item_windows.select("width", "hash").distinct()
    counts = {r["width"]: r["count"] for r in hashes.groupBy("width").count().collect()}  # eight rows at most
    texts = _read(documents, "doc_id")
    for names in ("inside", "all"):
        texts = texts.withColumn(names, template(F.col("words"), F.col("plain"), names))
    readings = ["plain", "inside", "all"]
    texts = texts.select("doc_id", "plain", *(_hashes(r).alias(f"{r}_hashes") for r in readings))
    found = []
    for width, count in counts.items():
        parts = -(-count // PART)
        windows_of = F.concat(*(_windows(f"{r}_hashes", width) for r in readings))
        exploded = texts.select("doc_id", "plain", windows_of.alias("windows")).select(
            "doc_id", "plain", F.posexplode_outer("windows").alias("at", "hash")
        )
        place = (F.col("at") % (F.size("plain") - width + 1)).alias("place")
        for part in range(parts):
            own = hashes.where((F.col("width") == width) & (F.pmod("hash", F.lit(parts)) == part)).select("hash")
            # about PART numbers at most, however many items share a window
            hits = exploded.join(F.broadcast(own), "hash", "left_semi")
            hits = hits.select("doc_id", "plain", place, "hash", F.lit(width).alias("width"))
            found.append(hits.withColumn("plain", F.slice("plain", F.col("place") + 1, width)))
    if not found:
        return documents.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, first_word int, matched_words int, verbatim boolean"
        )
    pairs = F.transform("slots", lambda o: F.struct(F.col("values")[o].alias("item"), F.col("plain")[o].alias("document")))
    same = F.transform(F.filter("fixed", lambda o: F.col("values")[o] == F.col("plain")[o]), lambda o: F.col("at") + o)
    lines = (
        reduce(DataFrame.union, found)
        .join(item_windows, ["hash", "width"])
        .withColumns({"pairs": pairs, "same": same})
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift"), "of", "open_of", "width")
        .agg(
            F.size(F.collect_set("at")).alias("windows"),
            F.size(F.collect_set(F.when(F.col("open"), F.col("at")))).alias("open_windows"),
            F.size(F.array_distinct(F.flatten(F.collect_set("same")))).alias("same"),
            F.min("place").alias("first_word"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        )
    )
    different = lambda side: F.size(F.array_distinct(F.col(f"pairs.{side}")))
    consistent = (different("item") == F.size("pairs")) & (different("document") == F.size("pairs"))
    # with other values, only open windows can be in line
    with_others = (F.col("open_windows") >= F.least(F.lit(ENOUGH), "open_of")) & (F.col("same") >= WIDTH)
    in_line = (F.col("windows") >= F.least(F.lit(ENOUGH), "of")) | with_others
    # one number often stands for unrelated things, so values decide only where few words are the same
    alike = consistent | (F.col("same") >= WIDTH)
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("matched_words"), "first_word")
    return (
        lines.where(in_line & alike)
        .select(
            "doc_id",
            "item_id",
            "first_word",
            (F.col("windows") + F.col("width") - 1).alias("matched_words"),
            F.forall("pairs", lambda p: p["item"] == p["document"]).alias("verbatim"),
        )
        .withColumn("rank", F.row_number().over(best))
        .where("rank = 1")
        .drop("rank")
    )
