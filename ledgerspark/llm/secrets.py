"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Other long strings go through a battery of
randomness tests under the alphabet they seem to be written in (hexadecimal,
base 32, letters of one case with digits, or base 64):

- chi-squared: how evenly the string uses the alphabet,
- runs: how often it changes between lower case, upper case and digits,
- serial correlation: how little a character says about the next one.

Each test asks how likely ordinary names and words would look as random as the
string does; the three answers are combined into one p-value. Strings in one case (base 32,
hexadecimal, letters with digits) have figures of their own: there the runs are those of
consonants and digits, since words alternate between vowels and consonants. Long strings give
sharper answers than short ones, so the false discovery rate is controlled within
bands of equal length (Benjamini and Hochberg, 1995), from counts of p-values
in fixed steps rather than from a sort of all candidates.

Everything runs in built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize

#: Patterns of known forms with the least length of the whole match or, for assignments, of the value.
ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ["assign", "access", "hex", "random"]
#: A run of 20 or more characters equals a greedy match of that length: neither can start later in the run.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
RATE = 0.01
STEPS = 200

#: What words and names do, for each test: mean surplus of the chi-squared statistic per
#: character, share of character changes between classes, and their standard deviations.
WORD_SURPLUS, WORD_SURPLUS_SPREAD = 1.6, 0.7
WORD_CHANGES = 0.12
WORD_LINK, WORD_LINK_SPREAD = 0.35, 0.12

#: The same for words and names in one case, measured on names made of common words: sum of squared
#: character shares, share of neighbours that are both consonants or of which one is a digit, and
#: correlation between being a vowel and standing before one; n is the length.
ONE_CASE_SQUARES, ONE_CASE_SQUARES_SPREAD = 0.0475, 1.85  # the latter over the root of n
ONE_CASE_RUNS, ONE_CASE_RUNS_SPREAD = 0.22, (0.0046, 0.09)  # variance: the first and the second over n
ONE_CASE_LINK, ONE_CASE_LINK_SPREAD = -0.29, (0.0064, 0.3)
#: Share of letters in words that are also hexadecimal digits.
HEX_LETTERS = 0.315


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """(start, end, kind, match) of all matches, in code points.

    The text between matches gives the starts: each is the length of all gaps and
    matches before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    step = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:int,match:string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    pairs = F.transform(pairs, lambda p: F.struct(p["gap"].alias("gap"), p["match"].alias("match")))
    spans = F.when(F.size(found) > 0, F.aggregate(pairs, step, add, lambda s: s["out"])).otherwise(step["out"])
    return F.filter(spans, keep) if keep else spans


def _quoted(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def _long_value(span: Column) -> Column:
    return F.length(F.regexp_extract(span["match"], ASSIGNMENT, 2)) >= 6


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal above z, by its logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def word_likeness(match: Column) -> Column:
    """p-value of a string: how likely words and names would look as random as it does."""
    total, alphabet = _total, 64
    sort = lambda c: F.when(c < 58, 0).when(c < 95, 1).otherwise(2)

    def battery(code: Column, mean: Column) -> Column:
        n = F.size(code).cast("double")
        count = lambda c: F.size(F.filter(code, lambda x: x == c)).cast("double")
        before, after = F.slice(code, 1, F.size(code) - 1), F.slice(code, 2, F.size(code) - 1)
        # distance from what words show, in standard deviations, towards random
        surplus = total(F.transform(F.array_distinct(code), lambda c: count(c) * count(c))) * alphabet / n / n - 1 - (alphabet - 1) / n
        even = (WORD_SURPLUS - surplus) / F.sqrt(WORD_SURPLUS_SPREAD**2 * 20 / n + 2 * (alphabet - 1) / n / n)
        changed = total(F.zip_with(before, after, lambda a, b: (sort(a) != sort(b)).cast("double")))
        changes = (changed - WORD_CHANGES * (n - 1)) / F.sqrt(WORD_CHANGES * (1 - WORD_CHANGES) * (n - 1))
        shared = total(F.zip_with(before, after, lambda a, b: (a - mean) * (b - mean)))
        spread = total(F.transform(code, lambda c: (c - mean) * (c - mean)))
        link = (WORD_LINK - F.abs(shared) / F.greatest(spread, F.lit(1e-9))) / F.sqrt(WORD_LINK_SPREAD**2 + 1 / n)
        return _let((even + changes + link) / 3**0.5, _upper_tail)

    plain = F.regexp_replace(match, "=+$", "")
    codes = lambda text: F.transform(F.split(text, ""), lambda c: F.ascii(c).cast("double"))
    mixed = _let(codes(plain), lambda code: _let(total(code) / F.size(code), lambda mean: battery(code, mean)))
    return F.when((plain == F.upper(plain)) | (plain == F.lower(plain)), _let(codes(F.upper(plain)), _one_case)).otherwise(mixed)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _one_case(code: Column) -> Column:
    """p-value of a string in one case, from the codes of its characters in upper case."""
    n = F.size(code).cast("double")
    digit, vowel, consonant, other = 0, 1, 2, 3
    sort = lambda c: (
        F.when(c.between(48, 57), digit).when(c.isin(*map(float, b"AEIOUY")), vowel).when(c.between(65, 90), consonant).otherwise(other)
    )
    letters = F.filter(code, lambda c: c.between(65, 90))
    is_hex = ~F.exists(code, lambda c: (c > 70) | ~(c.between(48, 57) | (c >= 65)))
    alphabet = F.when(F.exists(code, lambda c: c.isin(*map(float, b"0189"))), 36).otherwise(32)
    squares = _total(F.transform(F.array_distinct(code), lambda c: F.pow(F.size(F.filter(code, lambda x: x == c)).cast("double") / n, 2.0)))
    surplus = squares * alphabet - 1 - (alphabet - 1) / n
    even = (ONE_CASE_SQUARES * alphabet - 1 - surplus) * F.sqrt(n) / ONE_CASE_SQUARES_SPREAD
    # words with letters from A to F alone are rare: about as far out as that many chances in a row
    rare = F.sqrt(-2 * F.log(F.lit(HEX_LETTERS)) * F.size(letters)) - 0.5

    def battery(kinds: Column) -> Column:
        before, after = F.slice(kinds, 1, F.size(kinds) - 1), F.slice(kinds, 2, F.size(kinds) - 1)
        odd = lambda a, b: ((a == consonant) & (b == consonant)) | (((a == digit) != (b == digit)) & (a != other) & (b != other))
        runs = _total(F.zip_with(before, after, lambda a, b: odd(a, b).cast("double"))) / (n - 1)
        own, over_n = ONE_CASE_RUNS_SPREAD
        changes = (runs - ONE_CASE_RUNS) / F.sqrt(own + over_n / n)
        share = F.size(F.filter(kinds, lambda k: k == vowel)) / n
        is_vowel = lambda k: (k == vowel).cast("double") - share
        shared = _total(F.zip_with(before, after, lambda a, b: is_vowel(a) * is_vowel(b)))
        own, over_n = ONE_CASE_LINK_SPREAD
        link = (shared / F.greatest(n * share * (1 - share), F.lit(1e-9)) - ONE_CASE_LINK) / F.sqrt(own + over_n / n)
        return _let((F.when(is_hex, rare).otherwise(even) + changes + link) / 3**0.5, _upper_tail)

    return _let(F.transform(code, sort), battery)


def _band(match: Column) -> Column:
    """Strings are judged together by powers of two of their length."""
    return F.floor(F.log2(F.length(match))).cast("int")


def _step(p_value: Column) -> Column:
    """p-values in steps of equal ratio; a higher step is a smaller value."""
    return F.least(F.lit(STEPS), F.floor(-10 * F.log10(F.greatest(p_value, F.lit(1e-300))))).cast("int")


def discovery_cuts(tested: DataFrame, rate: float = RATE) -> DataFrame:
    """One row with `cuts`, a map from length band to the step from which strings stand out.

    `tested` has match and p_value, one row for each string found. At most `STEPS` rows for
    each band decide, however many strings there are.
    """
    counted = tested.groupBy(_band(F.col("match")).alias("band"), _step(F.col("p_value")).alias("step"))
    counted = counted.agg(F.count("*").alias("rows"))
    band = Window.partitionBy("band")
    sums = counted.select(
        "band",
        "step",
        F.sum("rows").over(band.orderBy(F.desc("step"))).alias("found"),
        F.sum("rows").over(band).alias("tests"),
    )
    largest = F.pow(F.lit(10.0), -F.col("step") / 10)
    cuts = sums.where(largest * F.col("tests") <= rate * F.col("found")).groupBy("band").agg(F.min("step").alias("cut"))
    return cuts.agg(F.map_from_entries(F.collect_list(F.struct("band", "cut"))).alias("cuts"))


def find_secrets(documents: DataFrame, folder: str, rate: float = RATE, keep_documents: bool = False) -> DataFrame:
    """Secrets in every whole text, one row for each row of `documents`.

    Returns doc_id, base and spans: arrays of (start, end, kind) with places in code points,
    the end exclusive, in order of start and kind; kind is a place in `KINDS`. `base` has the
    known forms alone; `spans` adds strings that look random and overlap none of them. Only
    strings with both letters and digits are tested. A null text counts as empty; other
    columns are ignored and repeated rows come back repeated. `folder` is a fresh shared
    folder for what the patterns find, so that texts are searched once.
    With `keep_documents` the whole row comes back as `document` in place of doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(_spans(text, ASSIGNMENT, 0, _long_value), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    mixed = lambda s: s["match"].rlike("[0-9]") & s["match"].rlike("[A-Za-z]")
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    row = F.struct(*map(_quoted, documents.columns if keep_documents else ["doc_id"])).alias("document")
    found = documents.select(row, F.array_sort(base).alias("base"), _spans(text, CANDIDATE, 3, mixed).alias("long"))
    tested = F.transform(
        F.filter("long", free), lambda s: F.struct(place(s).alias("place"), s["match"].alias("match"), word_likeness(s["match"]).alias("p_value"))
    )
    found = materialize(found.select("document", F.transform("base", place).alias("base"), tested.alias("tested")), f"{folder}/found")

    cuts = discovery_cuts(found.select(F.explode("tested").alias("t")).select("t.match", "t.p_value"), rate)
    cut = lambda t: F.element_at("cuts", _band(t["match"]))
    random = F.filter("tested", lambda t: F.coalesce(_step(t["p_value"]) >= cut(t), F.lit(False)))
    # the cuts are one row
    return found.join(F.broadcast(cuts)).select(
        "document" if keep_documents else "document.doc_id",
        "base",
        F.array_sort(F.concat("base", F.transform(random, lambda t: t["place"]))).alias("spans"),
    )


def redact(text: Column, spans: Column, marker: str = "[secret]") -> Column:
    """The text with a marker in place of each run of overlapping spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(marker))
        apart = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, between).otherwise(state["out"]).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: Column, name: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(name))).cast("long")
