"""Fill-in-the-middle texts against a plain version that works on one text at a time."""

from __future__ import annotations

import hashlib
import re

from ledgerspark.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, form int, place string"


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    """Made-up texts, among them odd white space, other scripts, markers and a very long one."""
    odd = [None, "", " ", "\n\t ", "a", " a", "a ", "a b c", "Zoë 漢字 😀  x\r\ny\x0b\x0c", "with <P> in it", "<S>", "a\x1cb c"]
    sizes = [*range(1, 60), *range(500, 6000, 250)]  # up to a dozen pieces
    made = [" ".join(f"w{i}{'  ' if i % 7 == 0 else ''}" for i in range(size)) for size in sizes]
    return odd + made + ["word " * 30_000, "x" * 200_000] + ["many <M> marks " * 400, "tail\n" * 1500]


def test_texts_and_digests_equal_the_plain_version(spark):
    rows = list(enumerate(texts()))
    wanted = {i: plain_version(i, text) for i, text in rows}
    assert {w[1] for w in wanted.values()} == {"plain", "spm", "psm"}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)
    pieces = fim.ordered_pieces(docs)
    found = fim.assemble_texts(pieces).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found} == wanted
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in fim.digest_texts(pieces).collect()}
    assert digests == {i: (sha(wanted[i][4]), sha(text or "")) for i, text in rows}


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(3, "one two three", 0, ""), (3, "one two three", 0, ""), (3, "other", 0, ""), (None, "no id", 0, ""), (None, None, 0, "")]
    found = fim.digest_texts(fim.ordered_pieces(spark.createDataFrame(rows, SCHEMA))).collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(r.restored_sha256 for r in found) == sorted(sha(text) for _, text, _, _ in rows)
    assert sum(r.doc_id is None for r in found) == 2
    empty = fim.ordered_pieces(spark.createDataFrame([], SCHEMA))
    assert fim.digest_texts(empty).collect() == fim.assemble_texts(empty).collect() == []


def test_one_shuffle(spark):
    plan = fim.digest_texts(fim.ordered_pieces(spark.createDataFrame([(1, "a", 0, "")], SCHEMA)))._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("Exchange") == 1
