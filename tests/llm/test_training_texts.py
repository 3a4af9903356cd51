"""Infilling texts, piece ids and repaired conversations on small made-up rows,
against brute-force versions and the sentencepiece library.  The rows hold nulls,
empty and long texts, repeated rows and columns named like the operators' own."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civicsift.llm import conversations, infilling, piece_encoding

TEXTS = [
    (1, "One two, three.\nFour"), (2, None), (3, ""), (4, "a mark <S> inside"), (5, "é漢😀 mixed ñ  text\t"), (6, "x"),
    (7, "same id"), (7, "same id"), (None, "no id at all"), (8, "word " * 30_000), (9, "<<P>"), (10, "ends with <"),
]
MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def docs(spark):
    more = [(i, f"Text number {i}, with some words; {'more ' * (i % 7)}") for i in range(20, 220)]
    rows = [(i, t, "x", 1, "y") for i, t in TEXTS + more]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, draw_1 long, output string")


def infilled(doc_id: int | None, text: str | None) -> tuple:
    """Prefix, middle and suffix cut and ordered one text at a time."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_brute_force_and_restores_the_text(docs):
    made = infilling.fill_in_middle(docs)
    got = made.withColumn("text", infilling.original_text(F.col("output"), F.col("form"))).collect()
    want = [(r.doc_id, *infilled(r.doc_id, r.text), r.text or "") for r in docs.collect()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_piece_ids_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    model = SentencePieceProcessor(model_file=path)
    encoded = piece_encoding.encode_texts(docs, path)
    got = {(r.doc_id, bytes(r.ids), r.decoded) for r in piece_encoding.decode_texts(encoded, path).collect()}
    want = set()
    for row in docs.collect():
        ids = model.encode(row.text or "", add_bos=True, add_eos=True)
        want.add((row.doc_id, np.array(ids, "<u4").tobytes(), model.decode(ids)))
    assert got == want
    assert piece_encoding.encode_texts(docs.limit(0), path).count() == 0


def test_piece_ids_of_random_texts_equal_the_library():
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    table = piece_encoding.merge_table(model)
    pick = random.Random(1)
    letters = [" "] * 6 + list("abehtinorsAB.,'-(</\n\t019▁éß漢😀\0") + ["the", "ing", "  ", "<s>", "<0x0A>", "://"]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 50))) for _ in range(5000)]
    texts += ["".join(pick.choices(table.pieces, k=pick.randint(1, 8))) for _ in range(5000)]
    texts += ["x" + " " * k + "the" for k in range(60)] + ["a" * 3000, "=" * 300]
    ids, bounds = piece_encoding.PieceEncoder(model, table).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == model.encode(texts)


def cheapest_by_trial(kinds: str) -> tuple[int, str]:
    """Try every way of editing the rows, and of inserting up to two turns at each place."""
    found = []
    edits = {"D": 3, "K": 0, "R": 2}
    inserted = ["", "I", "II"]
    for choice in itertools.product(*[[i + e for i in inserted for e in edits] for _ in kinds], inserted):
        audit, last, cost, row = "".join(choice), "", 0, 0
        for edit in audit:
            kind = "x" if edit == "I" else kinds[row]
            row += edit != "I"
            if edit == "D":
                cost += 3
                continue
            if edit != "I" and kind == "x":
                break
            due = "a" if last == "u" else "u"
            turn = kind.lower() if edit == "K" else due
            if turn != due and not (turn == "s" and last == ""):
                break
            cost += {"I": 2, "K": 0, "R": 2}[edit] + (edit != "I" and kind.isupper())
            last = turn
        else:
            if last in ("", "a"):
                found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest():
    for kinds in itertools.chain.from_iterable(itertools.product("suaoxSUA", repeat=n) for n in (1, 2, 3)):
        cost, edits = conversations.cheapest_edits(["".join(kinds)])
        assert (cost, re.sub("[ua]", "", edits[0])) == cheapest_by_trial("".join(kinds)), kinds


def test_long_runs_and_stretches_give_the_same_edits():
    pick = random.Random(2)
    for _ in range(30):
        kinds = "".join(pick.choice("suaoxUA") * pick.choice((1, 2, 3, 40, 700)) for _ in range(6))
        cost, edits = conversations.cheapest_edits([kinds])
        cuts = sorted(pick.sample(range(1, len(kinds)), 3)) if len(kinds) > 5 else []
        parts = [kinds[a:b] for a, b in zip([0, *cuts], [*cuts, len(kinds)])]
        assert conversations.cheapest_edits(parts)[0] == cost
        assert "".join(conversations.cheapest_edits(parts)[1]) == edits[0]
        assert conversations.cheapest_edits(list(kinds))[0] == cost


def test_repaired_conversations(spark):
    # Made-up chat turns with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 4, "user", " \t"), (2, 5, "assistant", "It ends"),
        (3, None, None, None), (3, 2, "assistant", "Alone."), (None, 1, "user", "No id."),
    ]
    given = spark.createDataFrame([(*r, 9, "z") for r in rows], "conv_id long, turn long, role string, text string, at long, fault string")
    report, repaired = conversations.repair_conversations(given)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 1, 5, "DIK"), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    lines = {}
    for r in repaired.orderBy("at", "part").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[3] == ["user:", "assistant:Alone."] and lines[None] == ["user:No id.", "assistant:"]
    digests = {r.conv_id: r.sha256 for r in conversations.digest_conversations(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    empty = conversations.repair_conversations(given.limit(0))
    assert [df.count() for df in empty] == [0, 0]


def test_one_conversation_over_many_tasks(spark):
    rows = spark.range(3000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Made up "), F.col("id"), F.lit(".")).alias("text"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = conversations.rows_in_order(rows)
        assert ordered.select(F.shiftright("at", 33)).distinct().count() > 1
        report, repaired = conversations.repair_conversations(rows)
        assert report.collect()[0].audit == "K" * 3000
        assert [r.text for r in repaired.orderBy("at", "part").collect()] == [r.text for r in rows.orderBy("turn").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
