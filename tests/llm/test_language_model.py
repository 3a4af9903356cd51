"""The model of word runs against plain dictionaries, on made-up texts."""

import collections
import math
import random
import weakref

import pyarrow as pa
import pytest

from civicsift.llm import language_model

STEP = language_model.CODE_STEP


@pytest.fixture(scope="module")
def texts(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    line = lambda: " ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(60)], k=pick.randint(0, 40)))
    rows = [(i, line()) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 410)] + [(410, None), (411, ""), (412, "Once SEEN words"), (412, "once seen again"), (None, "a b")]
    return spark.createDataFrame(rows, "doc_id long, text string").cache()


def plain_scores(rows):
    """Scores by nested dictionaries: every run counts, however rare."""
    tokens = lambda text: [*(text or "").lower().split(), None]
    one, two, three = collections.Counter(), collections.Counter(), collections.Counter()
    for r in rows:
        if not r.held_out:
            x = tokens(r.text)
            one.update(x)
            two.update(zip(x, x[1:]))
            three.update(zip(x, x[1:], x[2:]))

    def shares(counts, totals):
        seen = collections.Counter(counts.values())
        off = [0.0, *language_model.discounts([seen[k] for k in (1, 2, 3, 4)])]
        code = lambda share: 10 ** (-STEP * math.ceil(-math.log10(share) / STEP))
        share = {k: code((n - off[min(n, 3)]) / totals[k[:-1] if len(k) > 2 else k[0]]) for k, n in counts.items()}
        left = collections.defaultdict(lambda: 1.0)
        for k, x in share.items():
            left[k[:-1]] -= x
        return share, left

    (pair, pair_left), (run, run_left) = shares(two, one), shares(three, two)
    total = sum(one.values())

    def score(text):
        x, out = tokens(text), 0.0
        for i, word in enumerate(x):
            p = (one[word] + 0.5) / (total + 0.5 * (len(one) + 1))
            if i > 0:
                p = pair.get((x[i - 1], word), 0) + pair_left[(x[i - 1],)] * p
            if i > 1:
                p = run.get((*x[i - 2 : i], word), 0) + round(255 * run_left[tuple(x[i - 2 : i])]) / 255 * p
            out += math.log10(p)
        return out

    return [(r.doc_id, round(score(r.text), 3)) for r in rows]


def rounded(scored):
    return sorted(((r.doc_id or -1, r.score) for r in scored.collect()))


def test_scores_equal_plain_dictionaries(texts):
    rows = texts.select("*", language_model.held_out(texts.doc_id).alias("held_out")).collect()
    want = sorted((i or -1, s) for i, s in plain_scores(rows))
    got = rounded(language_model.score_documents(texts))
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [s for _, s in got] == pytest.approx([s for _, s in want], abs=0.01)


def test_common_words_are_spread_over_shards(texts, monkeypatch, tmp_path):
    whole = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in language_model.score_documents(texts).collect())
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    monkeypatch.setattr(language_model, "COMMON_TOKENS", 200)
    cut = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in language_model.score_documents(texts).collect())
    assert [x[:3] for x in cut] == [x[:3] for x in whole] and [x[3] for x in cut] == pytest.approx([x[3] for x in whole])

    model = language_model.train(texts, str(tmp_path))
    assert len(model.files) > 8 and len(model.common.words) > 2
    shards = model.shards()
    ends = [*(f"w{i}" for i in range(60)), "once", "seen", "words", "again", "a", "b", "", "never"]
    assert model.distinct == len(ends) - 1
    for start in ("w0", "w50", "w0 w1", "w1 w0", "w7 w30", "once seen"):  # what follows any context adds up to one
        hashes, bounds = language_model.token_hashes(pa.array([f"{start} {x}" for x in ends]))
        last = model.token_scores(hashes, shards)[2][bounds[:-1] + len(start.split())]
        assert (10**last).sum() == pytest.approx(1, abs=0.01)


def test_one_shard_is_held_at_a_time(texts, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    model = language_model.train(texts, str(tmp_path))
    held, most, read = weakref.WeakSet(), [], language_model.Shard.read

    def watched(folder, name):
        shard = read(folder, name)
        held.add(shard)
        most.append(len(held))
        return shard

    monkeypatch.setattr(language_model.Shard, "read", watched)
    hashes, _ = language_model.token_hashes(pa.array([" ".join(f"w{i}" for i in range(60))]))
    model.token_scores(hashes, model.shards())
    assert len(most) > 8 and max(most) <= 2  # the last one goes once the next is open


def test_hashing_in_pieces_changes_no_token(monkeypatch):
    texts = pa.array(["a b", None, "", "c  d e", "f"])
    whole = language_model.token_hashes(texts)
    monkeypatch.setattr(language_model, "HASHED_BYTES", 4)
    cut = language_model.token_hashes(texts)
    assert [x.tolist() for x in cut] == [x.tolist() for x in whole] and whole[1].tolist() == [0, 3, 4, 5, 9, 11]
