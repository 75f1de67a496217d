"""Learned operators: brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import resource
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece

from histra.llm import kneser_ney, language, pieces, toxicity, vocabulary

ODD = ["", "  two  blanks ", "tab\tand\nbreak", "übermäßig 漢字 \U0001f600", "word" * 400, "a" * 3000]


@pytest.fixture(scope="module")
def known():
    return vocabulary.load(vocabulary.default_model())


def test_pieces_equal_the_library_and_decode(spark, small, known):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").limit(100).collect()]
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary.default_model())
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pieces.encoded_documents(docs, known).collect()}
    assert all(r.round_trip for r in got.values())
    assert got[-1].piece_ids == []
    assert all(got[i].piece_ids == model.encode(t) for i, t in enumerate(texts))


def test_segmentations_are_summed(known):
    lattice = language.Lattice(known)
    chance = np.random.default_rng(2).random((lattice.size + 1, 2)) / lattice.size
    chance[-1] = 0
    index = {p: i for i, p in enumerate(known.text)}

    def total(word, lang):
        if not word:
            return 1.0
        ends = range(1, len(word) + 1)
        piece = lambda k: chance[index[word[:k]], lang] if word[:k] in index else 0.0
        return sum((max(piece(k), language.UNKNOWN) if k == 1 else piece(k)) * total(word[k:], lang) for k in ends)

    words = ["▁the", "▁straße", "▁x", "▁漢字", "▁another", "▁information", "▁different"]
    expected = [[math.log10(total(w, lang)) for lang in (0, 1)] for w in words]
    np.testing.assert_allclose(language.word_scores(words, lattice, chance), expected)


def test_long_words_are_scored_whole(known, monkeypatch):
    """Runs of letters past the underflow of a plain product, read in stretches."""
    lattice = language.Lattice(known)
    chance = np.random.default_rng(2).random((lattice.size + 1, 2)) / lattice.size
    chance[-1] = 0
    index = {p: i for i, p in enumerate(known.text)}

    def total(word, lang):
        sums = [Fraction(1)]
        for end in range(1, len(word) + 1):
            step = lambda at: chance[index[word[at:end]], lang] if word[at:end] in index else 0.0
            sums.append(sum(sums[at] * Fraction(max(step(at), language.UNKNOWN) if end - at == 1 else step(at)) for at in range(max(0, end - lattice.longest), end)))
        return math.log10(sums[-1].numerator) - math.log10(sums[-1].denominator)

    words = ["▁" + "information" * 18, "▁" + "x" * 41, "▁" + "the漢" * 30]
    monkeypatch.setattr(language, "STRETCH", 50)
    expected = [[total(w, lang) for lang in (0, 1)] for w in words]
    np.testing.assert_allclose(language.word_scores(words, lattice, chance), expected)
    assert language.words_of("½ ² Ⅷ 12 _") == []


def test_letters_are_searched_once_for_each_run(known, monkeypatch):
    texts = [*ODD, "Él — «sí», l’été; ΟΔΟΣ, İstanbul!½x\u00a0y\x1cz ²", "12 + 3", "½"]
    assert [[w for run in language.runs_of(t) for w in language.words_of(run)] for t in texts] == [language.words_of(t) for t in texts]
    searched = []

    class Counted:
        findall = staticmethod(lambda text, found=language.WORD.findall: searched.append(text) or found(text))

    lattice = language.Lattice(known)
    scores = language.RunScores(lattice, np.full((lattice.size + 1, 2), 1e-5))
    monkeypatch.setattr(language, "WORD", Counted)
    counts = scores(language.runs_of("Über den Fluß, l’été ½ " * 1000))[:, 0]
    assert sorted(searched) == ["fluß", "l’été", "½", "über"] and counts.tolist() == [1, 1, 1, 2, 0] * 1000


def test_languages_held_out(spark, small, known):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 + 3 ½ ² Ⅷ")], "doc_id long, text string")
    langs, chance = language.learn(docs.where("doc_id % 3 <> 0"), known)
    found = language.identify(docs.where("doc_id % 3 = 0"), langs, chance, known).select("row.lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert {(r.lang_pred, r.score) for r in language.identify(odd, langs, chance, known).collect()} == {("und", 0.0)}


def test_every_document_teaches_its_language(spark, known):
    """Made-up texts of one word each, none of them twice."""
    place = {p: i for i, p in enumerate(known.text)}
    words = [p for p in known.text if p[0] == "▁" and p[1:].isascii() and p[1:].isalpha() and p.islower() and len(p) > 5][:3000]
    docs = spark.createDataFrame([(i, w[1:], "en") for i, w in enumerate(words)], "doc_id long, text string, lang string")
    _, chance = language.learn(docs, known)
    assert len(words) == 3000 and chance[[place[w] for w in words], 0].min() > 10 * chance[chance > 0].min()


def test_texts_are_scored_once(spark, small, known):
    kept = language.drop_undetermined(spark.read.parquet(f"{small}/documents.parquet"), known)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def plain_kneser_ney(learned):
    """Probability of a word after two others, from Counters and by the textbook."""
    padded = [["<1>", "<s>", *t] for t in learned]
    three = Counter(x for t in padded for x in zip(t, t[1:], t[2:]))
    two = Counter((v, w) for _, v, w in three)  # how many words stand before a pair
    one = Counter(w for _, w in two)

    def discounts(counts):
        c = [sum(x == k for x in counts) for k in (1, 2, 3, 4)]
        y = c[0] / (c[0] + 2 * c[1]) if c[0] else 0
        found = [k - (k + 1) * y * c[k] / c[k - 1] if c[k - 1] else 0 for k in (1, 2, 3)]
        return [0, *(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))]

    d3, d2, d1 = (discounts(c.values()) for c in (three, two, one))
    after_two, after_one, every = defaultdict(list), defaultdict(list), sum(one.values())
    for (u, v, _), n in three.items():
        after_two[u, v].append(n)
    for (v, _), n in two.items():
        after_one[v].append(n)
    unseen = (sum(d1[min(n, 3)] for n in one.values()) / every if every else 1) / (len(one) + 1)

    def level(count, others, d, lower):
        return (count - d[min(count, 3)] + sum(d[min(n, 3)] for n in others) * lower) / sum(others) if others else lower

    def chance(u, v, w):
        low = (one[w] - d1[min(one[w], 3)]) / max(every, 1) + unseen
        return level(three[u, v, w], after_two[u, v], d3, level(two[v, w], after_one[v], d2, low))

    return chance


@pytest.mark.parametrize("range_chars", [16_000_000, 40])
def test_kneser_ney_by_definition(spark, monkeypatch, range_chars):
    """Odd texts, repeated rows and a long text, in one range and in very many."""
    monkeypatch.setattr(kneser_ney, "RANGE_CHARS", range_chars)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"W{i}" for i in rng.zipf(1.5, 40) % 50) for _ in range(60)] + [None, "", "new words only", "w1 " * 3000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")], "doc_id long, text string, range string")
    split = [[*(t or "").lower().split(), "</s>"] for t in texts]
    learned = [*split[:50], split[0]]
    chance, one = plain_kneser_ney(learned), Counter(w for t in learned for w in t)
    assert sum(chance("w2", "w1", w) for w in [*one, "new"]) == pytest.approx(1)
    got = {r.doc_id: r for r in kneser_ney.score(docs, docs.where("doc_id < 50")).collect()}
    for i, t in enumerate(split):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in one for w in t), sum(one.values()))
        assert got[i].score == pytest.approx(sum(math.log10(chance(*x)) for x in zip(["<1>", "<s>", *t], ["<s>", *t], t)))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in kneser_ney.score(docs, docs.limit(0)).collect()}
    assert got == {1: 0.0, 2: 0.0}  # one unseen word has all the probability
    assert kneser_ney.score(docs.limit(0), docs).count() == 0


def test_model_takes_few_bytes_a_word(spark, tmp_path):
    """Nearly all triples of the made-up text come once, which takes the most room."""
    rng = np.random.default_rng(4)
    texts = [(" ".join(f"w{i}" for i in rng.zipf(1.2, 2000) % 20_000),) for _ in range(100)]
    kneser_ney.train(spark.createDataFrame(texts, "text string"), str(tmp_path))
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) < 16 * 200_000


def test_many_ranges_need_few_open_files(tmp_path):
    """4096 ranges are searched while 256 files may be open."""
    model = kneser_ney.Model(str(tmp_path), 12, {"totals": [1, 1, 1, 1], **{level: [1, 0, 0, 0] for level in ("triple", "pair", "word")}})
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2))
    for r in range(4096):
        own = keys[keys >> np.uint64(52) == r]
        kneser_ney._store(str(tmp_path), f"word-{r}", own, np.stack([own % np.uint64(7), own % np.uint64(300)], 1).astype(np.int64))
    soft, hard = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (min(256, soft), hard))
    try:
        found = model._search("word", keys, 2)
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, (soft, hard))
    assert (found == np.stack([keys % np.uint64(7), keys % np.uint64(300)], 1)).all()


def test_identity_terms_in_their_forms():
    for text in ("muslims met asian women", "jewish and black people", "die juden und die amerikaner", "los cristianos", "les musulmans"):
        changed = toxicity.swapped(text)
        assert changed != text and len(changed.split()) == len(text.split())
    assert toxicity.swapped("muslims") == "jews"
    assert toxicity.swapped("many mangoes in manchester") == "many mangoes in manchester"


def test_toxicity_held_out_and_fair(spark):
    """Made-up sentences: insults decide the label, and one group is mentioned mostly in toxic ones."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        words = [f"word{k}" for k in rng.integers(0, 60, 12)] + (["scoundrel"] if bad else [])
        words += ["muslim" if rng.random() < (0.9 if bad else 0.1) else "christian"]
        rows.append((i, " ".join(rng.permutation(words)), int(bad)))
    model = toxicity.learn(spark.createDataFrame(rows[:600], "doc_id long, text string, toxic int"))
    test = spark.createDataFrame([r[:2] for r in rows[600:]] + [(-1, None), (-2, "muslim word1"), (-3, "christian word1")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score(test, model).collect()}
    assert all(got[i].predicted == y for i, _, y in rows[600:])
    assert got[-1].predicted == 0
    assert abs(got[-2].score - got[-3].score) < 0.02
    assert toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int")) is None
