"""Repetition within a text, passages repeated across texts and spelling variants, against brute force."""

import itertools
import random
import re
from collections import Counter

import pytest

from quayside.llm import passages, repetition, spelling
from quayside.llm.words import word_hashes

DOCUMENTS = "doc_id long, text string, runs string, starts int, n long, word string"


def documents(spark, texts, ids=None):
    """Made-up documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "r", 1, 2, "w") for i, text in zip(ids or itertools.count(), texts)], DOCUMENTS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    """All maximal repetitions, by comparing the words at every lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        equal = [place >= lag and words[place] == words[place - lag] for place in range(len(words))]
        place = 0
        for same, group in itertools.groupby(equal):
            size = len(list(group))
            if same and size + lag >= max(12, 2 * lag):
                found.setdefault((place - lag, place + size), lag)
            place += size
    return sorted((start, stop - start, lag) for (start, stop), lag in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for kind in range(1500):
        words = []
        while len(words) < draw.randrange(90):
            part = [draw.choice("abcdef"[: 2 + kind % 5]) for _ in range(draw.randrange(1, 20))]
            words += part * draw.randrange(1, 5)
        hashes, _ = word_hashes([" ".join(words).encode()])
        assert repetition.word_runs(hashes) == plain_runs(words), words


def test_long_repetitions_are_one_run():
    hashes, _ = word_hashes([b"ha " * 200_000])
    assert repetition.word_runs(hashes) == [(0, 200_000, 1)]
    # Runs of period 1 inside a run of period 101.
    hashes, _ = word_hashes([(b"ha " * 100 + b"ho ") * 50])
    assert repetition.word_runs(hashes)[:2] == [(0, 100, 1), (0, 5050, 101)]


def test_collapsed_texts_and_odd_rows(spark):
    # Made-up texts: a refrain, a refrain with other white space, too short a run, blank, empty and null.
    texts = ["x " + "a b c d " * 4 + "y", "a\tb\x0bc\nd  " * 3, "a b " * 5, "A a " * 6, " \n", "", None, None, "é " * 12]
    ids = [1, 2, 3, 4, 5, 6, 7, None, (1 << 60) + 1]
    rows = {row.doc_id: row for row in repetition.collapse_repetition(documents(spark, texts, ids)).collect()}
    assert len(rows) == len(texts)
    assert rows[1].collapsed == "x a b c d y" and [tuple(run) for run in rows[1].runs] == [(1, 16, 4)]
    assert rows[2].collapsed == "a b c d" and rows[3].collapsed == "a b a b a b a b a b" and rows[4].collapsed == "A a"
    assert all(rows[key].collapsed == "" and rows[key].runs == [] for key in (5, 6, 7, None))
    assert rows[(1 << 60) + 1].collapsed == "é"
    report = {row.doc_id: row for row in repetition.repetition_report(documents(spark, texts, ids)).collect()}
    assert report[1][1:6] == (1, 1, 16, 4, 4000) and report[3][1:6] == (0, None, None, None, None)
    assert repetition.repetition_report(documents(spark, texts).limit(0)).count() == 0


def test_difference_cover_holds_every_distance():
    differences = {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER}
    assert differences == set(range(passages.PERIOD))


def plain_cut(texts):
    """Kept words of each text, by counting all windows."""
    size, lists = passages.WINDOW, [words_of(text) for text in texts]
    seen = Counter(tuple(words[i : i + size]) for words in lists for i in range(len(words) - size + 1))
    for words in lists:
        gone = {k for i in range(len(words) - size + 1) if seen[tuple(words[i : i + size])] > 1 for k in range(i, i + size)}
        yield " ".join(word for place, word in enumerate(words) if place not in gone)


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(8)
    # Made-up passages of 30 to 60 words in made-up surroundings, some twice in one text, and odd rows.
    shared = [[f"p{i}w{k}" for k in range(30 + 3 * i)] for i in range(11)]
    texts = []
    for number in range(60):
        parts = [[f"t{number}x{part}y{k}" for k in range(draw.randrange(25))] + draw.choice(shared) for part in range(3)]
        texts.append(" ".join(itertools.chain(*parts)))
    texts += [texts[0], texts[0], "same again " * 30, "few words", "few words", "", None, " \t", texts[1].upper(), texts[2].replace(" ", "\n")]
    ids = [*range(len(texts) - 3), None, None, 3]
    rows = passages.without_repeated_passages(documents(spark, texts, ids)).collect()
    wanted = Counter((i, len(words_of(text)), kept) for i, text, kept in zip(ids, texts, plain_cut(texts), strict=True))
    assert Counter((row.doc_id, row.n_words, row.kept) for row in rows) == wanted
    assert all(row.n_words - sum(s.stop - s.start for s in row.removed) == len(row.kept.split()) for row in rows)
    assert passages.passage_report(documents(spark, texts).limit(0)).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 4])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    # Blocks of four words cut the buckets into many tiles.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    draw = random.Random(2)
    made_up = ["".join(draw.choice("abé") for _ in range(draw.randrange(4, 8))) for _ in range(250)]
    texts = [" ".join([word] * draw.choice([1, 3, 4, 7, 20])) for word in made_up] + ["Straße STRAßE straße strasse1Strasse-strasse", None, "", "aaaaaa aaaaaa aaaaaa"]
    counts = Counter(word.translate({c: c + 32 for c in range(65, 91)}) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if other != word and one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {tuple(row) for row in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 20


def test_spelling_of_nothing(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "12 ab"])).count() == 0
