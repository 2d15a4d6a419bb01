"""Operators on documents, tested on small made-up rows against plain Python."""

import re
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import decontamination, fingerprints, jaccard, mixing, numbering, perplexity, sharding, toxicity, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, source string, n_chars long"
#: A column that operators also use as a name of their own.
CLASH = ", size string, row string, key string, copies string, toxic string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def prose(seed, n=120, vocabulary=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or [None])[i % len(sources or [None])], None, "a", "b", "c", "d", "e") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC + CLASH)


ODD_TEXTS = [None, "", "  \n\t", "one", "one", "ONE", "two words", "é è ß", prose(1, 30_000), "x" * 50_000, "a b c d e", "a b c d e"]


def test_word_hashes_follow_the_word_rule():
    texts = [*ODD_TEXTS, "tab\tand\x0bmore", "z" * (words.PIECE_BYTES + 5) + " end"]
    hashes, first = words.hash_words(*words.text_buffer(pa.array(texts)))
    names = {}
    for text, a, b in zip(texts, first, first[1:]):
        found = WORD.findall(lower(text or ""))
        assert len(found) == b - a
        assert all(names.setdefault(w, h) == h for w, h in zip(found, hashes[a:b]))
    assert len(set(names.values())) == len(names)


def test_row_numbers_have_no_gaps(spark):
    df = spark.range(5_000).selectExpr("id", "IF(id % 10 < 7, 0, id % 3) AS g")
    rows = numbering.number_rows(df, ["g"], "id", 7, "n").collect()
    by_group = defaultdict(list)
    for r in rows:
        by_group[r.g].append(r.n)
    assert all(sorted(v) == list(range(len(v))) for v in by_group.values())


def test_mix_reaches_targets(spark):
    texts = [prose(i, 20 + i % 60) for i in range(600)] + ODD_TEXTS
    docs = documents(spark, texts, ["b", "a", "c", None, "b", "b"])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(r.size == sizes[r.doc_id] and r.taken == r.copies * r.size <= 2 * r.size for r in rows)
    total = sum(sizes.values())
    source = {r.source: (r.source_size, r.target) for r in rows}
    # a level at which the uncapped sources share what the capped ones leave
    weight = dict(zip(sorted(s for s in source if s) + [None], [5, 2, 1, 5]))
    assert sum(t for _, t in source.values()) == pytest.approx(1.5 * total)
    free = {t / weight[s] for s, (n, t) in source.items() if t < 2 * n - 1e-6}
    assert max(free) - min(free) < 1e-6
    for s, (_, target) in source.items():
        assert abs(sum(r.taken for r in rows if r.source == s) - target) <= 0.01 * target + 5
    assert {(r.doc_id, r.copies) for r in mixing.mix_sources(docs).collect()} == {(r.doc_id, r.copies) for r in rows}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def brute_components(texts, words_each=5):
    sets = {}
    for i, text in enumerate(texts):
        w = WORD.findall(lower(text or ""))
        sets[i] = frozenset(tuple(w[j : j + words_each]) for j in range(max(1, len(w) - words_each + 1))) if w else frozenset()
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = {k: min(a, b) if v in (a, b) else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # made-up near copies: a base text with a few changed words, more and more of them
    monkeypatch.setattr(jaccard, "LEAST_FREQUENT", 5)
    base, passage = prose(7, 80).split(), prose(8, 40)
    texts = list(ODD_TEXTS) + [passage + " " + prose(100 + i, 10 + i) for i in range(40)]
    rng = np.random.default_rng(3)
    for i in range(60):
        copy = list(base)
        for at in rng.integers(0, len(base), i % 7):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_near_duplicates(documents(spark, texts)).collect()}
    assert got == brute_components(texts)
    assert jaccard.link_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_links_count_all_similar_sets_of_a_large_group(spark, monkeypatch):
    # made-up near copies: each replaces other words of one base text
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    base, texts = prose(7, 200).split(), [prose(9, 50), prose(9, 50)]
    for i in range(70):
        copy = list(base)
        for at in range(i % 5):
            copy[(i * 13 + at * 41) % 200] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    sets = [frozenset(zip(*(lower(t).split()[i:] for i in range(5)))) for t in texts]
    want = {i: sum(100 * len(a & b) >= 75 * len(a | b) for b in set(sets) if b != a) for i, a in enumerate(sets)}
    assert max(want.values()) > 40
    assert {r.doc_id: r.links for r in jaccard.link_near_duplicates(documents(spark, texts)).collect()} == want


@pytest.mark.parametrize("share", [0.0, 0.3, 0.7, 1.0])
def test_similar_sets_share_a_signature(share):
    rng = np.random.default_rng(int(share * 10))
    for _ in range(300):
        n = int(rng.integers(2, 90))
        a = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
        b = a[rng.random(len(a)) > rng.random() * 0.25]
        b = np.unique(np.concatenate([b, rng.integers(0, 1 << 62, int(rng.integers(0, 1 + n // 8))).astype(np.uint64)]))
        both = len(np.intersect1d(a, b))
        if len(b) and 100 * both >= 75 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
            often = lambda s: words.mix(s) / 2.0**64 < share
            assert np.intersect1d(jaccard.signatures(a, often(a))[0], jaccard.signatures(b, often(b))[0]).size


def test_fingerprints(spark):
    texts = [*ODD_TEXTS, prose(5, 300), prose(5, 300) + " one more word", prose(6, 300)]
    docs = documents(spark, texts)
    found = {r.doc_id: tuple(r.fingerprint) for r in fingerprints.fingerprint_texts(docs).collect()}
    assert len(found) == len(texts)
    bits = lambda a, b: sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(found[a], found[b]))
    assert found[3] == found[4] == found[5] and found[0] == found[1] and found[10] == found[11]
    n = len(ODD_TEXTS)
    assert bits(n, n + 1) < 15 < 40 < bits(n, n + 2)
    assert fingerprints.fingerprint_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("equal_blocks", [1, 2])
def test_near_pairs_equal_brute_force(spark, equal_blocks):
    rng = np.random.default_rng(2)
    prints = [tuple(int(x) for x in rng.integers(-(1 << 63), 1 << 63, 2)) for _ in range(40)]
    for i in range(40):
        half, flips = list(prints[i]), rng.choice(64, i % 6, replace=False)
        for f in flips:
            half[i % 2] ^= -(1 << 63) if f == 63 else 1 << int(f)
        prints.append(tuple(half))
    want = {tuple(sorted((a, b))) for a in prints for b in prints if a != b and sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b)) <= 3}
    df = spark.createDataFrame([(list(p),) for p in prints + prints[:3]] + [(None,)], "fingerprint array<long>")
    assert {(tuple(r.a), tuple(r.b)) for r in fingerprints.near_pairs(df, 3, equal_blocks).collect()} == want


@pytest.mark.parametrize("radius", [5, 17])
def test_similar_pairs_equal_brute_force(spark, radius):
    rng = np.random.default_rng(5)
    prints = [sum(1 << int(b) for b in rng.choice(128, 60, replace=False)) for _ in range(30)]
    prints += [p ^ sum(1 << int(b) for b in rng.choice(128, i % 22, replace=False)) for i, p in enumerate(prints * 5)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    halves = {(signed(p & (1 << 64) - 1), signed(p >> 64)): p for p in prints}
    want = sorted((a, b, (p ^ q).bit_count()) for a, p in halves.items() for b, q in halves.items() if a < b and (p ^ q).bit_count() <= radius)
    df = spark.createDataFrame([(list(h),) for h in halves] * 2 + [(None,)], "fingerprint array<long>")
    assert sorted((tuple(r.a), tuple(r.b), r.bits) for r in fingerprints.similar_pairs(df, radius).collect()) == want


def test_near_copies_have_similar_fingerprints(spark):
    # made-up near copies: every 100th word of a text is replaced
    texts = [prose(i, 400) for i in range(10)]
    copies = [" ".join(f"new{at}" if at % 100 == 7 else w for at, w in enumerate(t.split())) for t in texts]
    prints = fingerprints.fingerprint_texts(documents(spark, texts + copies))
    number = {tuple(r.fingerprint): r.doc_id for r in prints.collect()}
    found = {tuple(sorted((number[tuple(r.a)], number[tuple(r.b)]))) for r in fingerprints.similar_pairs(prints).collect()}
    assert found == {(i, i + 10) for i in range(10)}


def tile_slowly(a, b, least):
    """Greedy string tiling without hashes."""
    a, b, tiles = list(a), list(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] is not None and a[i + k] == b[j + k]:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        if best[0] < least:
            return tiles
        k, i, j = best
        a[i : i + k], b[j : j + k] = [None] * k, [None] * k
        tiles.append((i, j, k))


def test_tiles_equal_slow_tiling():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = (rng.integers(1, 5, int(rng.integers(0, 40))).astype(np.uint64) for _ in range(2))
        got = decontamination.tile(words.mix(a), words.mix(b), 3)
        slow = tile_slowly(a.tolist(), b.tolist(), 3)
        assert max([k for *_, k in got], default=0) == max([k for *_, k in slow], default=0)
        for i, j, k in got:
            assert a[i : i + k].tolist() == b[j : j + k].tolist()
        for side in (0, 1):
            covered = [x for t in got for x in range(t[side], t[side] + t[2])]
            assert len(covered) == len(set(covered))


def test_leaks_are_found_in_any_order(spark):
    item = prose(50, 40, 10_000).split()
    shuffled = item[20:30] + ["and"] + item[:10] + item[30:] + ["so"] + item[10:20]
    texts = [*ODD_TEXTS, prose(51) + " " + " ".join(item).upper() + ", " + prose(52), " ".join(shuffled), " ".join(item[:12]), prose(53)]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, prose(60, 30, 10_000))], "item_id long, text string")
    n = len(ODD_TEXTS)
    rows = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id): r.coverage for r in rows} == {(n, 7): 1.0, (n + 1, 7): 1.0}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {n, n + 1}
    assert decontamination.find_contamination(docs, items.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ["copy of a hot text"] * 300 + [f"pair {i // 2}" for i in range(200)] + [prose(i, 10) for i in range(397)] + ODD_TEXTS
    rows = sharding.shard_documents(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1
    place = {r.doc_id: r.shard for r in rows}
    assert sum(place[i] != place[i + 1] for i in range(300, 500, 2)) <= 5
    assert len({place[i] for i in range(300)}) <= 6
    assert sharding.shard_documents(documents(spark, texts).limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # made-up insults
    insults = ["zounderkite", "fopdoodle", "muckspout", "dalcop"]

    def text(i, bad):
        w = prose(i, 60 + i % 50).split()
        for k in range(3 + i % 4 if bad else 0):
            w.insert((7 * k) % len(w), insults[(i + k) % 4])
        return " ".join(w)

    texts = [text(i, i % 4 == 0) for i in range(800)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(np.diff(model.thresholds) > 0)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = range(400, 800)
    assert sum(rows[i].toxic != (i % 4 == 0) for i in held_out) <= 4
    assert not any(rows[i].toxic for i in range(800, len(texts)))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.toxic for r in rows.values())
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert toxicity.score_toxicity(docs, None).where("toxic").count() == 0


def kneser_ney(texts, order):
    """Plain interpolated modified Kneser-Ney model: a function from a sequence to its probability."""
    tables = [Counter(t[i : i + order] for t in texts for i in range(len(t) - order + 1))]
    while len(tables) < order:
        tables.insert(0, Counter(s[1:] for s in tables[0]))
    cuts = []
    for table in tables:
        ones = [sum(n == i for n in table.values()) for i in range(1, 5)]
        base = ones[0] / (ones[0] + 2 * ones[1]) if ones[0] else 0.5
        cuts.append([min(i, max(0.0, i - (i + 1) * base * ones[i] / ones[i - 1])) if ones[i - 1] else base for i in (1, 2, 3)])

    def p(sequence):
        if not sequence:
            return 1 / 0x110000
        table, cut = tables[len(sequence) - 1], cuts[len(sequence) - 1]
        after = [n for s, n in table.items() if s[:-1] == sequence[:-1]]
        if not after:
            return p(sequence[1:])
        n = table[sequence]
        own = n - cut[min(n, 3) - 1] if n else 0
        return (own + sum(cut[min(n, 3) - 1] for n in after) * p(sequence[1:])) / sum(after)

    return lru_cache(None)(p)


@pytest.mark.parametrize("frequent", [perplexity.FREQUENT, 40, 0])
def test_perplexity_follows_the_model(spark, frequent):
    trusted = ["the house stands near a river", "the sheep sleep near the house", "дом стоит у реки", "a 12\x00 b 𝒳𝒴 é", "", None]
    texts = [*trusted, "the horse stands", "река у дома", "語 the the the", "x", "7\n8", "the horse stands"]
    pad = lambda t: "\n" * (perplexity.ORDER - 1) + re.sub("[0-9]", "0", t)
    p = kneser_ney([pad(t) for t in trusted if t], perplexity.ORDER)
    docs = documents(spark, texts)
    present = perplexity.count_sequences(docs)
    costs = present.join(perplexity.sequence_probabilities(perplexity.count_sequences(docs.where(f"doc_id < {len(trusted)}")), present), "sequence")
    rows = perplexity.score_perplexity(docs, costs.selectExpr("sequence", "n", "-ln(p) AS cost"), frequent).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = pad(texts[r.doc_id] or "")
        logs = [np.log(p(text[i : i + perplexity.ORDER])) for i in range(len(text) - perplexity.ORDER + 1)]
        assert r.size == len(logs)
        assert r.perplexity == (pytest.approx(np.exp(-np.mean(logs)), rel=1e-5) if logs else None)


def test_sequences_do_not_depend_on_pieces(monkeypatch):
    texts = [None, "", "añ語𝒳" * 40, "b", "", "cd", "é" * 9, "plain words " * 30, None]
    found = lambda: [(int(o), s) for piece in perplexity._pieces(pa.array(texts)) for o, s in zip(piece.owner, piece.strings(np.arange(len(piece.owner))).to_pylist())]
    want = [(i, ("\n" * 4 + t)[j : j + 5]) for i, t in enumerate(texts) for j in range(len(t or ""))]
    for size in (1 << 20, 64, 7, 1):
        monkeypatch.setattr(perplexity, "PIECE_BYTES", size)
        assert found() == want


def test_quality_drops_noise_and_repetition(spark):
    rng = np.random.default_rng(3)
    syllables = {"en": ["the", "ing", "ou", "ter", "an", "s"], "ru": ["про", "ст", "ени", "ва", "ого", "ль"]}
    prose = lambda lang: " ".join("".join(rng.choice(syllables[lang], rng.integers(1, 4))) for _ in range(rng.integers(20, 120)))
    good = [(prose(lang), lang) for lang in ("en", "ru") for _ in range(300)]
    noise = [("".join(chr(c) for c in rng.integers(first, first + 32, 200)), lang) for lang, first in (("en", 65), ("ru", 0x430)) for _ in range(10)]
    repeated = [("ssss " * 90, "en")]  # a word as hard to predict as the average one would pass
    odd = [(t, None) for t in ODD_TEXTS]
    texts = good + noise + repeated + odd
    docs = spark.createDataFrame([(i, t, lang, 1.5) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, perplexity double")
    trusted = docs.where(f"doc_id < {len(good)} AND doc_id % 3 > 0").select("doc_id")
    rows = {r.doc_id: r for r in perplexity.judge_quality(docs, trusted.union(trusted)).collect()}
    assert len(rows) == len(texts)
    assert sum(not rows[i].keep for i in range(len(good))) <= 3
    assert [t for i, (t, _) in enumerate(noise + repeated, len(good)) if rows[i].keep] == []
    assert not rows[len(texts) - len(odd)].keep and rows[len(texts) - len(odd)].perplexity is None
    free = perplexity.judge_quality(docs, trusted.limit(0)).collect()
    assert all(r.keep == bool(texts[r.doc_id][0]) for r in free) and len(free) == len(texts)
    assert perplexity.judge_quality(docs.limit(0), trusted).count() == 0


def test_near_classes_lose_no_link(spark):
    rng = np.random.default_rng(8)
    flip = lambda halves, bits: [int(np.int64(np.uint64(h & (2**64 - 1)) ^ np.uint64(sum(1 << (b % 64) for b in bits if b // 64 == i)))) for i, h in enumerate(halves)]
    start = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 2)]
    prints = [flip(start, rng.choice(128, rng.integers(0, 10), replace=False)) for _ in range(150)]  # a large group of near copies
    for _ in range(60):  # chains of small steps that leave their start behind
        prints.append(flip(prints[rng.integers(len(prints))], rng.choice(128, 16, replace=False)))
    prints += [[int(x) for x in rng.integers(-(2**63), 2**63 - 1, 2)] for _ in range(150)] + prints[:5]
    df = spark.createDataFrame([(1000 - i, p) for i, p in enumerate(prints)] + [(5000, None)], "doc_id long, fingerprint array<long>")
    got = {tuple(r.fingerprint): r.class_id for r in fingerprints.near_classes(df).collect()}
    bits = np.array([[h >> i & 1 for h in p for i in range(64)] for p in prints])
    near = (bits[:, None] != bits[None]).sum(axis=2) <= fingerprints.RADIUS
    label = 1000 - np.arange(len(prints))
    while True:
        lower = np.where(near, label, 10**6).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert got == {tuple(p): c for p, c in zip(prints, label)}
    assert len(set(label)) > 150


def test_near_classes_shuffle_their_listings_once(spark, monkeypatch):
    plans, materialize = {}, fingerprints.materialize
    monkeypatch.setattr(fingerprints, "materialize", lambda df, name: plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString()) and materialize(df, name))
    df = spark.createDataFrame([(i, [i, i * i]) for i in range(40)], "doc_id long, fingerprint array<long>")
    assert fingerprints.near_classes(df).count() == 40
    assert plans["met-fingerprints"].count("Exchange hashpartitioning(key") == 1


def test_near_classes_look_up_each_fingerprint_once(spark, monkeypatch):
    plans, materialize = {}, fingerprints.materialize
    monkeypatch.setattr(fingerprints, "materialize", lambda df, name: plans.setdefault(name, df._jdf.queryExecution().optimizedPlan().toString()) and materialize(df, name))
    df = spark.createDataFrame([(i, [1 << i, 0]) for i in range(40)], "doc_id long, fingerprint array<long>")
    assert {r.class_id for r in fingerprints.near_classes(df).collect()} == {0}
    # the keys of a fingerprint are listed one by one after it has met its class
    plan = plans["crowded-keys"]
    assert 0 <= plan.find("Generate explode(keys") < plan.find("Join Inner")


def test_near_classes_pass_on_no_rows_of_a_key_that_lies_in_one_class(spark, monkeypatch):
    rows, materialize = {}, fingerprints.materialize

    def counted(df, name):
        rows[name] = (written := materialize(df, name)).count()
        return written

    monkeypatch.setattr(fingerprints, "materialize", counted)
    near = [[1 << i % 60, 1 << i // 60] for i in range(600)]
    far = [[(1 << 40) - (1 << 20), 0]]  # meets the others in some blocks, but differs from them in 20 bits
    df = spark.createDataFrame(list(enumerate(near + far)), "doc_id long, fingerprint array<long>")
    assert {r.class_id for r in fingerprints.near_classes(df).collect()} == {0, 600}
    assert 0 < rows["smaller-classes"] < 134


@pytest.mark.parametrize("texts,split", [
    (["same"] * 100 + [f"t{i}" for i in range(900)], 0), (["same"] * 125 + [f"t{i}" for i in range(875)], 0),
    ([f"p{i // 2}" for i in range(24)], 4),  # eight shards of three: each holds one pair and half of another
])
def test_groups_that_fit_stay_in_one_shard(spark, texts, split):
    shards = defaultdict(set)
    for r in sharding.shard_documents(documents(spark, texts)).collect():
        shards[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) == split
