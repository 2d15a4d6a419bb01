"""Exact copies, manifests and source audits, tested on small made-up rows against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import copies, divergence, manifest, numbering

DOC = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the operators also use as names of their own.
CLASH = ", key string, row string, size string, tree string, node string, bucket string, term string, total string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, *"abcdefgh") for r in rows], DOC + CLASH)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


COPIED = [
    (1, "a b c", None, "s", 5), (2, "abc", "en", "s", 3), (3, "a\tb\n c ", "en", None, 8), (4, None, None, None, None), (5, "", "en", "s", 0),
    (6, " \r\n", "en", "s", 3), (7, "ABC", "en", "s", 3), (8, "a bc", "en", "s", 4), (9, "x" * 200_000, "en", "s", 9), (None, "abc", "en", "s", 3),
    (3, "a\tb\n c ", "en", None, 8), (10, "é è", "en", "s", 3), (11, "éè", "en", "s", 2), (12, "x" * 200_000, "en", "s", 9),
] + [(100 + i, "copied" + " " * (i % 3), "en", "s", 6) for i in range(60)]


def expected_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    found = Counter()
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        for i, r in enumerate(sorted(members, key=lambda r: r is not best)):
            found[r[0], best[0], len(members), i == 0, sha(text)] += 1
    return found


def test_copies_equal_brute_force(spark):
    got = copies.group_copies(documents(spark, COPIED).repartition(5)).collect()
    assert Counter(tuple(r) for r in got) == expected_copies(COPIED)


def test_copies_of_an_empty_table(spark):
    assert copies.group_copies(documents(spark, [])).collect() == []


def test_copy_index_follows_inserts_and_deletes(spark):
    first, second, gone = COPIED[:8] + COPIED[14:40], COPIED[8:14] + COPIED[40:], [2, 3, 7, 9, 12, 999, *range(100, 140)]
    index = copies.add_documents(copies.new_index(spark, 100_000), documents(spark, first))
    index = copies.remove_documents(index, spark.createDataFrame([(i,) for i in gone] + [(None,)], "doc_id long"))
    index = copies.add_documents(index, documents(spark, second))
    left = [r for r in first if r[0] not in gone] + second
    assert Counter(tuple(r) for r in copies.copy_groups(index).collect()) == expected_copies(left)
    live = {k for r in index.filters.collect() for k in np.frombuffer(r.stored, np.int64)}
    assert len(live) == len({re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in left})


def test_cuckoo_filter_keeps_live_keys_only():
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**62), 2**62, 30_000)
    table = copies.CuckooFilter()
    assert len(table.add(keys[:20_000])) == 0  # grows many times
    assert set(table.add(keys[15_000:])) == set(keys[15_000:20_000])
    table.remove(keys[:10_000])
    kept = copies.CuckooFilter(table.cells.tobytes(), table.stored.tobytes())
    assert set(kept.add(keys)) == set(keys[10_000:])
    assert sum(c != 0 for c in kept.cells) == len(kept.stored) == len(keys)
    twice = copies.CuckooFilter()
    assert list(twice.add(np.array([5, 6, 5, 5]))) == [5] and len(twice.stored) == 2


def plain_manifest(rows):
    """``(id, leaf, subroot, root, siblings)`` of every row by plain recursion."""
    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def build(nodes, paths):
        while len(nodes) > 1:
            runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
            for i, group in enumerate(paths):
                for path, at in group:
                    path.extend(x for j, x in enumerate(runs[at[0] // 3]) if j != at[0] % 3)
                    at[0] //= 3
            nodes = [sha("".join(run)) for run in runs]
        return nodes[0]

    sources, out, tops = defaultdict(list), [], []
    for r in rows:
        sources[r[3]].append((r[0], sha("".join(map(value, (r[0], r[3], r[2], r[4], r[1]))))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in order:
        leaves = sorted(sources[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        paths = [([], [i]) for i in range(len(leaves))]
        tops.append((build([x[1] for x in leaves], [paths]), leaves, paths))
    ends = [([], [i]) for i in range(len(tops))]
    root = build([t[0] for t in tops], [ends]) if tops else None
    for (top, leaves, paths), (end, _) in zip(tops, ends):
        out += [(x[0], x[1], top, root, sha("".join(path + end))) for x, (path, _) in zip(leaves, paths)]
    return Counter(out)


@pytest.mark.parametrize("levels", [2, manifest.LEVELS])
def test_manifest_equals_recursion(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3**levels)
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", "a\nb", f"text {i}"]), rng.choice([None, "en"]), rng.choice(["big"] * 5 + [None, "", "é", "z", "Z"]), i % 7) for i in range(400)]
    rows += [(3, "again", "en", "big", 1), (3, "again", "en", "big", 1), (None, None, None, "big", None), (900, "alone", "en", "one", 2)]
    wrong = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    docs = documents(spark, rows).repartition(4)
    found = manifest.build_manifest(docs, keep={"changed": manifest.leaf_digest("doc_id", "source", "lang", "n_chars", wrong)})
    got = found.select(
        "*", manifest.fold(F.col("leaf"), F.col("proof")).alias("again"), manifest.fold(F.col("changed"), F.col("proof")).alias("other"),
        manifest.proof_digest(F.col("proof")).alias("siblings"),
    ).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in got) == plain_manifest(rows)
    assert all(r.again == r.root and (r.other == r.root) == (r.changed == r.leaf) for r in got)
    assert any(r.other != r.root for r in got)


def test_manifest_of_an_empty_table(spark):
    assert manifest.build_manifest(documents(spark, [])).collect() == []


def test_rows_are_numbered_in_order(spark):
    values = [None, *np.random.default_rng(2).permutation(3_000).tolist()]
    rows = numbering.number_in_order(spark.createDataFrame([(v,) for v in values], "v long").repartition(6), ["v"], "n").collect()
    assert {r.v: r.n for r in rows} == {None: 0} | {v: v + 1 for v in range(3_000)}


def plain_audit(rows):
    counts, docs = defaultdict(Counter), defaultdict(set)
    groups = defaultdict(set)
    for i, r in enumerate(rows):
        text, lang, source = (r[k] or "" for k in (1, 2, 3))
        groups[lang].add(source)
        for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text):
            w = re.sub("[A-Z]+", lambda m: m[0].lower(), w)
            counts[lang, source][w] += 1
            docs[lang, w].add(i)
    out = Counter()
    for lang, sources in groups.items():
        terms = [w for (x, w), d in docs.items() if x == lang and len(d) >= 3]

        def shares(c):
            total = sum(c[w] for w in terms)
            return {w: 1 + 10**9 * (c[w] + 1) // (total + len(terms)) for w in terms}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(x, sum((p[s][w] - p[x][w]) ** 2 // p[x][w] for w in terms)) for x in sources if x != s]
            words = [(w, (p[s][w] - whole[w]) ** 2 // whole[w]) for w in terms if counts[lang, s][w] and p[s][w] > whole[w]]
            for part, items in (("pair", pairs), ("term", words)):
                for rank, (item, value) in enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1):
                    if part == "pair" or rank <= 200:
                        out[lang, s, part, item, value, rank] += 1
    return out


def test_audit_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    long = "L" * 300
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)] + ["É", "é", "naïve", "don't", "x1y", "日本", long, long + "a", long + "b", "abcdefgh", "abcdefghi", "z" * 64, "z" * 65]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 120))), ["en", "de", None][i % 3], ["s1", "s2", "é", "", None, "s1"][i % 6 if i % 4 else 0], i) for i in range(240)]
    rows += [(900, None, "en", "silent", 0), (901, "", "fr", "a", 0), (902, "rare words", "fr", "b", 0), (903, "same " * 30_000, "en", "s1", 0), (904, None, None, None, None)]
    got = divergence.audit_sources(documents(spark, rows).repartition(5)).collect()
    assert Counter(tuple(r) for r in got) == plain_audit(rows)


def test_audit_of_an_empty_table(spark):
    assert divergence.audit_sources(documents(spark, [])).collect() == []
