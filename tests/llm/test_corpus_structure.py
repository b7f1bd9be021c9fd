"""Manifests, repeated strings and source divergence against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from civicmart.llm import merkle_manifest, repeated_bytes, source_divergence
from civicmart.llm.induced_sort import suffix_order
from civicmart.session import fresh_folder


def _words(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


@pytest.mark.parametrize("held", [1, 5, 1000])
def test_suffixes_are_sorted_with_queues_in_memory_and_on_disk(held):
    rng = random.Random(held)
    for _ in range(300):
        text = [rng.randrange(1, rng.choice([2, 3, 20])) for _ in range(rng.randrange(40))] + [0]
        assert suffix_order(np.array(text), held).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def _without_repeats(texts: list[bytes], window: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(text[i : i + window] for text in texts for i in range(len(text) - window + 1))
    found = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        runs = sum(out and (i == 0 or not gone[i - 1]) for i, out in enumerate(gone))
        found.append((len(text), sum(gone), runs, bytes(byte for byte, out in zip(text, gone) if not out)))
    return found


@pytest.mark.parametrize("limits", [{}, {"part_passages": 5}, {"part_passages": 5, "shard_bytes": 100}])
def test_strings_that_repeat_are_removed_everywhere(spark, limits):
    rng = random.Random(3)
    long, passage = [_words(rng, 300) for _ in range(5)], _words(rng, 20)
    texts = [*long, long[0], long[1].replace("w1 ", "changed ", 3), long[2] + passage, passage + long[3], passage]
    texts += ["same " * 90, "", None, " ", "a", "é ü x" * 20, long[4][:400] + "\n" + long[4][:400], "a" * 900, "b" * 70 + "a" * 80]
    texts += [_words(rng, 5) + passage + _words(rng, 5) for _ in range(40)]
    # Some ids are null or stand for several texts, and one row is given twice.
    rows = [(None if i % 9 == 0 else i if i % 7 else 5, text, "x", 1) for i, text in enumerate(texts)] + [(4, texts[4], "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string, mark int")
    got = [(*row[:4], bytes(row[4])) for row in repeated_bytes.remove_repeated_bytes(frame, window=40, anchor=16, **limits).collect()]
    plain = _without_repeats([(row[1] or "").encode() for row in rows], 40)
    assert sorted(got, key=repr) == sorted(((row[0], *rest) for row, rest in zip(rows, plain)), key=repr)
    assert repeated_bytes.remove_repeated_bytes(frame.limit(0)).count() == 0


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and the digests beside each one's path."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, place in zip(beside, places):
            start = place - place % 3
            proof += [nodes[i] for i in range(start, min(start + 3, len(nodes))) if i != place]
        nodes = [_hash("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], beside


@pytest.mark.parametrize("block_levels", [merkle_manifest.BLOCK_LEVELS, 2])
def test_proofs_fold_to_the_root_unless_a_row_changed(spark, block_levels):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b", "é", ""]), i, _hash(f"{i}"), _hash(f"{i}!" if i % 5 == 0 else f"{i}")) for i in rng.sample(range(999), 300)]
    rows += [("single", 1001, _hash("s"), _hash("s")), ("a", None, _hash("n"), _hash("n"))]
    frame = spark.createDataFrame(rows, "group string, id long, leaf string, claimed string")
    manifest = merkle_manifest.build_manifest(frame, fresh_folder(spark, "manifest"), block_levels)
    got = {row["leaf"]: row for row in merkle_manifest.prove(manifest).collect()}
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -1 if row[1] is None else row[1]):
        groups[row[0]].append(row)
    groups = [groups[name] for name in sorted(groups, key=lambda name: (name is not None, (name or "").encode()))]
    trees = [_tree([row[2] for row in group]) for group in groups]
    root, above = _tree([tree[0] for tree in trees])
    for group, (subroot, beside), rest in zip(groups, trees, above):
        for (_, row_id, leaf, claimed), proof in zip(group, beside):
            found = got[leaf]
            assert found["id"] == (None if row_id is None else str(row_id))
            assert (found["subroot"], found["root"], found["proof"]) == (subroot, root, proof + rest)
            assert (found["folded"] == root) == (claimed == leaf)
    some = merkle_manifest.prove(manifest, manifest.leaves.filter("id % 97 = 3")).collect()
    assert some and all(got[row["leaf"]] == row for row in some)


def test_an_empty_manifest_proves_nothing(spark):
    frame = spark.createDataFrame([], "group string, id long, leaf string, claimed string")
    assert merkle_manifest.prove(merkle_manifest.build_manifest(frame, fresh_folder(spark, "manifest"))).count() == 0


def _divergence(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    uses, docs, found = defaultdict(Counter), defaultdict(Counter), []
    lower = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})
    for lang, source, text in rows:
        words = [word.translate(lower) for word in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]
        counts = {source: uses[of, source] for of, source in uses if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares, typical = {source: share(c) for source, c in counts.items()}, share(sum(counts.values(), Counter()))
        for source, p in shares.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), item) for item, q in shares.items() if item != source]
            terms = [(apart(p[t], typical[t]), t) for t in kept if counts[source][t] and p[t] > typical[t]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:limit]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def test_divergence_equals_plain_sums(spark):
    rng = random.Random(4)
    vocabulary = ["the", "The", "Éa", "x1y", "don't", *(f"{a}{b}" for a in "abcdefgh" for b in "xyz")]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["s", "t", "u", "", None]), " ".join(rng.choices(vocabulary, k=rng.randrange(30)))) for _ in range(150)
    ]
    rows += [("fr", "s", None), ("fr", "t", "..."), ("it", "only", "ax " * 9)]
    frame = spark.createDataFrame([(*row, 1, "y") for row in rows], "lang string, source string, text string, n int, item string")
    got = source_divergence.source_divergence(frame, fresh_folder(spark, "terms"), min_docs=10, top_terms=4)
    assert sorted(tuple(row) for row in got.collect()) == _divergence(rows, 10, 4)
    assert source_divergence.source_divergence(frame.limit(0), fresh_folder(spark, "terms")).count() == 0


def test_counts_do_not_depend_on_how_often_memory_fills(spark):
    rows = [("en", f"s{i % 3}", " ".join(f"{'abcdefghij'[k % 10]}{'klmno'[k % 5]}" for k in range(i, i + 9))) for i in range(60)]
    frame = spark.createDataFrame(rows, "lang string, source string, text string")
    few, many = (source_divergence.count_terms(frame, fresh_folder(spark, "terms"), 3, held) for held in (1, 10**6))
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect())) and many.count()


def test_shards_are_sorted_by_term_before_language(spark):
    rows = [(lang, "s", "b a c") for lang in ("de", "en")]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        counted = source_divergence.count_terms(frame, fresh_folder(spark, "terms"), 1).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert [(row["term"], row["lang"]) for row in counted] == [(term, lang) for term in "abc" for lang in ("de", "en")]
