"""Near copies, repeated windows, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from goldleaf.llm import paths, substrings
from goldleaf.llm.components import connected_components, stored
from goldleaf.llm.order_minhash import compare_fingerprints, likeness, order_minhash
from goldleaf.llm.paths import similar_texts
from goldleaf.llm.simhash import _link_groups, near_codewords, simhash_groups
from goldleaf.llm.substrings import remove_repeated_windows
from goldleaf.llm.suffixes import repeated_passages
from tests.llm.made_up import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def copied_texts(seed: int) -> list:
    """Random texts, exact and near copies, and passages that several share."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(1, 160)) for _ in range(40)]
    passage = sentence(rng, 60)
    for k in range(0, 12, 2):
        texts[k] = f"{sentence(rng, k)} {passage} {sentence(rng, 11)}"
    texts += [texts[3], texts[5], texts[7].replace("w1", "v1", 1), texts[9] + " end"] + odd_texts()
    return texts


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_equal_brute_force(spark):
    texts = copied_texts(1)
    found = {r["id"]: (r["fingerprint"] % 2**64, r["component"]) for r in simhash_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[k][0] for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 2)
    assert [found[k][1] for k in range(len(texts))] == group


def test_codewords_meet_within_two_bits():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 2000)
    for flips in (0, 1, 2):
        other = words.copy()
        for k in range(len(words)):
            for bit in rng.choice(23, flips, replace=False):
                other[k] ^= 1 << int(bit)
        assert all({*a[a >= 0]} & {*b[b >= 0]} for a, b in zip(near_codewords(words), near_codewords(other)))


def test_large_and_small_groups_link_alike():
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    bits = np.unique([centre ^ np.uint64(sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 6)))) for _ in range(300)]).astype(np.uint64)
    ids = np.arange(len(bits))
    large = _link_groups(np.zeros(len(bits), np.int64), bits, ids)
    roots = dict(zip(large["a"].to_pylist(), large["b"].to_pylist()))
    group = list(range(len(bits)))
    for _ in range(12):
        group = [min(group[b] for b in ids if int(bits[a] ^ bits[b]).bit_count() <= 2) for a in ids]
    assert [roots.get(k, k) for k in ids] == group


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 50)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(50)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_windows(texts: list, size: int) -> list[tuple[str, int, int]]:
    seen, out = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            gone.update(range(k, k + size) if window in seen else ())
            seen.add(window)
        out.append((" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


def test_repeated_windows_equal_brute_force(spark):
    texts = copied_texts(2)
    left = remove_repeated_windows(documents(spark, texts), 20)
    assert [f.name for f in left.schema][:4] == ["doc_id", "text", "lang", "source"]
    found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in left.collect()}
    assert [found[k] for k in range(len(texts))] == plain_windows(texts, 20)


def test_many_parts_find_the_same_windows(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 400)
    monkeypatch.setattr(substrings, "FEW_PARTS", 3)
    texts = copied_texts(5)
    rows = documents(spark, [(100 * k, text) for k, text in enumerate(texts)])
    found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeated_windows(rows, 20).collect()}
    assert [found[100 * k] for k in range(len(texts))] == plain_windows(texts, 20)


def test_ids_with_a_common_step_spread_evenly(spark):
    job = substrings._Job(20, 50)
    ids = np.arange(-1000, 9000) * 100
    parts = job._by_id(ids)
    assert np.bincount(parts, minlength=50).max() < 2 * len(ids) / 50
    table = spark.createDataFrame([(int(k),) for k in ids[::99]], "id long")
    assert [r[0] for r in table.select(job.part_of("id")).collect()] == parts[::99].tolist()


def test_untouched_texts_keep_their_white_space(spark):
    texts = ["one  two\nthree", None, "a " * 30]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_windows(documents(spark, texts), 20, tidy=False).collect()}
    assert found == {0: texts[0], 1: None, 2: "a"}


def test_rows_without_an_id_come_after_all_others(spark):
    rng = random.Random(11)
    one, other = sentence(rng, 60), sentence(rng, 60)
    rows = documents(spark, [(None, one), (None, other), (None, other), (0, one), (None, "clean")]).repartition(3)
    found = sorted((r["doc_id"] is None, r["n_words"], r["n_removed"]) for r in remove_repeated_windows(rows).collect())
    assert found == [(False, 60, 0), (True, 1, 0), (True, 60, 0), (True, 60, 60), (True, 60, 60)]


def test_repeated_passages_are_found_and_nothing_else(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 200, 10**6) for _ in range(30)]
    shared = sentence(rng, 70, 10**6, "p")
    for k in (3, 11, 12):
        words = texts[k].split()
        texts[k] = " ".join([*words[:k], shared, *words[k:]])
    short = sentence(rng, 30, 10**6, "q")
    texts[20], texts[21] = texts[20] + " " + short, short + " " + texts[21]
    rows = repeated_passages(documents(spark, [*texts, None, "", "word"])).collect()
    assert {(r["id"], r["first_word"], r["n_words"]) for r in rows} == {(3, 3, 70), (11, 11, 70), (12, 12, 70)}
    assert all(r["other_id"] in (3, 11, 12) and r["other_id"] != r["id"] for r in rows)


def test_passages_are_found_whatever_copies_stand_between(spark):
    rng = random.Random(9)
    shared, other = sentence(rng, 90, 10**6, "p").split(), sentence(rng, 40, 10**6, "q").split()
    kept = [(0, 50), (0, 48), (0, 50), (0, 90), (35, 85), (0, 47), (10, 70)]
    texts = [" ".join([*sentence(rng, 30, 10**6).split(), *shared[a:b], *sentence(rng, 30, 10**6).split()]) for a, b in kept]
    # Two short repeats that overlap are no long one.
    texts += [" ".join(other), " ".join(other[:31]) + " " + sentence(rng, 30, 10**6), sentence(rng, 30, 10**6) + " " + " ".join(other[9:])]
    texts += copied_texts(10)
    places: dict[tuple, set] = {}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        for at in range(len(words) - 49):
            places.setdefault(tuple(words[at:at + 50]), set()).add((k, at))
    starts = {}
    for found in places.values():
        least = sorted(found)[:2]
        starts |= {place: least[place == least[0]][0] for place in found if len(least) > 1}
    expected = set()
    for k, at in sorted(starts):
        if (k, at - 1) not in starts:
            end = next(n for n in range(at, 10**6) if (k, n) not in starts)
            expected.add((k, at, end - at + 49, min(starts[k, n] for n in range(at, end))))
    assert {(0, 30, 50), (2, 30, 50)} <= {row[:3] for row in expected}
    assert {tuple(r) for r in repeated_passages(documents(spark, texts)).collect()} == expected


def test_order_minhash_follows_edits_and_order():
    rng = random.Random(6)
    text = sentence(rng, 400)
    own = order_minhash(text.encode())
    half = len(text) // 2
    edited = order_minhash((text[:half] + sentence(rng, 400)[:half]).encode())
    moved = order_minhash((text[half:] + text[:half]).encode())
    assert likeness(own, order_minhash(text.encode())) == 1
    assert likeness(own, order_minhash(sentence(rng, 400, prefix="other").encode())) < 0.2 < likeness(own, edited) < 0.7
    assert likeness(own, moved) < 0.95
    assert likeness(order_minhash(b""), order_minhash(b"")) == 1 and likeness(order_minhash(b""), own) == 0


def test_neighbours_by_id_are_compared_across_parts(spark):
    texts = copied_texts(7)
    rows = {r["id"]: r for r in compare_fingerprints(documents(spark, texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[k]["n_chars"] == len(text)
        assert rows[k]["edited_fingerprint"] == order_minhash(edited.encode()).astype(">u2").tobytes().hex()
        assert rows[k]["near_next"] == likeness(order_minhash(text.encode()), order_minhash(after.encode()))


def test_no_document_is_lost_among_very_large_ids(spark):
    ids = [2**62 + 1001 * k for k in range(60)] + [-2**62 - 7 * k for k in range(5)] + [2**63 - 1]
    rows = compare_fingerprints(documents(spark, [(i, f"text of {i}") for i in ids])).collect()
    assert sorted(r["id"] for r in rows) == sorted(ids)


def test_empty_tables_and_repeated_rows(spark):
    none = documents(spark, [])
    assert simhash_groups(none).count() == 0
    assert remove_repeated_windows(none).count() == 0
    assert repeated_passages(none).count() == 0
    assert compare_fingerprints(none).count() == 0
    text = sentence(random.Random(8), 60)
    twice = documents(spark, [(1, text), (1, text), (2, text), (None, text)])
    left = [(r["doc_id"] or 9, r["n_removed"]) for r in remove_repeated_windows(twice).collect()]
    assert sorted(left) == [(1, 0), (1, 0), (2, 60), (9, 60)]
    assert {r["component"] for r in simhash_groups(twice).collect()} == {1}
    assert compare_fingerprints(twice).count() == 3
    assert {r["id"] for r in repeated_passages(twice).collect()} == {1, 2}


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))) if words else frozenset()


def similar_groups(texts: list) -> list[int]:
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    near = [[b for b, y in enumerate(sets) if a == b or (x and y and 100 * len(x & y) >= 80 * len(x | y))] for a, x in enumerate(sets)]
    while (new := [min(group[b] for b in near[a]) for a in range(len(texts))]) != group:
        group = new
    return group


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(8)
    texts = copied_texts(8)
    for k in range(25):  # families around the limit of 0.8
        texts += [edited(rng, texts[k], rng.choice([0.01, 0.04, 0.055, 0.06, 0.1])) for _ in range(4)]
    texts += [t.upper() for t in texts[:5]]
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in similar_texts(documents(spark, texts)).collect()}
    group = similar_groups(texts)
    assert [found[k] for k in range(len(texts))] == [(len(shingle_set(t)), group[k]) for k, t in enumerate(texts)]


def test_similar_texts_in_crowded_nodes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(paths, "MOST_IN_NODE", 8)
    rng = random.Random(9)
    base = [sentence(rng, 150) for _ in range(2)]
    texts = [edited(rng, base[k % 2], rng.choice([0.02, 0.05, 0.08])) for k in range(160)]
    found = {r["id"]: r["component"] for r in similar_texts(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == similar_groups(texts)


def test_similar_texts_compares_partners_beyond_the_first(spark, monkeypatch):
    monkeypatch.setattr(paths, "PARTNERS", (1, 1, 1, 1))
    rng = random.Random(10)
    base = sentence(rng, 150)
    texts = [edited(rng, base, rng.choice([0.05, 0.06, 0.07])) for _ in range(120)]
    found = {r["id"]: r["component"] for r in similar_texts(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == similar_groups(texts)


def test_similar_texts_of_odd_tables(spark):
    rows = [(None, "one two three"), (4, "ONE two three"), (4, "one two three"), (3, None), (None, " "), (5, "one"), (6, "ONE")]
    found = sorted((r["id"] or 0, r["n_shingles"], r["component"] or 0) for r in similar_texts(documents(spark, rows)).collect())
    assert found == [(0, 0, 0), (0, 2, 4), (3, 0, 3), (4, 2, 4), (4, 2, 4), (5, 1, 5), (6, 1, 5)]
    assert similar_texts(documents(spark, [])).count() == 0


def test_similar_texts_asks_for_partners_three_times(spark, monkeypatch):
    written = []
    monkeypatch.setattr(paths, "stored", lambda df, name: written.append(name) or stored(df, name))
    rng = random.Random(14)
    base = sentence(rng, 60).split()
    texts = [" ".join(base[:k] + [f"own{k}"] + base[k + 1:]) for k in range(40)]
    assert {r["component"] for r in similar_texts(documents(spark, texts)).collect()} == {0}
    assert written.count("asking") == 3
