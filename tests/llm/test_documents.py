"""Language ID, sharding, mixing and near duplicates on odd rows, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skylag.llm import language_id, mixing, sharding, simhash

LANGUAGES = {
    "en": "the of and that with from this have which their would there about",
    "de": "der die und nicht mit auch eine werden sich wurde über zwischen",
    "fr": "les des une dans pour avec sont cette était plus être leur où",
}


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(5)
    rows = []
    for i in range(900):
        lang = draw.choice(list(LANGUAGES))
        rows.append((i, " ".join(draw.choices(LANGUAGES[lang].split(), k=25)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.filter("doc_id % 5 <> 0"), "doc_id", "text", "lang")
    found = language_id.classify(table.filter("doc_id % 5 = 0"), "text", model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_languages_of_odd_rows(odd_table, no_documents, odd_documents):
    model = language_id.train(odd_table, "doc_id", "text", "lang")
    clashing = odd_table.withColumn("score", F.lit("old")).withColumn("row", F.lit(1))
    found = language_id.classify(clashing, "text", model).collect()
    assert len(found) == len(odd_documents)
    for row in found:
        lettered = bool(re.search(r"[^\W\d_]", row["text"] or ""))
        assert (row["lang_pred"] == "und") == (not lettered)
        assert lettered or row["score"] == 0
    assert language_id.train(no_documents, "doc_id", "text", "lang") is None
    assert language_id.classify(no_documents, "text", None).count() == 0


@pytest.mark.parametrize("landmarks", [4800, 230])
def test_every_language_is_learned(spark, monkeypatch, landmarks):
    monkeypatch.setattr(language_id, "MAX_LANDMARKS", landmarks)
    # Made-up languages, each with a word of its own.
    word = lambda i: "".join(chr(0x4E00 + 97 * i + j) for j in range(6))
    rows = [(3 * i + n, f"{word(i)} {word(i)[n:]}", f"l{i:03}") for i in range(230) for n in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = language_id.train(table, "doc_id", "text", "lang")
    assert model.languages == sorted({lang for *_, lang in rows})
    assert len(model.landmarks) == min(landmarks, len(rows))
    found = language_id.classify(table, "text", model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(rows)



def test_shards_are_gapless_and_a_new_one_only_takes(spark, odd_table):
    tree = sharding.even_tree(16)
    many = spark.range(20_000).select(F.when(F.col("id") % 5000 > 0, F.col("id")).alias("doc_id")).unionByName(odd_table.select("doc_id"))
    grown = sharding.assign_shards(many, "doc_id", sharding.with_new_region(tree, 16), "grown")
    rows = sharding.place_in_shards(grown, "doc_id", tree).collect()
    slots, by_id = defaultdict(list), defaultdict(set)
    for row in rows:
        assert row["grown"] in (row["shard"], 16)
        slots[row["shard"]].append(row["slot"])
        by_id[row["doc_id"]].add(row["shard"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_id.values())
    assert max(map(len, slots.values())) < 1.25 * len(rows) / 16


def test_a_heavier_rack_moves_rows_only_towards_it(spark):
    tree = {"a": {"a1": {0: 1.0, 1: 1.0}}, "b": {"b1": {2: 1.0, 3: 1.0}, "b2": {4: 1.0}}}
    heavier = {**tree, "b": {"b1": {2: 1.0, 3: 1.0}, "b2": {4: 2.0}}}
    ids = spark.range(5000)
    rows = sharding.assign_shards(sharding.assign_shards(ids, "id", tree), "id", heavier, "later").collect()
    moved = {(r["shard"], r["later"]) for r in rows if r["shard"] != r["later"]}
    # The heavier region draws from the other one; inside it, only the heavier rack gains.
    assert moved == {(old, new) for old in (0, 1) for new in (2, 3, 4)} | {(2, 4), (3, 4)}


def plain_fingerprint(text: str | None, length: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))]
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes_of(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest reachable id for each id, by comparing all pairs."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[a] > least[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    least[a], changed = least[b], True
    return least


def test_near_duplicates_of_odd_rows(odd_table, odd_documents, no_documents):
    rows = simhash.near_duplicate_classes(odd_table, 4, 4).collect()
    expected = Counter((d[0], plain_fingerprint(d[1], 4)) for d in odd_documents)
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in rows) == expected
    prints = {r["fingerprint"]: r["fingerprint"] % 2**64 for r in rows}
    classes = classes_of(prints, 4)
    assert all(r["class"] == classes[r["fingerprint"]] for r in rows)
    for name in set(classes.values()):
        ids = {r["doc_id"] for r in rows if r["class"] == name and r["doc_id"] is not None}
        assert {r["component_id"] for r in rows if r["class"] == name} == {min(ids, default=None)}
    assert simhash.near_duplicate_classes(no_documents, 4, 4).count() == 0


@pytest.mark.parametrize("tile", [8, 1024])
def test_links_join_exactly_what_is_close(spark, monkeypatch, tile):
    """Chains and dense groups of fingerprints; small tiles deal a key out to several groups."""
    monkeypatch.setattr(simhash, "_TILE", tile)
    draw = random.Random(tile)
    values = {0, 1, 2**64 - 1}
    for centre in [draw.getrandbits(64) for _ in range(12)]:
        for _ in range(25):
            values.add(centre)
            for _ in range(draw.randint(1, 5)):
                centre ^= 1 << draw.randrange(64)
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints.values()], "fingerprint long")
    number = {p: i for i, p in prints.items()}
    links = [{end: number[link[end] % 2**64] for end in ("a", "b")} for link in simhash.similar_links(table, 4).collect()]
    least = {i: i for i in prints}
    for _ in prints:
        for link in links:
            low = min(least[link["a"]], least[link["b"]])
            least[link["a"]] = least[link["b"]] = low
    assert least == classes_of(prints, 4)
    assert all((prints[link["a"]] != prints[link["b"]]) for link in links)


def plain_targets(sizes: dict) -> dict:
    """Targets by sharing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weights[s] for s in names if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else rest * weights[s] / total for s in names}
        above = {s for s in names if s not in capped and targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        capped |= above


def test_sources_meet_their_targets(spark, odd_table, no_documents, odd_documents):
    draw = random.Random(3)
    rows = [(i, draw.choices(["a", "b", "c", "é", None], [60, 25, 10, 1, 4])[0], draw.randint(0, 400), "x") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    found = mixing.plan_copies(table, "doc_id", "source", "size").collect()
    assert len(found) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for row in found:
        assert 0 <= row["copies"] <= 3
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["copies"] * row["size"]
        targets[row["source"]] = row["target"]
    for source, target in plain_targets(sizes).items():
        assert math.isclose(targets[source], target, rel_tol=1e-9)
        assert abs(taken[source] - target) <= max(400, 0.01 * target)
    again = mixing.plan_copies(table.repartition(3), "doc_id", "source", "size").collect()
    assert {r["doc_id"]: r["copies"] for r in again} == {r["doc_id"]: r["copies"] for r in found}
    mixed = mixing.mix_sources(odd_table, "doc_id", "source", "text")
    assert mixed.columns == odd_table.columns
    assert {tuple(r) for r in mixed.collect()} <= set(odd_documents)
    assert mixing.mix_sources(no_documents, "doc_id", "source", "text").count() == 0


def test_racks_may_share_names_and_weight_zero_drains(spark):
    tree = {"north": {"a": {0: 1.0, 1: 0.0}, "b": {2: 1.0}}, "south": {"a": {3: 2.0}, "c": {4: 0.0}}}
    found = sharding.assign_shards(spark.range(4000), "id", tree).groupBy("shard").count().collect()
    counts = {r["shard"]: r["count"] for r in found}
    assert set(counts) == {0, 2, 3}
    assert 800 < counts[0] < 1200 and 800 < counts[2] < 1200 and 1800 < counts[3] < 2200
    with pytest.raises(ValueError, match="no shard"):
        sharding.assign_shards(spark.range(1), "id", {"north": {"a": {0: 0.0}}})
