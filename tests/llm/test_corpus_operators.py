"""Operators over a whole corpus, against plain versions; all texts are made up for these tests."""

import collections
import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from pyspark.sql import functions as F

from listpanel.llm import line_dedup, packing, sharding, similarity, tokens, words
from listpanel.llm.components import components

SCHEMA = "doc_id long, text string, row string"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    words = ["the", "Straße", "don't", "12", "a\xa0b", "中文", "–", "<|endoftext|>", "x1", "quiet", "river", "über"]
    made = ["".join(rnd.choice([*words, " ", " ", "  ", "\n"]) for _ in range(rnd.randint(0, 400))) for _ in range(80)]
    return [None, "", " ", "long " * 9000, "y" * 50_000, *made, made[3]]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def ids_of(texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return [np.array([*e.ids, end], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_hold_every_id_in_order(spark, texts, tmp_path):
    out = str(tmp_path / "tokens")
    tokens.write_token_files(table(spark, texts), out, tokens.tokenizer_path())
    want, at = [], 0
    for i, ids in enumerate(ids_of(texts, 2)):
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    stored = tokens.read_token_files(spark, out)
    assert sorted(map(tuple, tokens.token_index(stored).collect())) == want
    assert stored.where("doc_id = 3").count() == 1
    plan = stored.where("doc_id = 3")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,3)" in plan
    stripes = [pyarrow.orc.ORCFile(f) for f in glob.glob(os.path.join(out, "*.orc"))]
    assert sum(f.nrows for f in stripes) == len(texts)


def test_token_files_of_no_documents(spark, tmp_path):
    out = str(tmp_path / "none")
    tokens.write_token_files(table(spark, ["x"]).limit(0), out, tokens.tokenizer_path())
    assert tokens.token_index(tokens.read_token_files(spark, out)).count() == 0


def test_packing_keeps_every_id_once(spark, texts):
    packed = packing.pack_documents(table(spark, texts), tokens.tokenizer_path(), capacity=256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in packed:
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, ids in enumerate(ids_of(texts, 1)):
        found = sorted(pieces[i], key=lambda p: p.start)
        assert [t for p in found for t in p.tokens] == ids.tolist()
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in found)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert sum(p.length for p in parts) <= 256


def test_packing_balances_cost_and_wastes_less_than_a_sequence():
    lengths = np.random.default_rng(1).integers(1, 900, 400)
    parts = packing.balance(lengths, 2048)
    room, cost = collections.Counter(), collections.Counter()
    for _, _, n, sequence in parts:
        room[sequence] += n
        cost[sequence] += n + n * n / 2048
    assert max(room.values()) <= 2048 and len(room) * 2048 - lengths.sum() < 2048
    assert max(cost.values()) < 1.5 * np.mean(list(cost.values()))


def plain_shards(rows, limit, prefix=""):
    """Split (hash bits, bytes) on one more bit until each part fits."""
    mine = [r for r in rows if r[0].startswith(prefix)]
    if sum(n for _, n in mine) <= limit or not mine:
        return {prefix: len(mine)} if mine else {}
    return plain_shards(mine, limit, prefix + "0") | plain_shards(mine, limit, prefix + "1")


@pytest.mark.parametrize("most", [200_000, 3])
def test_shards_equal_plain_splitting(spark, monkeypatch, most):
    monkeypatch.setattr(sharding, "MOST_BROADCAST", most)
    docs = table(spark, [f"{i} " * (i % 40) for i in range(400)]).withColumn("a.b", F.lit(1))
    bits = docs.select(sharding._hash_bits("doc_id", "text"), F.octet_length("text") + sharding.ROW_BYTES).collect()
    placed = sharding.assign_shards(docs, 3000)
    assert placed.columns == [*docs.columns, "shard", "depth", "n_bytes"]
    assert dict(collections.Counter(r.shard for r in placed.collect())) == plain_shards([tuple(r) for r in bits], 3000)


def test_shards_keep_their_limit(spark, texts):
    docs = table(spark, [*(f"{i} " * 20 for i in range(500)), *texts]).withColumn("shard", F.lit("own"))
    copies = docs.unionByName(docs.where("doc_id = 1").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(400)))).drop("n"))
    placed = sharding.assign_shards(copies, 20_000)
    assert placed.count() == copies.count()
    sizes = placed.groupBy("shard").agg(F.sum("n_bytes").alias("total"), F.count("*").alias("rows")).collect()
    assert all(s.total <= 20_000 or s.rows == 1 for s in sizes)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_shards_are_written_in_a_file_each(spark, tmp_path):
    out = str(tmp_path / "shards")
    sharding.write_shards(table(spark, [f"{i} " * 50 for i in range(200)]), out, 5000)
    folders = glob.glob(os.path.join(out, "shard=*"))
    assert len(folders) > 5 and all(len(glob.glob(os.path.join(f, "*.parquet"))) == 1 for f in folders)
    assert spark.read.parquet(out).count() == 200


def prose(rnd, n):
    return [f"{rnd.choice('abcdefgh')}{rnd.randint(0, 3000)}" for _ in range(n)]


def test_repeated_passages_stay_in_the_first_document_only(spark):
    rnd = random.Random(8)
    passage = prose(rnd, 60)
    own = [prose(rnd, 80) for _ in range(12)]
    made = [" ".join([*o[:40], *passage, *o[40:]]) for o in own[:6]] + [" ".join(o) for o in own[6:]]
    docs = table(spark, [*made, None, "", made[0], "short line\nshort line"])
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    whole = " ".join(passage)
    assert [whole in got[i].text for i in range(6)] == [True] + [False] * 5
    assert all(" ".join(own[i][:40])[:-20] in got[i].text and " ".join(own[i][40:])[20:] in got[i].text for i in range(6))
    assert [got[i].text for i in range(6, 12)] == made[6:]
    assert (got[12].text, got[13].text, got[14].text, got[15].text) == (None, "", "", "short line\nshort line")
    assert all(r.row == "own" for r in got.values())


def test_passages_of_51_words_are_cut_wherever_they_stand(spark):
    rnd = random.Random(10)
    texts = []
    for _ in range(300):
        passage = prose(rnd, 51)
        for _ in range(2):
            own = prose(rnd, 90)
            at = rnd.randint(0, 90)
            texts.append(" ".join([*own[:at], *passage, *own[at:]]))
    got = {r.doc_id: r.removed_bytes for r in line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert not any(got[i] for i in range(0, 600, 2))
    assert sum(got[i] > 0 for i in range(1, 600, 2)) >= 297


def test_short_words_do_not_save_a_passage_of_51(spark):
    rnd = random.Random(13)
    texts = []
    for _ in range(300):
        passage = [rnd.choice("abcdefghijklmnopqrstuvwxyz") + rnd.choice(["", *"aeiou"]) for _ in range(51)]
        for _ in range(2):
            own = prose(rnd, 90)
            at = rnd.randint(0, 90)
            texts.append(" ".join([*own[:at], *passage, *own[at:]]))
    got = {r.doc_id: r.removed_bytes for r in line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert not any(got[i] for i in range(0, 600, 2))
    assert all(got[i] > 0 for i in range(1, 600, 2))


def test_three_short_lines_are_cut(spark):
    menu = "Home\nNews\n\nContact\n"
    docs = table(spark, [f"{menu}first", f"second\n{menu}end", f"third\n{menu}", "Home\nNews\nfourth"])
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == {0: f"{menu}first", 1: "second\nend", 2: "third\n", 3: "Home\nNews\nfourth"}


def without_repeated_lines(texts):
    """Cut later occurrences of three lines, or of a whole shorter text, one text after the other."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        lines = text.splitlines(keepends=True)
        covered, n = set(), min(3, len(lines))
        for k in range(len(lines) - n + 1 if n else 0):
            window = tuple(line.lower().split() and tuple(line.lower().split()) for line in lines[k : k + n])
            if window in seen:
                covered |= set(range(k, k + n))
            seen.add(window)
        out.append("".join(line for k, line in enumerate(lines) if k not in covered))
    return out


@pytest.mark.parametrize("remembered", [200_000, 3])
def test_repeated_lines_equal_a_plain_pass(spark, monkeypatch, remembered):
    """Few different lines, so that repetitions overlap each other and their first occurrence."""
    monkeypatch.setattr(line_dedup, "REMEMBERED", remembered)
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 200)
    rnd = random.Random(14)
    made = ["".join(rnd.choice(["a b\n", "A b\n", "c\n", "d\n", "e f\n", "g\n", "h\n"]) for _ in range(rnd.randint(0, 8))) for _ in range(300)]
    made[0] = "x\nx\nx\nx\n"
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(table(spark, made)).collect()}
    want = without_repeated_lines(made)
    assert got[0] == "x\n"
    assert [got[i] for i in range(300)] == want


def test_patterned_texts_have_their_own_hash_and_ids(spark):
    """Sums of powers collide on such texts of any base, as each letter's places cancel out."""
    signs = "a"
    while len(signs) < 2048:
        signs += signs.translate(str.maketrans("ab", "ba"))
    pair = [signs, signs.translate(str.maketrans("ab", "ba"))]
    hashes = words.words_of(pa.array(pair + [t[:200] for t in pair]), words.NOT_SPACE).hash
    assert len(set(hashes.tolist())) == 4
    ids, offsets = tokens.Encoder(tokens.tokenizer_path(), 2).encode(pa.array(pair))
    for k, want in enumerate(ids_of(pair, 2)):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == want.tolist()


def test_equal_rows_lose_nothing_to_each_other(spark):
    text = " ".join(prose(random.Random(9), 100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x")], "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.remove_repeated_passages(docs).collect()) == sorted([text, text, "x"])
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def groups(ids, sets, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(i)] = find(j)
    low = {}
    for i, name in enumerate(ids):
        low[find(i)] = min(low.get(find(i), name), name)
    return [low[find(i)] for i in range(len(ids))]


@pytest.mark.parametrize("max_shingles", [None, 3000])
def test_similar_groups_match_all_pairs(spark, monkeypatch, max_shingles):
    """A family of copies at all distances round the threshold; the small limit cuts its blocks into parts."""
    if max_shingles:
        monkeypatch.setattr(similarity, "MAX_SHINGLES", max_shingles)
    rnd = random.Random(10)
    base = prose(rnd, 120)
    made = []
    for _ in range(150):
        words = list(base)
        for k in rnd.sample(range(120), rnd.randint(0, 9)):
            words[k] = "changed" + str(rnd.randint(0, 999))
        made.append(" ".join(words))
    made += [" ".join(prose(rnd, 60)) for _ in range(20)] + ["one two", "One  TWO", "one", "", " ", None, None, made[0].upper()]
    sets = []
    for text in made:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    got = {r.doc_id: r for r in similarity.similar_groups(table(spark, made), shingle=4, percent=85).collect()}
    assert [got[i].n_shingles for i in range(len(made))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(made))] == groups(range(len(made)), sets, 85)


def test_one_of_each_group_stays(spark):
    rnd = random.Random(11)
    a, b = " ".join(prose(rnd, 100)), " ".join(prose(rnd, 100))
    docs = spark.createDataFrame([(5, a, "x"), (2, a + " end", "y"), (2, a + " end", "y"), (7, b, "z"), (8, None, "n"), (9, "", "e")], SCHEMA)
    kept = similarity.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    assert similarity.keep_one_of_each(docs.limit(0)).count() == 0


def test_tree_finds_every_point_within_reach():
    rnd = np.random.default_rng(12)
    points = rnd.poisson(1.2, (300, similarity.GROUPS)).astype(np.uint8)
    points[150:] = points[:150] + (rnd.random((150, similarity.GROUPS)) < 0.1)
    sizes = points.sum(1, dtype=np.int64)
    tree = similarity.CountTree(points, sizes)
    for i in range(0, 300, 7):
        common = np.minimum(points, points[i]).sum(1, dtype=np.int64)
        near = np.flatnonzero(100 * common >= 85 * (sizes + sizes[i] - common))
        assert set(near) <= set(tree.search(points[i], sizes[i], 85).tolist())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 200), (300, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 40)} | {201: 200}
