"""Corpus operators against plain brute-force versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from flightops.llm import mixing, near_duplicates, shards, suffixes
from flightops.llm.chats import render_chats
from flightops.llm.fingerprints import fingerprint, likeness
from flightops.llm.neighbours import nearest_neighbours
from flightops.llm.packing import ByteTokenizer, pack_documents
from flightops.llm.passages import without_repeats
from flightops.llm.token_counts import with_token_counts
from flightops.llm.toxicity import fit_toxicity, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fit_labelled(table, *sample):
    """Fit on a table of ``text`` and ``toxic``."""
    rows = table.withColumn("doc_id", F.row_number().over(Window.orderBy("text", "toxic"))).persist()
    return fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), *sample)


def invented_texts() -> list[tuple[int, str | None, str | None]]:
    """Random words; some texts are copies, share a passage, or are null, empty, blank, tiny or long."""
    rng = random.Random(5)
    names = ["ka", "lo", "mire", "Tun", "ö", "vas", "pel.", "dor", "sil", "nex"]
    word = lambda: "".join(rng.choice(names) for _ in range(rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(45)
    rows = [text(rng.randint(1, 120)) for _ in range(60)]
    rows += [f"{text(9)}\n{shared}\t{text(8)}" for _ in range(12)] + [rows[3], rows[3], rows[7] + " end", text(3000)]
    rows += [None, "", " \n ", "one", "a b", "x" * 400]
    return [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(rows)]


@pytest.fixture(scope="module", params=[2 << 20, 4000])
def docs(spark, request):
    shards.SHARD_BYTES, before = request.param, shards.SHARD_BYTES
    yield spark.createDataFrame(invented_texts(), "doc_id long, text string, source string")
    shards.SHARD_BYTES = before


def test_repeated_passages(docs):
    words = {i: WORD.findall(t or "") for i, t, _ in invented_texts()}
    seen = Counter(tuple(w[p:p + 35]) for w in words.values() for p in range(len(w) - 34))
    for row in without_repeats(docs).collect():
        own = words[row.row.doc_id]
        gone = {q for p in range(len(own) - 34) if seen[tuple(own[p:p + 35])] > 1 for q in range(p, p + 35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept == " ".join(w for q, w in enumerate(own) if q not in gone)


def test_strings_of_earlier_documents(docs):
    first: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t, _ in invented_texts()}
    for i, text in texts.items():
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    for row in suffixes.without_earlier_strings(docs).collect():
        text = texts[row.doc_id]
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < row.doc_id for q in range(p, p + 50)}
        assert (row.n_bytes, row.n_removed) == (len(text), len(gone))
        assert row.n_spans == sum(q - 1 not in gone for q in gone)
        assert row.kept == bytes(b for q, b in enumerate(text) if q not in gone)


@pytest.mark.parametrize("ngram,similarity,block", [(3, 90, 512), (1, 60, 3)])
def test_near_duplicate_groups(docs, monkeypatch, ngram, similarity, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    sets, group = {}, {}
    for i, text, _ in invented_texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[p:p + ngram]) for p in range(len(w) - ngram + 1)} or {tuple(w)} - {()}
        group[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, ngram, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_a_common_passage_alone_makes_no_candidates(spark):
    # Texts made up for the test: unrelated ones that hold the same passage, and one copy with a changed word.
    chance = np.random.default_rng(5)
    texts = [chance.integers(0, 10**9, 400).astype(str).tolist() for _ in range(40)]
    texts = [" ".join(own + ["passage", *map(str, range(50))]) for own in texts]
    texts.append(texts[7].replace("passage", "changed"))
    hashes, offsets = near_duplicates.ngram_sets(pa.table({"text": texts}), 5)
    keys, rows, kinds, spare = near_duplicates.keys_by_kind(hashes, offsets, 80)
    sets = [(i, [keys[(rows == i) & (kinds == kind)].view(np.int64).tolist() for kind in range(3)], spare[:, i].tolist())
            for i in range(len(texts))]
    found = near_duplicates.telling_keys(spark.createDataFrame(sets, "node long, keys array<array<long>>, spare array<long>"))
    together = {tuple(sorted(r.nodes)) for r in found.groupBy("key").agg(F.collect_set("node").alias("nodes")).collect()}
    assert {nodes for nodes in together if len(nodes) > 1} == {(7, 40)}


def test_ngrams_are_kept_for_neighbours_only(spark):
    # Texts made up for the test: unrelated ones, a near copy of one, and an id that comes with two texts.
    chance = np.random.default_rng(6)
    texts = [" ".join(chance.integers(0, 10**9, 60).astype(str)) for _ in range(9)]
    rows = [*enumerate(texts), (20, texts[4] + " more"), (20, texts[4] + " more"), (4, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hashes, offsets = near_duplicates.ngram_sets(pa.table({"text": [t for _, t in rows]}), 5)
    hashed = near_duplicates.set_hashes(hashes, offsets)
    sets = [(i, int(b - a), int(h)) for (i, _), a, b, h in zip(rows[:10], offsets, offsets[1:], hashed)]
    near = spark.createDataFrame([(4, 4), (20, 4)], "node long, component long")
    found = near_duplicates.members(docs, spark.createDataFrame(sets, "node long, n_shingles long, set_hash long"), near, 5).collect()
    assert sorted((r.node, bytes(r.shingles)) for r in found) == [
        (i, hashes[offsets[at]:offsets[at + 1]].tobytes()) for i, at in ((4, 4), (20, 9))]


@pytest.mark.parametrize("similarity,common,apart", [(80, 4, (1, 0)), (80, 16, (2, 2)), (90, 9, (1, 0)), (90, 18, (1, 1))])
def test_similar_sets_share_a_key(similarity, common, apart):
    count, own = 100_000, common + apart[0]
    members = np.random.default_rng(1).integers(0, 2**64, (count, own + apart[1]), np.uint64)
    keys = []
    for each in (members[:, :own], np.delete(members, np.s_[common:own], 1)):
        found, rows = near_duplicates.fragment_keys(np.sort(each, 1).ravel(), np.arange(count + 1) * each.shape[1], similarity)
        keys.append(set(zip(rows.tolist(), found.tolist())))
    assert len({row for row, _ in keys[0] & keys[1]}) == count


def test_packing_takes_a_long_run_of_spaces():
    tokenizer = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = tokenizer.ids("a  b.")[-2:]
    ids = tokenizer.ids("a" + " " * 1_200_000 + "b.")
    assert ids[-2:] == end and tokenizer.encoding.decode(ids) == "a" + " " * 1_200_000 + "b."


def test_tokens_and_packing_follow_the_tokenizer(docs):
    from tokenizers import Tokenizer
    counting, packing = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    texts = {i: t or "" for i, t, _ in invented_texts()}
    plain = Tokenizer.from_file(counting)
    for row in with_token_counts(docs, counting).collect():
        assert row.n_tokens == len(plain.encode(texts[row.doc_id], add_special_tokens=False).ids)
    pieces, sequences, plain = defaultdict(list), defaultdict(list), Tokenizer.from_file(packing)
    for row in pack_documents(docs, packing).collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {i: [x for _, ids in sorted(own) for x in ids] for i, own in pieces.items()} == {
        i: plain.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert ends[-1] <= 1024 and [offset for offset, _ in sorted(own)] == [0, *ends[:-1]]


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs, [3, 1, 2], 1.5).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, *_ in invented_texts()]
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.02 * own[0].target + 5
        assert all(0 <= r.copies <= 2 for r in own)


def test_mixed_corpus_keeps_documents_without_id(spark):
    # Every second document has no id; of those, some are equal.
    rows = [(None if i % 2 else i, "ab"[i % 4 > 1], f"w{i % 60} " * (i % 60 % 7 + 1)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert {r.text for r in mixed if r.doc_id is None} <= {text for i, _, text in rows if i is None}
    for row in mixing.mix_sources(docs, [3, 1, 2], 1.5).select("source", "target").distinct().collect():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == row.source) - row.target) <= 0.02 * row.target + 5


def test_rates_meet_two_constraints_at_once(spark):
    groups = spark.createDataFrame([("x", "p", 100), ("x", "q", 50), ("y", "p", 80), ("y", "q", 120)], "a string, b string, size long")
    targets = {"a": spark.createDataFrame([("x", 120.0), ("y", 150.0)], "a string, target double"),
               "b": spark.createDataFrame([("p", 170.0), ("q", 100.0)], "b string, target double")}
    rows = mixing.balanced_rates(groups, targets).collect()
    assert sum(r["size"] * r.rate for r in rows if r.a == "x") == pytest.approx(120, rel=1e-3)
    assert sum(r["size"] * r.rate for r in rows if r.b == "q") == pytest.approx(100, rel=1e-3)


def test_fingerprints_follow_content(docs):
    near = docs.select("doc_id", fingerprint("text").alias("own"), fingerprint(F.concat("text", F.lit(" and more"))).alias("longer"))
    rows = {r.doc_id: r for r in near.withColumn("near", likeness("own", "longer")).collect()}
    assert rows[3].own == rows[72].own != rows[4].own
    assert rows[75].near > 0.9


def test_only_whole_conversations_are_rendered(spark):
    # Invented chat turns: conversation 1 is a snapshot of 2, and 3 repeats 2.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|im_end|>"), (2, 1, "assistant", "hello <|im_end|>"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello <|im_end|>"), (4, None, None, None), (None, 0, "user", "lost")]
    rows = render_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    assert [tuple(r) for r in rows] == [
        (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"), (4, 1, "<|im_start|>user\n<|im_end|>\n")]


def test_neighbours_match_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).astype(np.float32)
    vectors[100:140] = vectors[100]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8), (904, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    wide = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    right = [len({i for i in np.lexsort((np.arange(700), -np.round(wide @ wide[q], 12))) if i != q} and set(
        [int(i) for i in np.lexsort((np.arange(700), -np.round(wide @ wide[q], 12))) if i != q][:5]) & set(found[q])) for q in range(0, 700, 50)]
    assert set(found) == set(range(0, 700, 50)) and sum(right) >= 0.9 * 5 * len(right)
    assert found[100] == [101, 102, 103, 104, 105]


def test_queries_are_not_broadcast_to_the_shards(spark):
    rng = np.random.default_rng(2)
    vectors = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(60)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 5)
    assert len(found.collect()) == 15
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_texts_are_scored_in_portions(spark):
    class Counting:
        """Scores each text by how many came with it."""

        def score(self, texts):
            return np.full(len(texts), float(len(texts)))

    together = spark.range(1000, numPartitions=1).select(toxicity(F.col("id").cast("string"), Counting()).alias("n")).collect()
    assert len(together) == 1000 and max(row.n for row in together) <= 256


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(400)]

    def text(toxic: bool) -> str:
        # "grumblefrotz" and "snarkwaddle" are made up and stand for abuse.
        words = rng.choices(names, k=60) + ["grumblefrotz", "snarkwaddle"] * (2 * toxic)
        return " ".join(rng.sample(words, len(words)))

    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "text string, toxic int")
    model = fit_labelled(table.limit(600))
    unseen = spark.createDataFrame(rows[600:] + [(None, 0), ("", 0)], "text string, toxic int").select("toxic", toxicity("text", model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.toxic for r in unseen]) > 0.9 and all(0 <= r.s <= 1 for r in unseen)


def test_copies_do_not_crowd_the_toxicity_sample(spark):
    # "grumblefrotz" is made up and stands for abuse.
    table = spark.createDataFrame([("grumblefrotz " * (i % 3 == 0) + f"and other plain words with number {i}", int(i % 3 == 0))
                                   for i in range(300)], "text string, toxic int")
    first = table.orderBy(F.xxhash64("text")).limit(1)
    copies = first.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("copy")
    toxic, plain = fit_labelled(table.unionByName(copies), 300).score(
        ["grumblefrotz and other plain words with number 1000", "and other plain words with number 1000"])
    assert toxic > 0.5 > plain


def test_pipeline_drops_all_that_is_flagged(spark, tmp_path, monkeypatch):
    # The texts are made up: each stands for its own score.
    docs = spark.createDataFrame([(1, "0.1"), (2, "0.29"), (3, "0.3"), (4, "0.45"), (5, "0.9")], "doc_id long, text string")
    docs.selectExpr("doc_id", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(corpus_pipeline, "toxicity", lambda text, model: F.col(text).cast("double"))
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (without_repeats(docs), suffixes.without_earlier_strings(docs), near_duplicates.near_duplicate_groups(docs),
                   mixing.mix_sources(docs, [3, 1, 2], 1.5), pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))):
        assert result.count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(none, none, 5).count() == 0
    assert fit_labelled(spark.createDataFrame([], "text string, toxic int")).score(["a"]) == [0.0]
