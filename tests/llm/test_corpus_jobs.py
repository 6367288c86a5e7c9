"""The corpus jobs against brute force, round trips and held-out accuracy.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradewise.llm import (embedding_dedup, exact_dedup, language_id, quality_labels, repeated_passages,
                           sequence_packing, shingle_join, source_mixing, token_counts, training_order)
from gradewise.llm.shingles import shingle_set
from gradewise.llm.tables import driver_table, read_table, work_path
from gradewise.llm.tokens import WordTokenizer, read_vocabulary, word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, key string, rep string"


def prose(seed: int, words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    long_text = prose(1, 30_000)
    base = prose(2, 300)
    near = base.split()
    near[150] = "changed"
    texts = [None, "", " \t\n", "one", "one", base, base, " ".join(near), base.upper(), long_text, long_text + " end",
             "x" * 5000, "ab" * 3000, "Été çà. Über, naïve? é 'S don't <|endoftext|> !!?", prose(3, 4), prose(4, 90)]
    rows = [(i, t, None if i % 5 == 0 else "aa", None if i % 7 == 0 else f"s{i % 3}", None, i, "k", None)
            for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(odd):
    got = exact_dedup.find_duplicates(odd, hash_unique=True).collect()
    texts = {r[0]: r[1] or "" for r in odd_rows()}
    rows = Counter(r[1] or "" for r in odd_rows())
    assert len(got) == len(odd_rows())
    for r in got:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), rows[texts[r.doc_id]], r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted(rows)


def test_one_of_rows_that_repeat_id_and_text_stays(spark):
    rows = spark.createDataFrame([(1, "same")] * 5 + [(2, "other")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_duplicates(rows).collect())) == [(1, "same"), (2, "other")]


def brute_shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_sets_have_the_right_size():
    for row in odd_rows():
        assert len(shingle_set(row[1])) == len(brute_shingles(row[1]))


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for group in range(6):
        base = prose(group, rng.choice([6, 12, 40, 200])).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = prose(rng.random(), 1)
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "one two"]
    sets = [brute_shingles(t) for t in texts]
    parent = list(range(len(texts)))
    links = [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(i, len(sets[i]), parent[i], links[i]) for i in range(len(texts))]


def test_large_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 4)
    base = prose(1, 100).split()
    texts = [" ".join([*base[:i * 3], "new", *base[i * 3 + 1:]]) for i in range(20)]
    got = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.component_id, r.n_links) for r in got.collect()} == {(0, 19)}


def test_highest_quotients_by_hand():
    # Quotients of 53, 24, 23: 53, 24, 23, 17.7, 10.6, 8, 7.7
    assert source_mixing.highest_quotients(np.array([53, 24, 23]), 7, np.array([99] * 3)).tolist() == [3, 2, 2]
    assert source_mixing.highest_quotients(np.array([53, 24, 23]), 7, np.array([1, 99, 99])).tolist() == [1, 3, 3]


def test_mix_meets_targets(odd):
    rows = source_mixing.mix_sources(odd).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken: Counter = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 32 for (_, target), n in taken.items())
    assert abs(sum(taken.values()) - sum(r["size"] for r in rows)) <= 32
    assert source_mixing.apply_mix(odd).columns == odd.columns


def test_long_documents_survive_at_the_rate_of_their_source(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "MIN_SHARD_WORDS", 100)  # so a document fills most of its shard
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('word ', 1000) as text", "if(id < 300, 'a', 'b') as source")
    got = {r.source: r["count"] for r in source_mixing.apply_mix(docs, weights=(1, 5)).groupBy("source").count().collect()}
    assert got["a"] == pytest.approx(100, abs=25) and got["b"] == pytest.approx(500, abs=25)


def test_word_tokenizer_equals_the_library():
    tokenizer = word_tokenizer(read_vocabulary())
    texts = [r[1] for r in odd_rows()] + ["o'reilly's (a),b...  x y ,́z", "A'LL 12,5 İx", "l’été,"]
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_tokenizer_on_random_strings():
    tokenizer = word_tokenizer(read_vocabulary())
    rng = random.Random(8)
    parts = ["İ", "i", "TARİH", "ß", "é", "é", "ñ", "中", "Σ", "1", "23", "ab", "'", ",", ".", "-", "(", "’", " ", " ", "\n", "́"]
    texts = ["TARİHİ, 1923", "BELEDİYESİ'NİN", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000))]
    for text, ids in zip(texts, tokenizer.encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_need_no_normaliser():
    tokenizer = WordTokenizer(read_vocabulary())
    texts = [prose(11, 500), "Plain WORDS o'clock"]
    expected = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    whole = tokenizer.tokenizer
    seen: list[str] = []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            seen.extend(words)
            return whole.encode_batch_fast(words, **options)

    tokenizer.tokenizer = Recorder()
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == expected
    assert seen and not any(w.isalpha() for w in seen)


def test_tables_of_the_driver_take_no_python_workers(spark, odd):
    rows = [(None, 1), ("x", 2)]
    fields = {"name": pa.string(), "n": pa.int64()}
    made = driver_table(spark, rows, fields)
    assert list(map(tuple, made.collect())) == rows and driver_table(spark, [], fields).count() == 0
    plan = source_mixing.mix_sources(odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" in plan and "ExternalRDD" not in plan and "LogicalRDD" not in plan


def test_packing_is_gapless_and_tight(odd):
    rows = sequence_packing.pack_documents(odd).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1
    assert next(r for r in rows if r.doc_id == 1).ids_crc32 == zlib.crc32(bytes(4))


def test_last_stage_gives_back_the_tokens(spark, odd):
    sequences: dict[int, bytes] = {}
    pieces = sorted(corpus_pipeline.STAGES[-1][1](spark, odd, "").collect(), key=lambda r: (r.sequence_id, r.offset))
    for r in pieces:
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + bytes(r.ids)
    got: dict[int, bytes] = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        got[r.doc_id] = got.get(r.doc_id, b"") + sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
    rows = Counter(r[0] for r in odd_rows())
    texts = {r[0]: r[1] for r in odd_rows() if rows[r[0]] == 1}
    for doc_id, ids in zip(texts, word_tokenizer(read_vocabulary()).encode(pa.array(texts.values()))):
        assert np.frombuffer(got[doc_id], "<u4").tolist() == [*ids.tolist(), 0]


def test_plan_fills_exact_complements():
    counts = {10: 2, 6: 1, 4: 1, 5: 2, 1: 2}  # 10+6, 10+5+1 and the rest
    plan = sequence_packing.plan_packing(counts, 16).tolist()
    used: Counter = Counter()
    for i, (size, rank, sequence, _) in enumerate(plan):
        stop = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == size else counts[size]
        for k in range(stop - rank):
            used[sequence + k] += size
    assert sorted(used.values()) == [10, 16, 16]


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", 2)
    shared = prose(5, 150)
    texts = [r[1] for r in odd_rows() if len(r[1] or "") < 9000]
    texts += [prose(i, 60) + " " + shared[i * 7:] + " " + prose(i + 50, 60) for i in range(8)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    want = []
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want.append((i, len(d), sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, got.drop("kept").collect())) == want


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 32))
    vectors = [(centres[i % 8] + 0.18 * rng.standard_normal(32)).tolist() for i in range(160)]
    vectors += [vectors[0], vectors[0], [0.0] * 32, [float("nan")] * 32, None, [1.0, None], []]
    labels = [None if i == 7 else i % 2 for i in range(len(vectors))]
    usable = [v is not None and len(v) == 32 and all(map(np.isfinite, v)) and any(v) and k is not None
              for v, k in zip(vectors, labels)]
    unit = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(32) for v, ok in zip(vectors, usable)])
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(np.array([k or 0 for k in labels]), [k or 0 for k in labels])
    np.fill_diagonal(linked, False)
    name = np.arange(len(vectors))
    for _ in range(20):
        name = np.minimum(name, np.where(linked, name[None, :], 999).min(axis=1))
    got = embedding_dedup.similar_vectors(spark.createDataFrame(
        list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int"))
    assert linked.sum() > 100
    assert sorted(map(tuple, got.collect())) == [
        (i, int(linked[i].sum()), int(name[i]), bool(name[i] == i)) for i in range(len(vectors))]


def test_language_is_right_on_held_out_documents(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    got = language_id.document_languages(spark, sf_mid).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.filter("held_out").agg(F.avg(F.expr("cast(lang = lang_pred as int)"))).first()[0] > 0.97


def test_texts_with_a_low_score_stay(spark):
    unsure = language_id.LanguageModel(["aa", "bb", "cc"], np.ones(1 << 14), np.zeros((1 << 14, 3)), np.zeros(3), 1.0)
    docs = spark.createDataFrame([(1, "Re."), (2, "12 !"), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in language_id.drop_undetermined(docs, unsure).collect()] == [1]


def test_quality_keeps_good_documents(spark, sf_mid):
    got = quality_labels.document_quality(spark, sf_mid).join(read_table(spark, sf_mid, "labels"), "doc_id")
    kept = {r.quality: r.kept for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3


def test_votes_of_odd_texts(monkeypatch):
    assert [quality_labels.votes(t) for t in (None, "", " \t\n")] == [None] * 3
    assert quality_labels.votes("one") == "111111-"
    assert quality_labels.votes("BUY BUY BUY !!! $$$ | |") == "--0000-"  # 1, 1, 2 and 3 of 8 words; made up for the test
    text = prose(9, 200) + " same same\n" + prose(10, 200)
    whole = quality_labels.votes(text)
    monkeypatch.setattr(quality_labels, "_PIECE", 7)
    assert quality_labels.votes(text) == whole == "1111111"


def test_token_counts_across_blocks(spark):
    files = {"a": [5, 0, 0, 7, 8, 9, 1, 2, 3, 0, 4], "b": [1, 2, 0], "c": [6, 6, 6, 6, 6, 6, 6, 0]}
    blocks = [(f, i // 3, np.array(ids[i:i + 3], dtype="<u2").tobytes())
              for f, ids in files.items() for i in range(0, len(ids), 3)]
    got = token_counts.count_tokens(spark.createDataFrame(
        [(f, b, bytearray(c)) for f, b, c in blocks], "file string, block long, content binary"), block_tokens=3)
    assert sorted(map(tuple, got.collect())) == [
        ("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 6, True), ("a", 3, 10, 1, False),
        ("b", 0, 0, 2, True), ("c", 0, 0, 7, True)]


def test_blocks_of_flat_files(spark, tmp_path):
    (tmp_path / "a b%20").write_bytes(np.array([5, 0, 0, 7, 8, 9, 1, 2, 3, 0, 4], dtype="<u2").tobytes())
    (tmp_path / "empty").touch()
    got = token_counts.count_tokens(token_counts.read_token_blocks(spark, str(tmp_path), 3), block_tokens=3)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(0, 0, 1, True), (1, 2, 0, True), (2, 3, 6, True), (3, 10, 1, False)]


def test_a_file_over_2_gb_is_read_by_many_tasks(spark, tmp_path):
    with open(tmp_path / "large", "wb") as file:
        file.truncate((1 << 31) + 10)  # takes no room on disk
    got = token_counts.read_token_blocks(spark, str(tmp_path)).groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("content")).alias("size")).collect()
    assert sum(r.size for r in got) == (1 << 31) + 10 and max(r.size for r in got) < 1 << 28


def test_training_order_is_a_permutation_and_reads_back(spark, odd):
    for n in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permuted(np.arange(n), n, 5)) == list(range(n))
    path = work_path(spark, "sequences")
    training_order.token_sequences(odd, read_vocabulary(), length=64).write.parquet(path)
    ordered = training_order.in_training_order(spark.read.parquet(path), shard_sequences=100)
    shards = work_path(spark, "shards")
    training_order.write_shards(ordered, shards)
    files = {int(r.shard): bytes(r.content) for r in spark.read.format("binaryFile").load(f"{shards}/*")
             .withColumn("shard", F.regexp_extract("path", r"shard=(\d+)", 1)).select("shard", "content").collect()}
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    for r in rows:
        assert files[r.shard][r.place * 130:r.place * 130 + 128] == bytes(r.tokens)


def test_shuffled_sequences_are_those_in_the_written_shards(spark, odd, tmp_path, monkeypatch):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    written = []
    write = training_order.write_shards
    monkeypatch.setattr(training_order, "write_shards", lambda rows, path: written.append((rows, path)) or write(rows, path))
    got = training_order.shuffled_sequences(spark, str(tmp_path)).collect()
    (ordered, path), = written
    assert [r.slot for r in got] == list(range(len(got))) and len(got) > 16
    content = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{path}/*").collect())
    assert content == b"".join(bytes(r.tokens) + b"\0\0" for r in got)
    assert [(r.first_doc, bytes(r.tokens), r.tokens_crc32) for r in got] == [
        (r.first_doc, bytes(r.tokens), zlib.crc32(r.tokens)) for r in ordered.collect()]
    odd.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert training_order.shuffled_sequences(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables(spark, empty):
    assert exact_dedup.drop_duplicates(empty).count() == 0
    assert shingle_join.similar_documents(empty).count() == 0
    assert source_mixing.apply_mix(empty).count() == 0
    assert sequence_packing.pack_documents(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert quality_labels.score_quality(empty).count() == 0
    assert language_id.identify(empty, language_id.fit(empty)).count() == 0
    assert embedding_dedup.similar_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int")).count() == 0


def test_documents_without_any_language_label_stay(spark, odd, tmp_path):
    bare = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, bare, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        r[0] for r in odd_rows() if r[1] and any(c.isalpha() for c in r[1]))
    bare.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_what_is_left_without_repeats(spark, tmp_path):
    shared = prose(11, 120)
    texts = {0: "One start. é" + shared + " One end.", 1: "Another." + shared, 2: None, 3: "Alone."}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {0: "One start. é One end.", 1: "Another.", 2: "", 3: "Alone."}


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd.columns
        path = work_path(spark, "stage")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0
